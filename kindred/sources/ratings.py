"""Read and parse rating files. Each line has a user ID, item ID, rating and optional extra fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.functions.text import parse_decimal, parse_integer
from kindred.sources.deliveries import Delivery, split_lines, read_text_file


def read_rating_file(
    spark: SparkSession,
    path: str,
    kind: str = "train",
    sep: str = "\t",
    expected_lines: int | None = None,
    max_user_id: int | None = None,
    max_item_id: int | None = None,
) -> Delivery:
    """Read a 'train' or 'test' rating file, optionally with its expected line count and matrix shape."""
    shape = {"max_user_id": max_user_id, "max_item_id": max_item_id}
    return read_text_file(
        spark, path, f"{path} ({kind})", sep, expected_lines, file_kind=kind, **shape
    )


def parse_ratings(
    delivery: Delivery,
    scale: Scale = FIVE_STARS,
    within_shape: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into a typed rating. Invalid lines keep their raw text, with the first error in `reason`.

    `reason` is null for valid lines. If `within_shape` is true, IDs must also be between 1 and the maximums
    in the file's manifest entry. `keep` lists additional columns to pass through.
    """
    parsed_df = split_lines(
        delivery, ["user_text", "item_text", "rating_text"]
    ).withColumns(
        {
            "user_id": parse_integer(F.col("user_text")),
            "item_id": parse_integer(F.col("item_text")),
            "rating": parse_decimal(F.col("rating_text")),
        }
    )
    validation_error = (
        F.when(F.expr("rating_text IS NULL"), "too_few_fields")
        .when(F.expr("user_id IS NULL OR item_id IS NULL"), "bad_id")
        .when(F.expr("rating IS NULL"), "bad_rating")
        .when(~scale.contains(F.col("rating")), "out_of_range")
    )
    if within_shape:
        out_of_bounds = "user_id NOT BETWEEN 1 AND max_user_id OR item_id NOT BETWEEN 1 AND max_item_id"
        validation_error = validation_error.when(F.expr(out_of_bounds), "outside_shape")
    return parsed_df.withColumn(
        "reason", F.coalesce("refusal", validation_error)
    ).selectExpr(
        "file_id",
        "file_kind",
        "user_id",
        "item_id",
        "rating",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
        *keep,
    )


def read_ratings_delimited(
    spark: SparkSession, path: str, sep: str = "\t", scale: Scale = FIVE_STARS
) -> DataFrame:
    """Read a rating file in fail-fast mode. The first invalid line fails the job that evaluates the result."""
    parsed_df = parse_ratings(read_rating_file(spark, path, sep=sep), scale)
    valid_df = parsed_df.filter(
        "if(reason IS NULL, true, raise_error(concat(reason, ' in line: ', line_text)))"
    )
    return valid_df.select("user_id", "item_id", "rating")
