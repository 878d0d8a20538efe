"""Read and parse personal rating sheets. Each line has a movie's item ID, title and optional rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.functions.text import parse_decimal, parse_integer, trim_field
from kindred.sources.deliveries import Delivery, split_lines, read_text_file

# Sentinel value for an unrated movie, equivalent to a blank rating.
UNRATED = -1.0


def read_sheet_file(
    spark: SparkSession,
    path: str,
    user_id: int,
    sep: str = ",",
    expected_lines: int | None = None,
) -> Delivery:
    """Read one user's personal rating sheet as a delivery."""
    return read_text_file(
        spark, path, f"{path} (user {user_id})", sep, expected_lines, user_id=user_id
    )


def parse_sheets(delivery: Delivery, scale: Scale = FIVE_STARS) -> DataFrame:
    """Parse each line into a typed entry. Invalid lines keep their raw text, with the first error in `reason`.

    `reason` is null for valid lines. Empty titles and the ratings of unrated movies are converted to null.
    """
    parsed_df = split_lines(
        delivery, ["item_text", "title", "rating_text"]
    ).withColumns(
        {
            "item_id": parse_integer(F.col("item_text")),
            "title": trim_field(F.col("title")),
            "rating": parse_decimal(F.col("rating_text")),
        }
    )
    rating = F.col("rating")
    validation_error = (
        F.when(F.expr("title IS NULL"), "too_few_fields")
        .when(F.expr("item_id IS NULL"), "bad_id")
        .when(rating.isNull() & (trim_field(F.col("rating_text")) != ""), "bad_rating")
        .when((rating != UNRATED) & ~scale.contains(rating), "out_of_range")
    )
    return parsed_df.withColumn(
        "reason", F.coalesce("refusal", validation_error)
    ).selectExpr(
        "file_id",
        "user_id",
        "item_id",
        "nullif(title, '') AS title",
        f"nullif(rating, {UNRATED}D) AS rating",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )
