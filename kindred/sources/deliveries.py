"""Read and validate deliveries: headerless text files with a manifest provided by the sender."""

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.text import literal_pattern
from kindred.plans.concurrency import repartition_if_small
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize


class RefusedInputError(ValueError):
    """Raised when an input file fails validation."""


class LineCountError(RefusedInputError):
    """Raised when a file's line count does not match the manifest."""


class Strictness(Enum):
    """Controls which validation errors fail a job. Rejected lines are always quarantined."""

    NOTHING = "nothing"
    WHOLE_FILE = "a file with a wrong line count, or none of whose lines can be used"
    ANY_LINE = "a file with a wrong line count, or any line that cannot be used"


@dataclass(frozen=True)
class Delivery:
    """Text files and their manifest.

    `lines` has the columns `file_id` and `line_text`. `files` is the manifest, with one row per file:
    `file_id`, the separator `sep`, `expected_lines` (null if not provided), and any extra metadata
    columns, which are joined onto the file's lines. If `checks_counts` is false, lines are parsed without
    validating line counts. Separators are regular expressions if `are_patterns` is true, otherwise literals.
    """

    files: DataFrame
    lines: DataFrame
    checks_counts: bool = True
    are_patterns: bool = False
    strictness: Strictness = Strictness.NOTHING

    def __add__(self, other: "Delivery") -> "Delivery":
        files = self.files.unionByName(other.files)
        lines = self.lines.unionByName(other.lines)
        return replace(
            self,
            files=files,
            lines=lines,
            checks_counts=self.checks_counts or other.checks_counts,
        )


def read_text_file(
    spark: SparkSession,
    path: str,
    file_id: str,
    sep: str,
    expected_lines: int | None,
    **metadata: int | str | None,
) -> Delivery:
    """Read a single file as a delivery. A directory or glob is treated as one multipart file."""
    if not sep:
        raise ValueError("The separator must not be empty")
    manifest_entry = {
        "file_id": file_id,
        "sep": sep,
        "expected_lines": expected_lines,
        **metadata,
    }
    columns = [
        F.lit(value).cast("string" if isinstance(value, str) else "long").alias(name)
        for name, value in manifest_entry.items()
    ]
    lines = _extract_lines(spark.read.text(path), F.lit(file_id))
    return Delivery(
        spark.range(1, numPartitions=1).select(columns),
        lines,
        checks_counts=expected_lines is not None,
    )


def read_text_folder(spark: SparkSession, folder: str, manifest: DataFrame) -> Delivery:
    """Read all files in a directory as a delivery.

    The manifest's `file_id` is the file name. Alternatively, multipart files can each be stored in
    a `file_id=<id>` partition directory.
    """
    text_df = spark.read.text(folder)
    id_expr = (
        "file_id"
        if "file_id" in text_df.columns
        else "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    )
    file_id = F.expr(id_expr).cast(manifest.schema["file_id"].dataType)
    return Delivery(manifest, _extract_lines(text_df, file_id))


def add_line_numbers(delivery: Delivery) -> DataFrame:
    """Return the lines with `line_no`. If it is absent, number each file from 1 using per-split offsets."""
    if "line_no" in delivery.lines.columns:
        return delivery.lines
    lines = materialize(
        delivery.lines.withColumn("row", F.monotonically_increasing_id())
    )
    preceding_count = (
        "sum(count(*)) OVER (PARTITION BY file_id ORDER BY split) - count(*)"
    )
    offsets = lines.groupBy("file_id", "split").agg(
        F.expr(f"{preceding_count} - min(row) + 1 AS shift")
    )
    return skew_join(lines, offsets, ["file_id", "split"]).selectExpr(
        "file_id", "row + shift AS line_no", "line_text"
    )


def check_row_count(delivery: Delivery, strict: bool = False) -> DataFrame:
    """Return each file's expected and actual line counts and its validation `status`.

    The status is 'ok', 'unlisted', 'missing', 'short' or 'long'. If `strict` is true, any status other
    than 'ok' raises a `LineCountError`.
    """
    counts = _join_line_counts(delivery, "full").select(
        "file_id", "expected_lines", "n_lines", "status"
    )
    if strict:
        failure = counts.filter("status != 'ok'").orderBy("file_id").first()
        if failure:
            raise LineCountError(
                f"File {failure.file_id} is {failure.status}: {failure.n_lines} lines, {failure.expected_lines} declared"
            )
    return counts


def split_lines(delivery: Delivery, fields: list[str]) -> DataFrame:
    """Split each line into its leading `fields`, without trimming, and join the file's metadata.

    Missing fields are null. `refusal` holds the rejection reason for all lines of a file that is not in
    the manifest or has the wrong line count.
    """
    if delivery.checks_counts:
        # Materialize the file statuses so their size is known and joining a small manifest avoids shuffling the lines.
        files = materialize(_join_line_counts(delivery, "inner"))
    else:
        files = delivery.files.withColumn("status", F.lit("ok"))
    if not delivery.are_patterns:
        files = files.withColumn("sep", literal_pattern(F.col("sep")))
    lines = skew_join(
        repartition_if_small(delivery.lines.drop("split")), files, "file_id", "left"
    )
    split_df = lines.selectExpr(
        "*",
        f"split(line_text, sep, {len(fields) + 1}) AS fields",
        "CASE WHEN status IS NULL THEN 'unknown_file' WHEN status != 'ok' THEN 'line_count' END AS refusal",
    )
    fields_df = split_df.selectExpr(
        "*", *(f"get(fields, {index}) AS {name}" for index, name in enumerate(fields))
    )
    return fields_df.drop("fields", "sep", "status", "n_lines", "expected_lines")


def _extract_lines(text_df: DataFrame, file_id: Column) -> DataFrame:
    """Return each line with its file ID and the input `split` it was read from."""
    input_split = F.expr(
        "struct(_metadata.file_path, _metadata.file_block_start) AS split"
    )
    return text_df.select(
        file_id.alias("file_id"), F.col("value").alias("line_text"), input_split
    )


def _join_line_counts(delivery: Delivery, how: str) -> DataFrame:
    counts = delivery.lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    status_expr = """
        CASE WHEN sep IS NULL THEN 'unlisted'
             WHEN expected_lines IS NULL OR n_lines = expected_lines THEN 'ok'
             WHEN n_lines = 0 THEN 'missing'
             WHEN n_lines < expected_lines THEN 'short'
             ELSE 'long' END AS status"""
    return (
        delivery.files.join(counts, "file_id", how)
        .fillna(0, "n_lines")
        .selectExpr("*", status_expr)
    )
