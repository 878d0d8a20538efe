"""Ingest raw text into typed tables. Every line is either loaded or quarantined.

Each job writes its tables under `folder`, and rejected rows under `folder/quarantine`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.ratings import rating_matrix
from kindred.operators.sheets import (
    SheetSplit,
    item_titles,
    sheet_readiness,
    split_rated_unrated,
)
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize, measured
from kindred.sources.deliveries import (
    Delivery,
    RefusedInputError,
    Strictness,
    check_row_count,
    add_line_numbers,
)
from kindred.sources.ratings import parse_ratings
from kindred.sources.sheets import parse_sheets
from kindred.sources.tables import overwrite_table


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the file id, raw text and rejection reason of each invalid line."""
    rejected = parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_text", "reason"
    )
    # Invalid lines are sparse, so rebalance to avoid writing a small file per task and reason.
    return rejected.hint("rebalance", "reason")


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the lines that passed validation."""
    return parsed.filter("reason IS NULL").drop("line_text", "reason")


def quarantine_rating_lines(parsed: DataFrame, folder: str) -> DataFrame:
    """Write rejected rating lines to quarantine, partitioned by reason, and return them."""
    return overwrite_table(
        get_rejected_lines(parsed), f"{folder}/quarantine/rating_lines", ["reason"]
    )


def load_ratings(
    delivery: Delivery,
    folder: str,
    scale: Scale = FIVE_STARS,
    within_shape: bool = False,
) -> DataFrame:
    """Return a delivery's valid ratings and quarantine invalid lines. The text is parsed only once."""
    parsed, lines_to_check = _materialize_lines(
        parse_ratings(delivery, scale, within_shape)
    )
    quarantine_rating_lines(lines_to_check, folder)
    _enforce_bad_line_limit(delivery, lines_to_check)
    return get_accepted_lines(parsed)


def load_sheets(
    delivery: Delivery, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Return a delivery's valid personal sheet entries and quarantine invalid lines."""
    parsed, lines_to_check = _materialize_lines(parse_sheets(delivery, scale))
    overwrite_table(
        get_rejected_lines(lines_to_check),
        f"{folder}/quarantine/sheet_lines",
        ["reason"],
    )
    _enforce_bad_line_limit(delivery, lines_to_check)
    return get_accepted_lines(parsed).withColumnRenamed("file_id", "sheet_id")


def ingest_ratings(
    delivery: Delivery, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Write valid ratings to the `ratings` table, partitioned by train/test split."""
    return overwrite_table(
        load_ratings(delivery, folder, scale), f"{folder}/ratings", ["file_kind"]
    )


def load_whole_files(
    delivery: Delivery, sep: str, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Load each file all-or-nothing into the `ratings` table, and return one status row per file.

    All files use the delimiter `sep`. In order of precedence, `status` is 'unknown_file', the rejection reason
    of the first invalid line, 'line_count' or 'loaded'. If the delivery is strict, a failed file raises an
    error after the valid files have been written.
    """
    counts = check_row_count(delivery).select("file_id", "status")
    files = counts.join(
        delivery.files.select("file_id", "file_kind"), "file_id", "left"
    ).withColumn("sep", F.lit(sep))
    files = materialize(files)
    full_delivery = replace(
        delivery, files=files, lines=add_line_numbers(delivery), checks_counts=False
    )
    parsed = materialize(parse_ratings(full_delivery, scale, keep=["line_no"]))

    first_error = F.expr("min(struct(line_no, reason, line_text)) AS first")
    errors = (
        parsed.filter("reason IS NOT NULL")
        .groupBy("file_id")
        .agg(F.expr("count(*) AS n_bad"), first_error)
    )
    status_sql = "if(status = 'unlisted', 'unknown_file', nvl(first.reason, if(status = 'ok', 'loaded', 'line_count')))"
    file_statuses = materialize(
        files.join(errors, "file_id", "left").withColumn("status", F.expr(status_sql))
    )
    lines_to_load = skew_join(
        parsed,
        file_statuses.filter("status = 'loaded'").select("file_id"),
        "file_id",
        "left_semi",
    )
    ratings = overwrite_table(
        get_accepted_lines(lines_to_load).drop("line_no"),
        f"{folder}/ratings",
        ["file_kind"],
    )

    if delivery.strictness != Strictness.NOTHING:
        if (
            failed := file_statuses.filter("status != 'loaded'")
            .orderBy("file_id")
            .first()
        ):
            location = (
                f" in line {failed.first.line_no}: {failed.first.line_text[:200]!r}"
                if failed.first
                else ""
            )
            raise RefusedInputError(
                f"File {failed.file_id} was not loaded: {failed.status}{location}"
            )
    load_stats = ratings.groupBy("file_id").agg(
        F.expr("count(*) AS n_loaded"), F.expr("avg(rating) AS avg_rating")
    )
    return (
        file_statuses.join(load_stats, "file_id", "left")
        .fillna(0, ["n_bad", "n_loaded"])
        .selectExpr(
            "file_id",
            "status",
            "n_bad",
            "first.line_no AS first_bad_line",
            "n_loaded",
            "avg_rating",
        )
    )


def ingest_matrix(
    delivery: Delivery, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Write ratings within the declared dimensions to the `matrix` table, partitioned by train/test split."""
    ratings = load_ratings(delivery, folder, scale, within_shape=True)
    return overwrite_table(rating_matrix(ratings), f"{folder}/matrix", ["file_kind"])


def ingest_sheets(
    delivery: Delivery, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Write valid sheet entries to the `sheets` table."""
    return overwrite_table(load_sheets(delivery, folder, scale), f"{folder}/sheets")


def ingest_titles(
    delivery: Delivery, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Write each item's consensus title across sheets to the `titles` table."""
    return overwrite_table(
        item_titles(load_sheets(delivery, folder, scale)), f"{folder}/titles"
    )


def split_sheets(
    sheets: DataFrame, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Split parsed sheets into the `rated` and `candidates` tables, and report each user's readiness."""
    split = split_rated_unrated(sheets, scale)
    tables = run_concurrently(
        sheets.sparkSession,
        lambda: overwrite_table(split.rated, f"{folder}/rated"),
        lambda: overwrite_table(split.candidates, f"{folder}/candidates"),
        lambda: overwrite_table(split.bad, f"{folder}/quarantine/sheet_rows"),
    )
    return sheet_readiness(SheetSplit(*tables))


def _materialize_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized lines and the lines to scan for errors (empty if the write observed none)."""
    materialized, metrics = measured(parsed, "count(reason) AS n_bad")
    return materialized, materialized if metrics["n_bad"] else materialized.limit(0)


def _enforce_bad_line_limit(delivery: Delivery, parsed: DataFrame) -> None:
    if delivery.strictness == Strictness.NOTHING:
        return
    if delivery.checks_counts:
        check_row_count(delivery, strict=True)
    example_sql = "min(struct(reason, left(line_text, 200) AS text)) FILTER (WHERE reason IS NOT NULL) AS example"
    file_stats = parsed.groupBy("file_id").agg(
        *map(F.expr, ("count(*) AS n_lines", "count(reason) AS n_bad", example_sql))
    )
    failure_condition = (
        "n_bad > 0" if delivery.strictness == Strictness.ANY_LINE else "n_bad = n_lines"
    )
    if failed := file_stats.filter(failure_condition).orderBy("file_id").first():
        raise RefusedInputError(
            f"File {failed.file_id} has {failed.n_bad} bad lines of {failed.n_lines}, "
            f"such as {failed.example.reason} in {failed.example.text!r}"
        )
