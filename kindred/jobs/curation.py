"""Curation jobs that read the rating log and write tables under `folder` for downstream jobs."""

import re
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.jobs.ingest import get_accepted_lines
from kindred.jobs.provenance import claim_folder
from kindred.operators import curation
from kindred.operators.curation import CORE_MINIMUM, SHEET_LENGTH, MergedMovies
from kindred.operators.ratings import PAIR_KEYS, filter_valid_ratings
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize, measured
from kindred.sources.deliveries import Delivery, RefusedInputError
from kindred.sources.ratings import parse_ratings
from kindred.sources.tables import Table, overwrite_table

# Approximate combined line count of each exported train/test file pair.
MAX_LINES_PER_FILE = 5_000_000


def export_rating_files(
    log: DataFrame,
    folder: str,
    sep: str = "\t",
    scale: Scale = FIVE_STARS,
    file_lines: int = MAX_LINES_PER_FILE,
) -> DataFrame:
    """Export train and test files with 1-based ids, then read them back with both original and sequential ids.

    `lines` holds the text, partitioned by split and file. `files` is the manifest, and `users` and `items`
    are the id mappings. A rerun resumes from the completed tables and fails if the ratings or separator differ.
    If the log has no valid ratings, the manifest is empty and `lines` is not written.
    """
    _check_separator(sep)
    spark = log.sparkSession
    ratings = filter_valid_ratings(log, scale)
    claim_folder(folder, ratings, scale, sep=sep, file_lines=file_lines)

    def create_id_mapping(entity: str) -> DataFrame:
        return Table(spark, f"{folder}/{entity}s").create(
            lambda: curation.assign_sequential_ids(ratings, entity)
        )

    split, users, items = run_concurrently(
        spark,
        lambda: curation.split_by_time(ratings),
        lambda: create_id_mapping("user"),
        lambda: create_id_mapping("item"),
    )
    stats = (
        "count(*) AS n",
        "nvl(max(user_no), 0) AS max_user_id",
        "nvl(max(item_no), 0) AS max_item_id",
    )
    indexed, stats = measured(
        skew_join(skew_join(split, users, "user_id"), items, "item_id").drop(
            *PAIR_KEYS
        ),
        *stats,
    )
    n_lines = stats.pop("n")
    n_files = 2 * max(1, ceil(n_lines / file_lines))
    file_id_sql = f"2 * pmod(xxhash64(user_no, item_no), {n_files // 2}) + int(file_kind = 'test') AS file_id"
    line_col = F.concat_ws(sep, "user_no", "item_no", "rating").alias("line_text")
    formatted = indexed.select(line_col, "file_kind", F.expr(file_id_sql))

    manifest_cols = [F.lit(sep).alias("sep"), F.expr("count(*) AS expected_lines")]
    manifest_cols += [F.expr(f"{value}L AS {name}") for name, value in stats.items()]
    lines = Table(
        spark,
        f"{folder}/lines",
        partition_by=["file_kind", "file_id"],
        file_format="text",
    )
    lines = (
        lines.create(
            lambda: formatted.repartitionById(n_files, F.col("file_id").cast("int"))
        )
        if n_lines
        else formatted
    )
    manifest = Table(spark, f"{folder}/files").create(
        lambda: formatted.groupBy("file_id", "file_kind").agg(*manifest_cols)
    )

    parsed = get_accepted_lines(
        parse_ratings(
            Delivery(manifest, lines.drop("file_kind")), scale, within_shape=True
        )
    )
    parsed = parsed.withColumnsRenamed({"user_id": "user_no", "item_id": "item_no"})
    with_original_ids = skew_join(skew_join(parsed, users, "user_no"), items, "item_no")
    return with_original_ids.select(
        *PAIR_KEYS, "user_no", "item_no", "rating", "file_kind"
    )


def merge_duplicate_movies(
    log: DataFrame, titles: DataFrame, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Write the `ids`, `catalogue` and `ratings` tables of `MergedMovies`, and return its summary."""
    tables = vars(MergedMovies.of(filter_valid_ratings(log, scale), titles))
    write_tasks = (
        lambda name=name: overwrite_table(tables[name], f"{folder}/{name}")
        for name in tables
    )
    return MergedMovies(*run_concurrently(log.sparkSession, *write_tasks)).summary()


def dense_rating_core(
    log: DataFrame,
    folder: str,
    min_items: int = CORE_MINIMUM,
    min_raters: int = CORE_MINIMUM,
    scale: Scale = FIVE_STARS,
) -> DataFrame:
    """Write the log's k-core, in which every user and item meets its minimum count, to the `ratings` table."""
    ratings = filter_valid_ratings(log, scale).select(curation.LOG_COLUMNS)
    return overwrite_table(
        curation.find_dense_core(ratings, min_items, min_raters), f"{folder}/ratings"
    )


def build_starter_sheet(
    log: DataFrame,
    titles: DataFrame,
    folder: str,
    length: int = SHEET_LENGTH,
    sep: str = ",",
    scale: Scale = FIVE_STARS,
) -> DataFrame:
    """Write the items from `select_starter_items` to the `sheet` text table as a blank sheet, and return them."""
    _check_separator(sep)
    if " " in sep:
        raise RefusedInputError(
            "Titles have spaces, so the separator of a sheet cannot"
        )
    items = materialize(
        curation.select_starter_items(filter_valid_ratings(log, scale), titles, length)
    )
    title = F.regexp_replace(F.replace("title", F.lit(sep), F.lit(" ")), r"\v", " ")
    # Pad titles that could end in a prefix of a multi-character separator, or parsing would split too early.
    title = F.when(
        F.contains(F.lit(sep), F.right(title, F.lit(1))), F.concat(title, F.lit(" "))
    ).otherwise(title)
    sheet = (
        items.coalesce(1)
        .sortWithinPartitions("rank")
        .select(F.concat_ws(sep, "item_id", title, F.lit("")))
    )
    Table(log.sparkSession, f"{folder}/sheet", file_format="text").replace(
        sheet.toDF("line_text")
    )
    return items


def point_in_time_means(
    log: DataFrame, folder: str, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Write the `ratings` table with point-in-time means as of just before each rating."""
    return overwrite_table(
        curation.point_in_time_means(filter_valid_ratings(log, scale)),
        f"{folder}/ratings",
    )


def _check_separator(sep: str) -> None:
    if not re.fullmatch(r"[^0-9.\r\n-]+", sep):
        raise RefusedInputError(
            f"The separator {sep!r} is empty, or could be part of a number or a line break"
        )
