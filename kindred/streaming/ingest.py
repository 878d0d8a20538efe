"""Streaming ingestion of ratings from text lines or update events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.jobs.ingest import get_accepted_lines, get_rejected_lines
from kindred.operators.ratings import (
    PAIR_KEYS,
    get_latest_ratings,
    filter_invalid_ratings,
    filter_valid_ratings,
)
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import union_all
from kindred.plans.scratch import materialize
from kindred.sources.deliveries import Delivery
from kindred.sources.ratings import parse_ratings
from kindred.sources.tables import Table
from kindred.streaming.runner import StreamJob, deduplicate_updates, start_query


def ingest_rating_lines(
    lines: DataFrame,
    manifest: DataFrame,
    folder: str,
    interval: str | None = None,
    scale: Scale = FIVE_STARS,
) -> StreamJob:
    """Append valid lines to the `ratings` table, quarantine invalid lines, and track progress per file.

    `manifest` has the same schema as `Delivery.files`. Lines can arrive out of order, so the expected
    line count is only used to set `is_complete`, never to reject a file.
    """
    spark = lines.sparkSession
    ratings = Table(spark, f"{folder}/ratings", partition_by=["file_kind"])
    quarantine = Table(
        spark, f"{folder}/quarantine/rating_lines", partition_by=["reason"]
    )
    progress = Table(spark, f"{folder}/progress", key=["file_id"])

    def compute_progress(parsed_df: DataFrame) -> DataFrame:
        counts = parsed_df.groupBy("file_id").agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(reason IS NULL) AS n_good"),
            F.expr("avg(rating) FILTER (WHERE reason IS NULL) AS avg_rating"),
        )
        if progress.exists():
            combined_df = union_all(
                [counts, progress.read().join(counts, "file_id", "left_semi")]
            )
            counts = combined_df.groupBy("file_id").agg(
                F.expr("sum(n_lines) AS n_lines"),
                F.expr("sum(n_good) AS n_good"),
                F.expr(
                    "try_divide(sum(avg_rating * n_good), sum(n_good)) AS avg_rating"
                ),
            )
        joined_df = counts.join(manifest, "file_id", "left")
        return joined_df.selectExpr(
            *counts.columns, "n_lines <=> expected_lines AS is_complete"
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = materialize(
            parse_ratings(Delivery(manifest, batch_df, checks_counts=False), scale)
        )
        run_concurrently(
            spark,
            lambda: ratings.append(get_accepted_lines(parsed_df), label),
            lambda: quarantine.append(get_rejected_lines(parsed_df), label),
        )
        # Update progress last so a file is never marked complete before its ratings are readable.
        progress.upsert(compute_progress(parsed_df), label)

    query = start_query(
        lines.select("file_id", "line_text"),
        process_batch,
        f"{folder}/checkpoint",
        interval,
    )
    schema = "file_id long, n_lines long, n_good long, avg_rating double, is_complete boolean"
    return StreamJob([query], progress, schema)


def track_latest_ratings(
    updates: DataFrame,
    folder: str,
    interval: str | None = None,
    scale: Scale = FIVE_STARS,
) -> StreamJob:
    """Maintain the latest rating for each user-item pair, and quarantine invalid updates.

    A late event never overwrites a newer rating, but still counts toward `n_updates`.
    """
    spark = updates.sparkSession
    ratings = Table(spark, f"{folder}/current_ratings", key=PAIR_KEYS)
    quarantine = Table(spark, f"{folder}/quarantine/updates", key=["update_id"])
    changes = get_latest_ratings(
        deduplicate_updates(filter_valid_ratings(updates, scale))
    )
    queries = [
        start_query(changes, ratings.upsert, f"{folder}/checkpoint", interval),
        start_query(
            filter_invalid_ratings(updates, scale),
            lambda batch_df, label: quarantine.upsert(batch_df.distinct(), label),
            f"{folder}/quarantine/checkpoint",
            interval,
        ),
    ]
    return StreamJob(
        queries,
        ratings,
        "user_id long, item_id long, rating double, rated_at timestamp, n_updates long",
    )
