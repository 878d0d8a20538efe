"""Streaming statistics on rating updates: running averages, trending items and users with enough ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.dates import utc_date
from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.ratings import PAIR_KEYS, distinct_keys, filter_valid_ratings
from kindred.operators.sheets import REQUIRED_RATINGS
from kindred.operators.statistics import level_averages
from kindred.plans.joins import lookup_join, filter_by_keys
from kindred.plans.ranking import top_n
from kindred.sources.tables import Table
from kindred.streaming.runner import StreamJob, deduplicate_updates, start_query

LEVELS = ("global", "user", "item")


def track_running_averages(
    updates: DataFrame,
    history: DataFrame,
    folder: str,
    interval: str | None = None,
    scale: Scale = FIVE_STARS,
) -> StreamJob:
    """Maintain global, user and item averages over `history` and `updates`. `n_new` counts the streamed ratings."""
    spark = updates.sparkSession
    means_table = Table(spark, f"{folder}/means", key=["id", "level"], sorted_by=["id"])
    # Seed the global average row so it exists even when there are no ratings yet.
    seed_df = spark.range(1).selectExpr(
        "'global' AS level", "id", "0L AS n_ratings", "double(NULL) AS avg_rating"
    )
    grouped = (
        level_averages(filter_valid_ratings(history, scale), LEVELS)
        .union(seed_df)
        .groupBy("level", "id")
    )
    agg_exprs = (
        "sum(n_ratings) AS n_ratings",
        "0L AS n_new",
        "max(avg_rating) AS avg_rating",
    )
    means_table.replace(grouped.agg(*map(F.expr, agg_exprs)), label="log")
    base_df = means_table.read_label("log").selectExpr(
        "level", "id", "n_ratings AS n_logged", "avg_rating AS logged_avg"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        combined_df = (
            lookup_join(batch_df, base_df, means_table.key)
            .fillna(0, ["n_logged", "logged_avg"])
            .selectExpr(
                "level",
                "id",
                "n_logged + n_ratings AS n_ratings",
                "n_ratings AS n_new",
                "(logged_avg * n_logged + avg_rating * n_ratings) / (n_logged + n_ratings) AS avg_rating",
            )
        )
        means_table.upsert(combined_df, label)

    deduplicated_df = deduplicate_updates(
        filter_valid_ratings(updates, scale).select("update_id", *PAIR_KEYS, "rating")
    )
    query = start_query(
        level_averages(deduplicated_df, LEVELS),
        process_batch,
        f"{folder}/checkpoint",
        interval,
    )
    return StreamJob(
        [query],
        means_table,
        "level string, id long, n_ratings long, n_new long, avg_rating double",
    )


def track_trending_items(
    updates: DataFrame,
    folder: str,
    interval: str | None = None,
    days: int = 7,
    n: int = 5,
    scale: Scale = FIVE_STARS,
) -> StreamJob:
    """Maintain the top `n` items by rating count for sliding windows of `days` days, starting each UTC midnight."""
    table = Table(updates.sparkSession, f"{folder}/trending", key=["window_start"])
    valid_df = filter_valid_ratings(updates, scale).filter("rated_at IS NOT NULL")
    counts = (
        deduplicate_updates(
            valid_df.select(
                "update_id", "item_id", "rating", utc_date("rated_at").alias("rated_on")
            )
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS age")
        .groupBy(F.expr("date_sub(rated_on, age) AS window_start"), "item_id")
        .agg(F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Counts never decrease, so the only candidates are the current top N and items updated in this batch.
        candidates = batch_df
        if table.exists():
            existing_df = table.read().join(
                distinct_keys(batch_df, ["window_start"]), "window_start", "left_semi"
            )
            unchanged_df = existing_df.join(
                batch_df, ["window_start", "item_id"], "left_anti"
            )
            candidates = batch_df.unionByName(unchanged_df.drop("rank"))
        top_items = top_n(
            candidates, ["window_start"], [F.desc("n_ratings"), "item_id"], n
        )
        table.upsert(
            top_items.select(
                "window_start", "rank", "item_id", "n_ratings", "avg_rating"
            ),
            label,
        )

    query = start_query(counts, process_batch, f"{folder}/checkpoint", interval)
    return StreamJob(
        [query],
        table,
        "window_start date, rank long, item_id long, n_ratings long, avg_rating double",
    )


def track_ready_users(
    updates: DataFrame,
    folder: str,
    interval: str | None = None,
    asked_for: int = REQUIRED_RATINGS,
    scale: Scale = FIVE_STARS,
) -> StreamJob:
    """Track users who have rated at least `asked_for` distinct items, and when they reached that threshold.

    Late events can move `ready_at` earlier. Duplicates cannot change a minimum, so the stream needs no
    deduplication here. Only the item count and the earliest `asked_for` items are stored per user, so
    a batch never scans a user's full history.
    """
    spark = updates.sparkSession
    earliest = Table(
        spark, f"{folder}/earliest_ratings", key=["user_id"], sorted_by=["user_id"]
    )
    ready_users = Table(spark, f"{folder}/ready_users", key=["user_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        df = batch_df.selectExpr(
            *PAIR_KEYS, "rated_at", "CAST(is_new AS BIGINT) AS n_items"
        )
        if earliest.exists():
            existing_df = filter_by_keys(earliest.read(), batch_df, "user_id")
            df = df.union(
                existing_df.selectExpr(
                    *PAIR_KEYS, "rated_at", "if(rank = 1, n_items, 0)"
                )
            )
        counts = df.groupBy("user_id").agg(F.expr("sum(n_items) AS n_items"))
        min_times = df.groupBy(PAIR_KEYS).agg(F.expr("min(rated_at) AS rated_at"))
        earliest.upsert(
            top_n(min_times, ["user_id"], ["rated_at", "item_id"], asked_for).join(
                counts, "user_id"
            ),
            label,
        )

        eligible_users = (
            earliest.read_label(label)
            .filter(F.col("n_items") >= asked_for)
            .groupBy("user_id")
        )
        agg_exprs = (
            "min(rated_at) AS first_rated_at",
            "max(rated_at) AS ready_at",
            "max(n_items) AS n_items",
        )
        ready_users.upsert(eligible_users.agg(*map(F.expr, agg_exprs)), label)

    valid_df = filter_valid_ratings(updates, scale).filter("rated_at IS NOT NULL")
    # In a streaming query, `current_timestamp` is the batch timestamp, which is stable across retries.
    first_ratings = (
        valid_df.withColumn("batch_at", F.current_timestamp())
        .groupBy(PAIR_KEYS)
        .agg(
            F.expr("min(rated_at) AS rated_at"),
            F.expr("min(batch_at) = max(batch_at) AS is_new"),
        )
    )
    query = start_query(first_ratings, process_batch, f"{folder}/checkpoint", interval)
    return StreamJob(
        [query],
        ready_users,
        "user_id long, first_rated_at timestamp, ready_at timestamp, n_items long",
    )
