"""Rating tables with idempotent appends and upserts for exactly-once ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.ratings import (
    PAIR_KEYS,
    get_latest_ratings,
    get_rating_upserts,
    filter_invalid_ratings,
    filter_valid_ratings,
)
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import filter_by_keys
from kindred.sources.tables import Table


def append_ratings(
    ratings: DataFrame,
    source: str,
    path: str,
    scale: Scale = FIVE_STARS,
    delivery: str | None = None,
) -> DataFrame:
    """Append the valid `ratings` from `source` to the training set at `path` and return the updated table.

    Duplicate rows are preserved. If given, `delivery` is an idempotency key: the whole batch is appended
    unless that key has already been loaded. Otherwise, only the multiset difference from the source's
    existing rows is appended, so a source can safely resend its full history along with new rows.
    """
    table = Table(ratings.sparkSession, path, sorted_by=PAIR_KEYS)
    new_ratings = filter_valid_ratings(ratings, scale).select(
        *PAIR_KEYS, "rating", F.lit(source).alias("source")
    )
    if delivery is None and table.exists():
        new_ratings = new_ratings.exceptAll(
            filter_by_keys(
                table.read().filter(F.col("source") == source), new_ratings, "user_id"
            )
        )
    table.append(new_ratings, label=f"{source}-{delivery}" if delivery else "")
    return table.read()


class CurrentRatings:
    """The latest rating for each user-item pair, stored under `folder`.

    `outcome` records how a pair has changed since the initial log: 'unchanged',
    'updated' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, folder: str, scale: Scale = FIVE_STARS):
        self.spark, self.scale = spark, scale
        self.table = Table(
            spark, f"{folder}/current_ratings", key=PAIR_KEYS, sorted_by=PAIR_KEYS
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine/updates", key=["update_id"]
        )

    def start_from(self, log: DataFrame) -> None:
        """Initialize the table with the latest ratings in `log`, unless it already exists."""
        latest = get_latest_ratings(filter_valid_ratings(log, self.scale))
        self.table.create(
            lambda: latest.selectExpr(
                *PAIR_KEYS, "rating", "rated_at", "'unchanged' AS outcome"
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert valid `updates` and quarantine invalid ones. Stale or duplicate updates are ignored."""
        changes = get_rating_upserts(
            self.table.read(), filter_valid_ratings(updates, self.scale)
        )
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(changes),
            lambda: self.quarantine.upsert(
                filter_invalid_ratings(updates, self.scale).distinct()
            ),
        )
