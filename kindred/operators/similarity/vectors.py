"""Sparse, unit-length user vectors with one entry per rated item."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale, normalize_rating
from kindred.operators.ratings import deduplicate_by_max_rating
from kindred.plans.joins import skew_join
from kindred.plans.scratch import measured

SIZE_AGGREGATES = (
    "count(*) AS n_entries",
    "count_if(item_id = first_item_id) AS n_users",
    "nvl(max(n_items), 0) AS most_items",
)


def user_norms(ratings: DataFrame, scale: Scale = FIVE_STARS) -> DataFrame:
    """Compute each user's `n_items`, `first_item_id`, `user_avg` and `user_norm` (L2 norm of their deviations).

    Duplicate user-item pairs keep their highest rating.
    """
    # Pre-aggregate so the window sees one row per distinct rating value, however many ratings a user has.
    rating_counts = (
        deduplicate_by_max_rating(ratings)
        .groupBy("user_id", "rating")
        .agg(F.expr("count(*) AS n"), F.expr("min(item_id) AS item_id"))
    )
    user_window = "OVER (PARTITION BY user_id)"
    mean_sql = f"if(count(*) {user_window} = 1, rating, sum(rating * n) {user_window} / sum(n) {user_window}) AS user_avg"
    deviation = normalize_rating(F.col("rating"), F.col("user_avg"), scale)
    return (
        rating_counts.selectExpr("*", mean_sql)
        .withColumn("deviation", deviation)
        .groupBy("user_id")
        .agg(
            F.expr("sum(n) AS n_items"),
            F.expr("min(item_id) AS first_item_id"),
            F.expr("max(user_avg) AS user_avg"),
            F.expr("sqrt(sum(n * deviation * deviation)) AS user_norm"),
        )
    )


def unit_deviations(ratings: DataFrame, scale: Scale = FIVE_STARS) -> DataFrame:
    """Return one row per user and item with its `deviation`, L2-normalized `weight` and the `user_norms` columns.

    A user whose ratings are all equal has a zero norm, so all their weights are 0.
    """
    deviation = normalize_rating(F.col("rating"), F.col("user_avg"), scale)
    entries = skew_join(
        deduplicate_by_max_rating(ratings),
        user_norms(ratings, scale),
        "user_id",
        "left",
    )
    return entries.withColumn("deviation", deviation).selectExpr(
        "*", "if(user_norm > 0, deviation / user_norm, 0D) AS weight"
    )


@dataclass(frozen=True)
class ItemSets:
    """Materialized distinct user-item pairs with weight 1, sufficient for overlap and Jaccard similarity."""

    entries: DataFrame
    # Values of `SIZE_AGGREGATES`, if they were collected while the entries were written.
    sizes: dict[str, int] = field(default_factory=dict, kw_only=True, compare=False)

    @classmethod
    def of(cls, ratings: DataFrame) -> "ItemSets":
        pairs = ratings.select("user_id", "item_id").distinct()
        users = pairs.groupBy("user_id").agg(
            F.expr("count(*) AS n_items"), F.expr("min(item_id) AS first_item_id")
        )
        entries, sizes = measured(
            skew_join(pairs, users, "user_id", "left"), *SIZE_AGGREGATES
        )
        return ItemSets(entries.withColumn("weight", F.lit(1.0)), sizes=sizes)

    @cached_property
    def weights(self) -> DataFrame:
        """The columns used to compute similarities."""
        return self.entries.select("user_id", "item_id", "weight", "n_items")

    @cached_property
    def users(self) -> DataFrame:
        """One row per user. Filtering to each user's first entry avoids a shuffle."""
        columns = [
            name
            for name in ("user_id", "n_items", "user_avg")
            if name in self.entries.columns
        ]
        return self.entries.filter("item_id = first_item_id").select(columns)

    @property
    def n_entries(self) -> int:
        return self._sizes["n_entries"]

    @property
    def n_users(self) -> int:
        return self._sizes["n_users"]

    @property
    def most_items(self) -> int:
        return self._sizes["most_items"]

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return self.sizes or self.entries.selectExpr(*SIZE_AGGREGATES).first().asDict()


@dataclass(frozen=True)
class UserVectors(ItemSets):
    """The output of `unit_deviations`, materialized because every similarity operator reads it several times."""

    scale: Scale = FIVE_STARS

    @classmethod
    def fit(cls, ratings: DataFrame, scale: Scale = FIVE_STARS) -> "UserVectors":
        entries, sizes = measured(
            unit_deviations(ratings, scale).drop("user_norm"), *SIZE_AGGREGATES
        )
        return cls(entries, scale, sizes=sizes)
