"""Baseline model built from each user's mean rating and each item's average deviation from the user means."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import (
    FIVE_STARS,
    POPULARITY_THRESHOLD,
    Scale,
    damp_prediction,
    denormalize_rating,
    mean_rating,
    normalize_rating,
    popularity_sigmoid,
)
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute `n_user_ratings` and `user_avg` for each user."""
    return ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_user_ratings"), mean_rating().alias("user_avg")
    )


def normalized_deviations(
    ratings: DataFrame, scale: Scale = FIVE_STARS, users: DataFrame | None = None
) -> DataFrame:
    """Add `user_avg` and the normalized `deviation` from it. Means come from `users` if given, else from `ratings`."""
    means = (user_means(ratings) if users is None else users).select(
        "user_id", "user_avg"
    )
    deviation = normalize_rating(F.col("rating"), F.col("user_avg"), scale)
    return skew_join(ratings, means, "user_id", "left").withColumn(
        "deviation", deviation
    )


def item_deviations(
    ratings: DataFrame, scale: Scale = FIVE_STARS, users: DataFrame | None = None
) -> DataFrame:
    """Compute `n_item_ratings`, `item_avg` and the mean deviation `item_deviation` for each item."""
    return (
        normalized_deviations(ratings, scale, users)
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS n_item_ratings"),
            F.expr("avg(rating) AS item_avg"),
            F.expr("avg(deviation) AS item_deviation"),
        )
    )


@dataclass(frozen=True)
class BaselineModel:
    """User and item statistics from `user_means` and `item_deviations`.

    Predictions are column expressions over the output of `describe`, so multiple predictions share
    one pair of joins. Catalyst prunes any join that the selected predictions do not need.
    """

    users: DataFrame
    items: DataFrame
    scale: Scale = FIVE_STARS

    @classmethod
    def fit(
        cls, ratings: DataFrame, scale: Scale = FIVE_STARS, eager: bool = False
    ) -> "BaselineModel":
        """Fit on valid ratings without deduplicating them. `eager` materializes the statistics for reuse."""
        users = materialize(user_means(ratings)) if eager else user_means(ratings)
        items = item_deviations(ratings, scale, users)
        return cls(users, materialize(items) if eager else items, scale)

    def describe(self, targets: DataFrame) -> DataFrame:
        """Join user and item statistics to each row. `user_avg` is null for unseen users."""
        return self.describe_items(skew_join(targets, self.users, "user_id", "left"))

    def describe_items(self, df: DataFrame) -> DataFrame:
        """Join item statistics to each row. Unseen items get a rating count and deviation of 0."""
        return skew_join(df, self.items, "item_id", "left").fillna(
            0, ["n_item_ratings", "item_deviation"]
        )

    def global_prediction(self) -> Column:
        return self.users.selectExpr(
            "sum(user_avg * n_user_ratings) / sum(n_user_ratings)"
        ).scalar()

    def user_prediction(self) -> Column:
        return F.col("user_avg")

    def item_prediction(self) -> Column:
        return F.coalesce("item_avg", self.global_prediction())

    def baseline_prediction(self) -> Column:
        return denormalize_rating(
            F.col("user_avg"), F.col("item_deviation"), self.scale
        )

    def popularity_prediction(self, threshold: int = POPULARITY_THRESHOLD) -> Column:
        weight = popularity_sigmoid(F.col("n_item_ratings"), threshold)
        return damp_prediction(self.baseline_prediction(), weight, self.scale)
