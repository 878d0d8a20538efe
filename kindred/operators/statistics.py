"""Descriptive statistics for rating datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.dates import utc_date
from kindred.functions.rounding import round_score
from kindred.functions.scale import (
    FIVE_STARS,
    POPULARITY_THRESHOLD,
    Scale,
    popularity_sigmoid,
)
from kindred.operators.ratings import PAIR_KEYS_NOT_NULL, PAIR_KEYS
from kindred.plans.aggregation import summarize
from kindred.plans.joins import union_all

# Maximum distance from the global mean, in stars, for a mean to count as close.
CLOSE_DISTANCE_THRESHOLD = 0.5

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def global_average(ratings: DataFrame) -> DataFrame:
    """Return a single row with `n_ratings` and `avg_rating` over all ratings."""
    return _averages(ratings)


def user_averages(ratings: DataFrame) -> DataFrame:
    """Return `n_ratings` and `avg_rating` per user."""
    return _averages(ratings, "user_id")


def item_averages(ratings: DataFrame) -> DataFrame:
    """Return `n_ratings` and `avg_rating` per item."""
    return _averages(ratings, "item_id")


def level_averages(
    ratings: DataFrame, levels: Sequence[str] = ("user", "item")
) -> DataFrame:
    """Compute `n_ratings` and `avg_rating` by `level` and `id` in one pass. The 'global' level uses id 0."""
    id_exprs = {"user": "user_id", "item": "item_id", "global": "0L"}
    stack_args = ", ".join(f"'{level}', {id_exprs[level]}" for level in levels)
    return _averages(
        ratings.selectExpr(
            f"stack({len(levels)}, {stack_args}) AS (level, id)", "rating"
        ),
        "level",
        "id",
    )


def absolute_deviation(
    averages: DataFrame,
    center: Column | float,
    epsilon: float = CLOSE_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Add each mean's absolute `distance` from `center`, and an `is_close` flag for distances up to `epsilon`."""
    with_distance = averages.withColumn(
        "distance", round_score(F.abs(F.col("avg_rating") - center))
    )
    return with_distance.withColumn("is_close", F.col("distance") <= epsilon)


def distance_from_global(
    averages: DataFrame, ratings: DataFrame, epsilon: float = CLOSE_DISTANCE_THRESHOLD
) -> DataFrame:
    """Compute the `absolute_deviation` of each average from the global mean of `ratings`."""
    return absolute_deviation(averages, _global_mean(ratings), epsilon)


def average_summary() -> list[Column]:
    """Return aggregate expressions for the count, min, max and unweighted mean of the average ratings."""
    return [
        F.count("*").alias("n_ids"),
        F.min("avg_rating").alias("min_avg"),
        F.max("avg_rating").alias("max_avg"),
        F.avg("avg_rating").alias("avg_of_avgs"),
    ]


def ratio_close() -> list[Column]:
    """Return aggregates over `absolute_deviation` output: the fraction of close means and whether all are close."""
    return [
        F.expr("avg(CAST(is_close AS DOUBLE)) AS ratio_close"),
        F.expr("bool_and(is_close) AS all_close"),
    ]


def rating_profile(
    ratings: DataFrame, epsilon: float = CLOSE_DISTANCE_THRESHOLD
) -> DataFrame:
    """Summarize the distribution of user and item means around the global mean, with one row per level."""
    level_stats = (
        level_averages(ratings)
        .withColumn("global_avg", _global_mean(ratings))
        .transform(absolute_deviation, F.col("global_avg"), epsilon)
        .groupBy("level")
        .agg(
            F.max("global_avg").alias("global_avg"), *average_summary(), *ratio_close()
        )
    )
    return level_stats.select(
        "level",
        "n_ids",
        "global_avg",
        "min_avg",
        "max_avg",
        "avg_of_avgs",
        "ratio_close",
        "all_close",
    )


def summary_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, min, max, mean and population standard deviation, one row per numeric column in `measures`."""
    summaries = (
        f"""'{name}' AS measure, count({name}) AS n_values,
            CAST(min({name}) AS DOUBLE) AS min_value, CAST(max({name}) AS DOUBLE) AS max_value,
            avg({name}) AS avg_value, stddev_pop({name}) AS stddev_value"""
        for name in measures
    )
    return summarize(df, summaries)


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """Return `summary_stats` for the ratings and for the rating counts and means per user and item."""
    user_stats = user_averages(ratings).toDF("user_id", "ratings_per_user", "user_avg")
    item_stats = item_averages(ratings).toDF("item_id", "ratings_per_item", "item_avg")
    return union_all(
        [
            summary_stats(ratings, ["rating"]),
            summary_stats(user_stats, ["ratings_per_user", "user_avg"]),
            summary_stats(item_stats, ["ratings_per_item", "item_avg"]),
        ]
    )


def item_popularity(
    ratings: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return each item's rating count, distinct rater count and a popularity `weight` based on the rating count."""
    pair_counts = ratings.groupBy(PAIR_KEYS).count()
    item_counts = pair_counts.groupBy("item_id").agg(
        F.sum("count").alias("n_ratings"), F.count("*").alias("n_raters")
    )
    return item_counts.withColumn(
        "weight", popularity_sigmoid(F.col("n_ratings"), threshold)
    )


def audit_train_test(
    train: DataFrame, test: DataFrame, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Audit a train/test split for invalid rows, conflicting duplicates, unseen ids and leaked user-item pairs.

    Takes the two raw tables and returns one row for each.
    """
    other_dataset = {"train": "test", "test": "train"}
    is_valid = F.expr(PAIR_KEYS_NOT_NULL) & scale.contains(F.col("rating"))
    # Null out both ids of invalid rows so they form one group that is excluded from the distinct counts.
    valid_ids = [F.when(is_valid, F.col(key)).alias(key) for key in PAIR_KEYS]
    combined = union_all(
        df.select(
            *valid_ids,
            F.lit(1).alias(f"{name}_rows"),
            F.col("rating").alias(f"{name}_rating"),
        )
        for name, df in (("train", train), ("test", test))
    )

    def build_dataset_aggs(*templates: str) -> list[Column]:
        return [
            F.expr(template.format(name))
            for name in other_dataset
            for template in templates
        ]

    pair_stats = combined.groupBy(PAIR_KEYS).agg(
        *build_dataset_aggs(
            "count({0}_rows) AS {0}_rows",
            "max({0}_rating) > min({0}_rating) AS {0}_conflict",
        )
    )
    stack_expr = "stack(2, nvl2(user_id, 'user', 'invalid'), user_id, nvl2(item_id, 'item', NULL), item_id) AS (level, id)"
    id_stats = (
        pair_stats.selectExpr("*", stack_expr)
        .groupBy("level", "id")
        .agg(
            *build_dataset_aggs(
                "sum({0}_rows) AS {0}_rows",
                "count_if({0}_rows > 0) AS {0}_pairs",
                "count_if({0}_conflict) AS {0}_conflicts",
            ),
            F.expr("count_if(train_rows > 0 AND test_rows > 0) AS shared_pairs"),
        )
    )
    summaries = (
        f"""'{name}' AS dataset,
            sum({name}_rows) FILTER (WHERE level IN ('user', 'invalid')) AS n_rows,
            sum({name}_rows) FILTER (WHERE level = 'invalid') AS n_invalid,
            count_if(level = 'user' AND {name}_rows > 0) AS n_users,
            count_if(level = 'item' AND {name}_rows > 0) AS n_items,
            sum({name}_pairs) FILTER (WHERE level = 'user') AS n_pairs,
            sum({name}_conflicts) FILTER (WHERE level = 'user') AS n_conflicting_pairs,
            count_if(level = 'user' AND {other}_rows = 0) AS n_only_users,
            count_if(level = 'item' AND {other}_rows = 0) AS n_only_items,
            sum(shared_pairs) FILTER (WHERE level = 'user') AS n_shared_pairs"""
        for name, other in other_dataset.items()
    )
    return summarize(id_stats, summaries).fillna(0)


def approx_matrix_growth(ratings: DataFrame) -> DataFrame:
    """Return cumulative counts by UTC month: exact for ratings, approximate for distinct users, items and pairs.

    Each month is reduced to fixed-size HyperLogLog sketches before the shuffle, and only those are merged.
    """
    keys = {
        "n_users": F.col("user_id"),
        "n_items": F.col("item_id"),
        "n_cells": F.xxhash64(*PAIR_KEYS),
    }
    monthly_sketches = (
        ratings.filter("rated_at IS NOT NULL")
        .groupBy(F.trunc(utc_date("rated_at"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_ratings"),
            *(F.hll_sketch_agg(key, SKETCH_BITS).alias(n) for n, key in keys.items()),
        )
    )
    running_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        F.sum("n_ratings").over(running_window).alias("n_ratings"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(running_window)).alias(
                name
            )
            for name in keys
        ),
    )


def _averages(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating")
    )


def _global_mean(ratings: DataFrame) -> Column:
    return global_average(ratings).select("avg_rating").scalar()
