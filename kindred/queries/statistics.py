"""Descriptive statistics and model features computed from the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.operators import baseline, ratings, statistics
from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.similarity import vectors
from kindred.queries.inputs import movies, load_rating_log
from kindred.sources.warehouse import Warehouse


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of all valid ratings in the log."""
    return statistics.global_average(load_rating_log(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for ratings and for per-user and per-item rating counts and means."""
    return statistics.describe_ratings(load_rating_log(spark, data_dir))


def average_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of user and item mean ratings and the fraction close to the global mean."""
    return statistics.rating_profile(load_rating_log(spark, data_dir))


def user_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating and its distance from the global mean, a measure of user bias."""
    ratings_df = load_rating_log(spark, data_dir)
    return statistics.distance_from_global(
        statistics.user_averages(ratings_df), ratings_df
    )


def item_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's title, mean rating and distance from the global mean."""
    ratings_df = load_rating_log(spark, data_dir)
    item_stats_df = statistics.distance_from_global(
        statistics.item_averages(ratings_df), ratings_df
    )
    return movies(spark, data_dir).join(item_stats_df, "item_id", "right")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count and logistic popularity weight, with the midpoint at 400 ratings."""
    return statistics.item_popularity(load_rating_log(spark, data_dir))


def normalized_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from the user's mean, normalized to [-1, 1]."""
    deviations_df = baseline.normalized_deviations(load_rating_log(spark, data_dir))
    return deviations_df.select(
        *PAIR_KEYS,
        "rating",
        "user_avg",
        round_score(F.col("deviation")).alias("deviation")
    )


def item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's average normalized deviation from its raters' means."""
    return baseline.item_deviations(load_rating_log(spark, data_dir)).select(
        "item_id",
        F.col("n_item_ratings").alias("n_ratings"),
        round_score(F.col("item_deviation")).alias("avg_deviation"),
    )


def user_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each user's deviation vector, which is 0 if all their ratings are equal."""
    norms_df = vectors.user_norms(load_rating_log(spark, data_dir))
    return norms_df.select(
        "user_id",
        "n_items",
        "user_avg",
        round_score(F.col("user_norm")).alias("user_norm"),
    )


def unit_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's deviation vector, its L2 norm and the corresponding unit vector."""
    rounded_cols = (
        round_score(F.col(name)).alias(name)
        for name in ("deviation", "user_norm", "weight")
    )
    return vectors.unit_deviations(load_rating_log(spark, data_dir)).select(
        *PAIR_KEYS, *rounded_cols
    )


def items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct items rated by each user."""
    return ratings.items_per_user(load_rating_log(spark, data_dir))


def users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct users who rated each item."""
    return ratings.users_per_item(load_rating_log(spark, data_dir))


def items_per_user_pages(
    spark: SparkSession, data_dir: str, page_span: int = 256
) -> DataFrame:
    """Return each user's rated items, one row per item ID range, to limit row size for shared accounts."""
    return ratings.items_per_user(load_rating_log(spark, data_dir), page_span)


def users_per_item_pages(
    spark: SparkSession, data_dir: str, page_span: int = 256
) -> DataFrame:
    """Return each item's raters, one row per user ID range, to limit row size for hot items."""
    return ratings.users_per_item(load_rating_log(spark, data_dir), page_span)


def train_test_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the train/test split for invalid rows, conflicting duplicates, unseen users and items, and shared pairs."""
    warehouse = Warehouse(spark, data_dir)
    return statistics.audit_train_test(
        warehouse.table("train_ratings"), warehouse.table("test_ratings")
    )


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users, items and populated cells in the rating matrix by month."""
    return statistics.approx_matrix_growth(load_rating_log(spark, data_dir))
