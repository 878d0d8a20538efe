"""Curated datasets published from the rating log for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import curation
from kindred.plans.scratch import new_scratch_path
from kindred.queries.inputs import movies, load_rating_log


def export_rating_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export current ratings to train and test files with 1-based ids, holding out each user's latest ratings."""
    return curation.export_rating_files(
        load_rating_log(spark, data_dir), folder or new_scratch_path(spark, "export")
    )


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies and return each item with its canonical id and merged rating statistics."""
    output_dir = new_scratch_path(spark, "merged-movies")
    return curation.merge_duplicate_movies(
        load_rating_log(spark, data_dir), movies(spark, data_dir), output_dir
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's 20-core: the largest subset with at least 20 movies per user and 20 raters per movie."""
    return curation.dense_rating_core(
        load_rating_log(spark, data_dir), new_scratch_path(spark, "core")
    )


def build_starter_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 movies for a new user to rate, greedily maximizing coverage of existing users."""
    output_dir = new_scratch_path(spark, "starter-sheet")
    return curation.build_starter_sheet(
        load_rating_log(spark, data_dir), movies(spark, data_dir), output_dir
    )


def point_in_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged rating with the global, user and item means of strictly earlier ratings."""
    return curation.point_in_time_means(
        load_rating_log(spark, data_dir), new_scratch_path(spark, "past-means")
    )
