"""Loaders for the cleaned inputs shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from kindred.operators.predictors import TrainingSet
from kindred.operators.ratings import filter_valid_ratings
from kindred.sources.warehouse import Warehouse


def load_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the full rating log."""
    return filter_valid_ratings(Warehouse(spark, data_dir).table("ratings"))


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet(Warehouse(spark, data_dir).table("train_ratings"))


def held_out(spark: SparkSession, data_dir: str) -> tuple[TrainingSet, DataFrame]:
    """Load the training set and the valid test ratings."""
    return load_training_set(spark, data_dir), filter_valid_ratings(
        Warehouse(spark, data_dir).table("test_ratings")
    )


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("movies")
