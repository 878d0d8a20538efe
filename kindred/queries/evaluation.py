"""Queries that evaluate predictor accuracy overall, by segment and by hyperparameter."""

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import evaluation, predictors, validation
from kindred.queries.inputs import held_out, load_rating_log


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's MAE on the test set, the benchmark for all other models."""
    return evaluation.mean_absolute_error(
        predictors.predict(*held_out(spark, data_dir), "baseline")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nine predictors by MAE on the same test set."""
    return evaluation.model_leaderboard(*held_out(spark, data_dir))


def knn_mae_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cosine k-NN MAE and coverage for nine values of k, with each user as their own first neighbour."""
    return evaluation.knn_mae_by_k(*held_out(spark, data_dir), include_self=True)


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-NN MAE and coverage for both similarity metrics and nine values of k."""
    return evaluation.knn_grid_search(*held_out(spark, data_dir))


def popularity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE and the number of qualifying items for each popularity threshold."""
    return evaluation.popularity_threshold_sweep(*held_out(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and k-NN MAE by user activity and item popularity to show cold-start effects."""
    return evaluation.error_by_segment(*held_out(spark, data_dir))


def knn_gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-NN and baseline MAE for each user."""
    return evaluation.knn_gain_over_baseline(*held_out(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star prediction buckets."""
    return evaluation.prediction_calibration(*held_out(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision@5 and NDCG@5 for four predictors ranking each user's test items."""
    return evaluation.ranking_quality(*held_out(spark, data_dir))


def cross_validate_simple_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the four simple predictors on the full rating log."""
    return validation.cross_validate_simple_models(load_rating_log(spark, data_dir))


def backtest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the baseline quarterly and evaluate each fit on the following quarter."""
    return validation.backtest_baseline(load_rating_log(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each simple predictor's absolute error."""
    return evaluation.approx_error_quantiles(*held_out(spark, data_dir))


def approx_knn_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate k-NN MAE for four values of k from a sample of test users."""
    return evaluation.approx_knn_mae(*held_out(spark, data_dir))
