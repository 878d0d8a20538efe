"""Cross-validation and backtesting of the simple predictors.

Both fit one model per split of the rating log. All models are fitted together: the ratings are joined once
with a small per-user map of that user's training mean for each model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.dates import utc_date
from kindred.functions.scale import (
    FIVE_STARS,
    Scale,
    denormalize_rating,
    normalize_rating,
)
from kindred.operators.evaluation import error_table
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize


def cross_validate_simple_models(
    ratings: DataFrame, n_folds: int = 5, scale: Scale = FIVE_STARS
) -> DataFrame:
    """Cross-validate the global, user, item and baseline predictors and return their error per `fold`.

    The fold is the sum of the user and item ids modulo `n_folds`, so duplicate pairs never leak across folds.
    """
    # Apply the modulo to each id first so the sum cannot overflow.
    df = ratings.withColumn(
        "split",
        F.expr(f"pmod(pmod(user_id, {n_folds}) + pmod(item_id, {n_folds}), {n_folds})"),
    )
    folds = F.expr(f"sequence(0L, {n_folds - 1}L)")
    train_condition = "split != held_out"
    global_means = _training_means(df, folds, train_condition).selectExpr(
        "held_out AS split", "mean AS global_avg"
    )
    predictions = (
        _held_out_predictions(df, folds, train_condition, scale)
        .join(F.broadcast(global_means), "split", "left")
        .selectExpr(
            "*", "split AS fold", "nvl(item_avg, global_avg) AS item_or_global_avg"
        )
    )
    prediction_cols = {
        "global": "global_avg",
        "user": "user_avg",
        "item": "item_or_global_avg",
        "baseline": "baseline",
    }
    fold_method_grid = ratings.sparkSession.range(n_folds, numPartitions=1).select(
        F.col("id").alias("fold"),
        F.explode(F.lit(list(prediction_cols))).alias("method"),
    )
    errors = error_table(predictions, "method", prediction_cols, by=["fold"])
    return fold_method_grid.join(errors, ["fold", "method"], "left").fillna(
        0, ["n_scored", "n_targets"]
    )


def backtest_baseline(ratings: DataFrame, scale: Scale = FIVE_STARS) -> DataFrame:
    """Return the baseline's error for each UTC quarter after refitting it on all earlier quarters."""
    df = ratings.filter("rated_at IS NOT NULL").withColumn(
        "split", F.trunc(utc_date("rated_at"), "quarter")
    )
    quarters = df.select("split").distinct().agg(F.collect_list("split")).scalar()
    predictions = _held_out_predictions(df, quarters, "split < held_out", scale)
    errors = error_table(predictions, "method", {"baseline": "baseline"}, by=["split"])
    return errors.drop("method").withColumnRenamed("split", "quarter_start")


def _held_out_predictions(
    df: DataFrame, splits: Column, train_condition: str, scale: Scale
) -> DataFrame:
    """Compute each row's `user_avg`, `item_avg` and `baseline` using the model that holds out its `split`.

    `train_condition` is a SQL predicate that is true when `split` is training data for the model tested on `held_out`.
    """
    user_means = _training_means(df, splits, train_condition, "user_id").groupBy(
        "user_id"
    )
    user_means = materialize(
        user_means.agg(
            F.expr("map_from_entries(collect_list(struct(held_out, mean))) AS means")
        )
    )
    df = skew_join(df, user_means, "user_id", "left")
    item_stats = (
        df.selectExpr(
            "item_id", "rating", "split", "explode(means) AS (held_out, user_avg)"
        )
        .filter(train_condition)
        .groupBy("item_id", "held_out")
        .agg(
            F.expr("avg(rating) AS item_avg"),
            F.avg(normalize_rating(F.col("rating"), F.col("user_avg"), scale)).alias(
                "item_deviation"
            ),
        )
        .withColumnRenamed("held_out", "split")
    )
    targets = df.selectExpr(
        "item_id", "split", "rating", "try_element_at(means, split) AS user_avg"
    )
    baseline = denormalize_rating(
        F.col("user_avg"), F.expr("nvl(item_deviation, 0D)"), scale
    )
    return skew_join(targets, item_stats, ["item_id", "split"], "left").withColumn(
        "baseline", baseline
    )


def _training_means(
    df: DataFrame, splits: Column, train_condition: str, *keys: str
) -> DataFrame:
    """Compute the training `mean` rating by `keys` for each `held_out` split, pre-aggregating by key and split."""
    split_stats = df.groupBy(*keys, "split").agg(
        F.expr("sum(rating) AS total"),
        F.expr("count(*) AS n"),
        F.expr("min(rating) AS lowest"),
        F.expr("max(rating) AS highest"),
    )
    return (
        split_stats.withColumn("splits", splits)
        .selectExpr("*", "explode(splits) AS held_out")
        .filter(train_condition)
        .groupBy(*keys, "held_out")
        .agg(
            F.expr(
                "least(greatest(sum(total) / sum(n), min(lowest)), max(highest)) AS mean"
            )
        )
    )
