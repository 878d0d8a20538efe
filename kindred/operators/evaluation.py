"""Evaluate predictors on held-out ratings. `test` must contain only valid ratings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.rounding import round_metric, round_score
from kindred.operators.predictors import (
    PREDICTORS,
    TrainingSet,
    normalize_model_names,
    predict_baseline,
    predict_by_k,
    predict_many,
)
from kindred.operators.ratings import (
    PAIR_KEYS,
    distinct_keys,
    deduplicate_by_max_rating,
)
from kindred.operators.similarity.pairs import (
    knn_storage,
    overlap_stats,
    similarity_pair_counts,
)
from kindred.operators.similarity.tiles import metric_name
from kindred.plans.aggregation import summarize
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import cross_join_summaries, skew_join, union_all
from kindred.plans.ranking import top_n
from kindred.plans.scratch import materialize

SIMPLE_MODELS = ("global", "user", "item", "baseline")
RANKING_MODELS = ("item", "baseline", "popularity", "knn")

# Default search grids for the neighbourhood size and the popularity threshold.
K_GRID = (10, 30, 50, 100, 200, 300, 400, 800, 943)
THRESHOLD_GRID = (0, 5, 10, 25, 50, 100, 200, 400)

# Inclusive lower bounds for segmenting users and items by training rating count.
SEGMENT_FLOORS = (0, 1, 5, 20, 100, 400)

# Minimum rating for an item to count as liked.
LIKED_THRESHOLD = 4.0

# Errors that differ by no more than this are a tie.
TIE_MARGIN = 1e-6

# Z-scores for significance at the 5% level, and for a conservative bound that is almost never exceeded.
SIGNIFICANT_ERRORS, SAFE_ERRORS = 1.96, 4

# Approximate effective size of the initial user sample, in independent draws.
INITIAL_SAMPLE_SIZE = 250


def mean_absolute_error(
    predictions_df: DataFrame, over_all_targets: bool = False
) -> DataFrame:
    """Return one row with `mae`, `n_scored` and `n_targets`, computed from `rating` and `prediction`.

    The mean is taken over scored rows. With `over_all_targets`, unscored rows count as zero error.
    """
    errors = summarize(predictions_df, [_error_summary_sql("prediction")])
    return _rescale_mae_to_all_targets(errors) if over_all_targets else errors


def error_table(
    predictions_df: DataFrame,
    label_col: str,
    prediction_cols: Mapping[str | int, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `mean_absolute_error` for each prediction column, with its mapping key in `label_col`."""
    summaries = (
        f"{_sql_literal(key)} AS {label_col}, {_error_summary_sql(column)}"
        for key, column in prediction_cols.items()
    )
    return summarize(predictions_df, summaries, by)


def compare_models(
    training: TrainingSet,
    test: DataFrame,
    models: Sequence[str] = SIMPLE_MODELS,
    over_all_targets: bool = False,
) -> DataFrame:
    """Compute `mean_absolute_error` for each named `model`."""
    columns = {name: f"{name}_prediction" for name in normalize_model_names(models)}
    errors = error_table(predict_many(training, test, columns), "model", columns)
    return _rescale_mae_to_all_targets(errors) if over_all_targets else errors


def model_leaderboard(
    training: TrainingSet, test: DataFrame, models: Sequence[str] = tuple(PREDICTORS)
) -> DataFrame:
    """Rank the results of `compare_models` by ascending MAE."""
    mae_window = Window.orderBy(round_score(F.col("mae")).asc_nulls_last(), "model")
    return compare_models(training, test, models).withColumn(
        "rank", F.row_number().over(mae_window).cast("long")
    )


def compare_similarity_models(training: TrainingSet, test: DataFrame) -> DataFrame:
    """Return one row comparing baseline, cosine and Jaccard MAE, with the cost of storing the similarities."""
    models = ("baseline", "cosine", "jaccard")
    vectors = training.vectors
    mae_exprs = [f"{_mae_sql(f'{name}_prediction')} AS {name}_mae" for name in models]
    errors, pair_counts, overlaps = run_concurrently(
        test.sparkSession,
        lambda: materialize(
            predict_many(training, test, models).selectExpr(*mae_exprs)
        ),
        lambda: materialize(similarity_pair_counts(vectors.users, test)),
        lambda: overlap_stats(vectors),
    )
    errors = errors.selectExpr(
        "*",
        "cosine_mae - baseline_mae AS cosine_minus_baseline",
        "jaccard_mae - cosine_mae AS jaccard_minus_cosine",
    )
    return _round_metrics(cross_join_summaries(errors, pair_counts, overlaps))


def knn_mae_by_k(
    training: TrainingSet,
    test: DataFrame,
    ks: Sequence[int] = K_GRID,
    metric: str = "cosine",
    include_self: bool = False,
    population: int | None = None,
) -> DataFrame:
    """Compute the MAE for each neighbourhood size `k`. `n_covered` counts rows with a contributing neighbour."""
    ks = sorted(set(ks))
    summaries = (
        f"{k}L AS k, {_error_summary_sql(f'prediction_{k}')}, count_if(n_neighbors_{k} > 0) AS n_covered"
        for k in ks
    )
    return summarize(
        predict_by_k(training, test, ks, metric, include_self, population), summaries
    )


def knn_grid_search(
    training: TrainingSet,
    test: DataFrame,
    ks: Sequence[int] = K_GRID,
    metrics: Sequence[str] = ("cosine", "jaccard"),
) -> DataFrame:
    """Run `knn_mae_by_k` for each similarity `metric`."""
    return union_all(
        knn_mae_by_k(training, test, ks, metric).select(
            F.lit(metric).alias("metric"), "k", "mae", "n_covered", "n_scored"
        )
        for metric in map(metric_name, metrics)
    )


def select_k(
    training: TrainingSet,
    test: DataFrame,
    ks: Sequence[int] = K_GRID,
    baseline_mae: float | None = None,
) -> DataFrame:
    """Report storage and MAE against the baseline for each `k`, with each user as their own first neighbour.

    Among the sizes that beat the baseline, `is_lowest_k` flags the smallest and `is_closest_k` the one with
    the narrowest margin. The baseline is fitted here unless `baseline_mae` is provided.
    """

    def resolve_baseline_mae() -> float | None:
        baseline_errors = mean_absolute_error(predict_baseline(training, test))
        return baseline_errors.first().mae if baseline_mae is None else baseline_mae

    errors, reference_mae = run_concurrently(
        test.sparkSession,
        lambda: knn_mae_by_k(training, test, ks, include_self=True),
        resolve_baseline_mae,
    )
    return (
        errors.withColumn("baseline_mae", F.lit(reference_mae).cast("double"))
        .withColumn("storage_bytes", knn_storage(F.lit(training.vectors.n_users)))
        .withColumns(
            {column: round_metric(F.col(column)) for column in ("mae", "baseline_mae")}
        )
        .withColumn("margin", round_metric(F.expr("mae - baseline_mae")))
        .selectExpr(
            "k",
            "mae",
            "baseline_mae",
            "margin",
            "k <=> min(if(margin < 0, k, NULL)) OVER () AS is_lowest_k",
            "k <=> max_by(k, if(margin < 0, struct(margin, -k), NULL)) OVER () AS is_closest_k",
            "storage_bytes",
        )
    )


def popularity_threshold_sweep(
    training: TrainingSet, test: DataFrame, thresholds: Sequence[int] = THRESHOLD_GRID
) -> DataFrame:
    """Compute the popularity model's MAE and the number of qualifying items at each `threshold`."""
    model = training.baseline
    columns = {
        threshold: f"prediction_{index}" for index, threshold in enumerate(thresholds)
    }
    predictions_df = model.describe(test).withColumns(
        {
            column: model.popularity_prediction(threshold)
            for threshold, column in columns.items()
        }
    )
    popular_item_counts = summarize(
        model.items,
        (
            f"{t}L AS threshold, count_if(n_item_ratings >= {t}) AS n_popular_items"
            for t in columns
        ),
    )
    return (
        error_table(predictions_df, "threshold", columns)
        .drop("n_targets")
        .join(popular_item_counts, "threshold")
    )


def error_by_segment(
    training: TrainingSet, test: DataFrame, floors: Sequence[int] = SEGMENT_FLOORS
) -> DataFrame:
    """Compute baseline and kNN MAE for users and for items, segmented by training rating count."""

    def segment_sql(count_col: str) -> str:
        cases = (
            f"WHEN nvl({count_col}, 0) >= {bound} THEN {bound}L"
            for bound in sorted(floors, reverse=True)
        )
        return f"CASE {' '.join(cases)} END"

    model = training.baseline
    segments = f"stack(2, 'user', {segment_sql('n_user_ratings')}, 'item', {segment_sql('n_item_ratings')})"
    return (
        model.describe(predict_many(training, test, ["knn"]))
        .withColumn("baseline_prediction", model.baseline_prediction())
        .selectExpr("*", f"{segments} AS (dimension, min_ratings)")
        .groupBy("dimension", "min_ratings")
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr("count(baseline_prediction) AS n_scored"),
            F.expr(f"{_mae_sql('baseline_prediction')} AS baseline_mae"),
            F.expr(f"{_mae_sql('knn_prediction')} AS knn_mae"),
        )
    )


def knn_gain_over_baseline(training: TrainingSet, test: DataFrame) -> DataFrame:
    """Compute baseline and kNN MAE for each known user, and report the better model as `winner`."""
    winner_expr = f"""CASE WHEN abs(baseline_mae - knn_mae) <= {TIE_MARGIN} THEN 'tie'
                      WHEN baseline_mae < knn_mae THEN 'baseline' ELSE 'knn' END AS winner"""
    return (
        predict_many(training, test, ["baseline", "knn"])
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr(f"{_mae_sql('baseline_prediction')} AS baseline_mae"),
            F.expr(f"{_mae_sql('knn_prediction')} AS knn_mae"),
        )
        .filter("baseline_mae IS NOT NULL")
        .selectExpr("*", winner_expr)
    )


def prediction_calibration(
    training: TrainingSet, test: DataFrame, models: Sequence[str] = ("baseline", "knn")
) -> DataFrame:
    """Compare mean prediction with mean rating, per model and half-star prediction bucket (`half_stars`)."""
    return (
        _unpivot_predictions(predict_many(training, test, models), models)
        .withColumn("prediction", round_score(F.col("prediction")))
        .groupBy("model", F.expr("floor(2 * prediction) AS half_stars"))
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("avg(prediction) AS avg_prediction"),
            F.expr("avg(rating) AS avg_rating"),
            F.expr(f"{_mae_sql('prediction')} AS mae"),
        )
    )


def ranking_quality(
    training: TrainingSet,
    test: DataFrame,
    models: Sequence[str] = RANKING_MODELS,
    n: int = 5,
    liked_threshold: float = LIKED_THRESHOLD,
) -> DataFrame:
    """Compute precision and NDCG at `n` for each model by ranking each user's own test items.

    Only known users with more than `n` distinct test items are included; otherwise every item makes the top `n`.
    """
    models = normalize_model_names(models)
    predictions_df = predict_many(
        training, deduplicate_by_max_rating(test), [*models, "user"]
    )
    # Rank the true ratings as an extra model to get the ideal DCG.
    known_user_rows = predictions_df.filter("user_prediction IS NOT NULL").withColumn(
        "ideal_prediction", F.col("rating")
    )
    order = [round_score(F.col("prediction")).desc(), "item_id"]
    top_items = top_n(
        _unpivot_predictions(known_user_rows, [*models, "ideal"]),
        ["user_id", "model"],
        order,
        n + 1,
    )

    def top_n_agg_sql(aggregate: str, model: str) -> str:
        return f"{aggregate} FILTER (WHERE model = '{model}' AND rank <= {n})"

    user_metrics = (
        top_items.groupBy("user_id")
        .agg(
            F.expr("max(rank) AS n_items"),
            *(
                F.expr(
                    f"{top_n_agg_sql(f'count_if(rating >= {liked_threshold})', m)} / {n} AS {m}_precision"
                )
                for m in models
            ),
            *(
                F.expr(
                    f"{top_n_agg_sql('sum(rating / log2(rank + 1))', m)} AS {m}_gain"
                )
                for m in [*models, "ideal"]
            ),
        )
        .filter(f"n_items > {n}")
    )
    summaries = (
        f"""'{model}' AS model, count(*) AS n_users,
            avg({model}_precision) AS precision_at_{n}, avg(try_divide({model}_gain, ideal_gain)) AS ndcg_at_{n}"""
        for model in models
    )
    return summarize(user_metrics, summaries)


def mark_hits(
    recommendations: DataFrame,
    test: DataFrame,
    liked_threshold: float = LIKED_THRESHOLD,
) -> DataFrame:
    """Add `is_hit`: whether the user liked the recommended item in the test set."""
    hits = distinct_keys(
        test.filter(F.col("rating") >= liked_threshold), PAIR_KEYS
    ).withColumn("is_hit", F.lit(True))
    return recommendations.join(hits, PAIR_KEYS, "left").selectExpr(
        *recommendations.columns, "nvl(is_hit, false) AS is_hit"
    )


def approx_error_quantiles(
    training: TrainingSet,
    test: DataFrame,
    models: Sequence[str] = SIMPLE_MODELS,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate percentiles of each model's absolute error, to within a relative rank error of `rank_error`."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = (
        f"""'{model}' AS method, count({model}_prediction) AS n_scored,
            percentile_approx(abs(rating - {model}_prediction), array({quantiles}), {round(1 / rank_error)}) AS errors"""
        for model in normalize_model_names(models)
    )
    return (
        summarize(predict_many(training, test, models), summaries)
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles)).cast("array<long>")).alias(
                "position", "percentile"
            ),
        )
        .selectExpr(
            "method", "percentile", "n_scored", "get(errors, position) AS abs_error"
        )
    )


def approx_knn_mae(
    training: TrainingSet,
    test: DataFrame,
    ks: Sequence[int] = (30, 100, 200, 300),
    tolerance: float = 0.03,
) -> DataFrame:
    """Estimate the kNN MAE by running the neighbour search on a sample of the test users.

    The sample grows until its standard error is at most `tolerance / SAFE_ERRORS`, or it includes all
    users. A user's inclusion probability increases with their row count, and is 1 for users with enough
    rows to dominate the mean. The sample only estimates the improvement of kNN over the user-mean
    predictor, whose MAE is computed exactly.
    """
    known_user_rows = skew_join(test, training.vectors.users, "user_id")
    user_stats = materialize(
        known_user_rows.groupBy("user_id").agg(
            F.expr("count(*) AS n_rows"), F.expr(f"{_mae_sql('user_avg')} AS own_mae")
        )
    )
    n_scorable, user_mean_mae = user_stats.selectExpr(
        "nvl(sum(n_rows), 0)", "nvl(sum(n_rows * own_mae) / sum(n_rows), 0)"
    ).first()
    sample_size = INITIAL_SAMPLE_SIZE
    while True:
        # Errors vary about three times as much within a user's rows as between users.
        probability_expr = (
            f"least(1D, {sample_size}D * (n_rows + 3) / {max(n_scorable, 1)}) AS chance"
        )
        sampled_users = user_stats.selectExpr("*", probability_expr).filter(
            "xxhash64(0, user_id) / pow(2, 64) + 0.5 <= chance"
        )
        error_diff_exprs = (
            f"sum((abs(rating - prediction_{k}) - own_mae) / chance) AS gain_{k}"
            for k in ks
        )
        user_totals = (
            predict_by_k(training, skew_join(test, sampled_users, "user_id"), ks)
            .groupBy("user_id", "chance")
            .agg(F.expr("sum(1 / chance) AS n"), *map(F.expr, error_diff_exprs))
        )
        summaries = (
            f"""{k}L AS k, {n_scorable}L AS n_scorable, {user_mean_mae}D + sum(gain_{k}) / sum(n) AS mae,
                {_standard_error_sql(f"gain_{k}", "n", "1 - chance")} AS std_error"""
            for k in ks
        )
        estimates = materialize(summarize(user_totals, summaries))
        error_ratio = estimates.selectExpr(
            f"nvl(max(std_error), 0) * {SAFE_ERRORS} / {tolerance}D"
        ).first()[0]
        if error_ratio <= 1:
            return estimates.drop("std_error")
        sample_size *= 1.25 * error_ratio**2


def judge_against_given_mae(
    training: TrainingSet, test: DataFrame, given_mae: float, ks: Sequence[int] = K_GRID
) -> DataFrame:
    """Test whether the baseline, the cosine model and kNN at each `k` significantly outperform `given_mae`.

    A user's errors are not independent, so the standard error is clustered by user. Each user counts as the
    first of their own `k` neighbours. `mae_all_targets` treats rows without a prediction as zero error.
    """

    def summarize_errors(
        predictions_df: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        sum_exprs = (
            f"sum(abs(rating - {column})) AS {column}" for column in columns.values()
        )
        count_exprs = (
            "count(*) AS n_targets",
            f"count({next(iter(columns.values()))}) AS n",
        )
        summaries = (
            f"""'{model}' AS model, nvl(sum(n_targets), 0) AS n_targets, nvl(sum(n), 0) AS n_scored,
                try_divide(sum({column}), sum(n)) AS mae, sum({column}) / sum(n_targets) AS mae_all_targets,
                try_divide(sum({column}), sum(n)) - {given_mae}D AS margin,
                {_standard_error_sql(column, "n")} AS std_error"""
            for model, column in columns.items()
        )
        return summarize(
            predictions_df.groupBy("user_id").agg(
                *map(F.expr, (*count_exprs, *sum_exprs))
            ),
            summaries,
        )

    models, ks = ("baseline", "cosine"), sorted(set(ks))
    errors = summarize_errors(
        predict_many(training, test, models),
        {name: f"{name}_prediction" for name in models},
    ).union(
        summarize_errors(
            predict_by_k(training, test, ks, include_self=True),
            {f"knn_{k}": f"prediction_{k}" for k in ks},
        )
    )
    verdict_expr = f"""CASE WHEN abs(margin) <= {SIGNIFICANT_ERRORS} * std_error THEN 'unclear'
                       WHEN margin < 0 THEN 'better' WHEN margin > 0 THEN 'worse' END AS verdict"""
    return _round_metrics(errors.selectExpr("*", verdict_expr))


def _standard_error_sql(total: str, n: str, unsampled_fraction: str = "1") -> str:
    """Build SQL for the standard error of `sum(total) / sum(n)`, given one row per user.

    The variance of total - ratio * n is expanded so that the ratio does not have to be computed first.
    """
    ratio = f"try_divide(sum({total}), sum({n}))"
    terms = f"{total} * {total}", f"{total} * {n}", f"double({n}) * {n}"
    sum_total_sq, sum_products, sum_n_sq = (
        f"sum(({unsampled_fraction}) * {term})" for term in terms
    )
    return f"try_divide(sqrt(abs({sum_total_sq} - 2 * {ratio} * {sum_products} + pow({ratio}, 2) * {sum_n_sq})), sum({n}))"


def _round_metrics(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {
            name: round_metric(F.col(name))
            for name, dtype in report.dtypes
            if dtype == "double"
        }
    )


def _rescale_mae_to_all_targets(errors: DataFrame) -> DataFrame:
    return errors.withColumn("mae", F.expr("try_divide(mae * n_scored, n_targets)"))


def _unpivot_predictions(predictions_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot to one row per test row and `model`, dropping rows with a null `prediction`."""
    prediction_cols = [
        F.col(f"{model.lower()}_prediction").alias(model.lower()) for model in models
    ]
    unpivoted = predictions_df.unpivot(
        ["user_id", "item_id", "rating"], prediction_cols, "model", "prediction"
    )
    return unpivoted.filter("prediction IS NOT NULL")


def _mae_sql(prediction_col: str) -> str:
    return f"avg(abs(rating - {prediction_col}))"


def _error_summary_sql(prediction_col: str) -> str:
    return f"{_mae_sql(prediction_col)} AS mae, count({prediction_col}) AS n_scored, count(*) AS n_targets"


def _sql_literal(label: str | int) -> str:
    return f"'{label}'" if isinstance(label, str) else f"{label}L"
