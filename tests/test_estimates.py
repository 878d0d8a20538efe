"""Test approximate results against their exact counterparts."""

import numpy as np
import pytest

from kindred.operators.evaluation import approx_knn_mae
from kindred.operators.predictors import TrainingSet
from kindred.operators.similarity.approximate import (
    approx_nearest_neighbors,
    defer_low_weight_entries,
)
from kindred.queries import evaluation, similarity, sql_parts, statistics
from kindred.queries.inputs import held_out, load_rating_log, load_training_set
from kindred.queries.sql_parts import LOG, TEST, TRAIN
from tests.brute_force import DenseRatings
from tests.compare import run_duckdb_query
from tests.sample_data import create_df


def generate_dense_ratings(n_users: int) -> list[tuple]:
    """Generate 40 ratings per user from four latent factors, sampling from 1,000 items weighted by popularity."""
    rng = np.random.default_rng(0)
    popularity = 1 / (np.arange(1000) + 20)
    item_factors = rng.normal(size=(1000, 4))
    rows = []
    for user in range(n_users):
        items = rng.choice(1000, 40, replace=False, p=popularity / popularity.sum())
        ratings = np.clip(
            np.rint(
                3.3
                + item_factors[items] @ rng.normal(size=4) / 2
                + rng.normal(0, 0.6, 40)
            ),
            1,
            5,
        )
        rows += zip([user] * 40, items.tolist(), ratings.tolist())
    return rows


@pytest.mark.parametrize("is_dense", [False, True])
def test_approximate_neighbors_have_exact_similarities_and_high_recall(
    spark, sample_dir, is_dense
):
    training = (
        TrainingSet(create_df(spark, generate_dense_ratings(4000)))
        if is_dense
        else load_training_set(spark, sample_dir)
    )
    dense = DenseRatings(training.ratings.collect())
    scores = dense.similarity()
    exact = np.sort(scores, axis=1)[:, -30:]

    actual = approx_nearest_neighbors(training.vectors, 30).toArrow().to_pandas()
    users, neighbors = (
        np.searchsorted(dense.users, actual[column])
        for column in ("user_id", "neighbor_id")
    )
    assert (
        np.allclose(actual.similarity, scores[users, neighbors], rtol=0, atol=2e-9)
        and actual.similarity.min() > 0
    )
    assert (actual.similarity >= exact[users, 0]).sum() >= 0.95 * (exact > 0).sum()

    entries = (
        defer_low_weight_entries(training.vectors.weights, 30, 0.1)
        .toArrow()
        .to_pandas()
    )
    product_counts = entries.groupby("item_id").weight.transform("size")
    assert (
        product_counts[entries.is_deferred].sum()
        > (0.4 if is_dense else 0.15) * product_counts.sum()
    )


@pytest.mark.parametrize(
    ("warehouse", "tolerance"), [("sample_dir", 0.06), ("awkward_dir", 0.0)]
)
def test_storage_estimate(request, spark, warehouse, tolerance):
    data_dir = request.getfixturevalue(warehouse)
    overlap = DenseRatings(
        load_rating_log(spark, data_dir).drop("rated_at").collect()
    ).overlap
    estimate = similarity.approx_similarity_storage(spark, data_dir).first()
    assert estimate[:3] == (len(overlap), overlap.size, overlap.sum())
    assert estimate.overlapping_pairs == pytest.approx(
        np.count_nonzero(overlap), rel=tolerance
    )
    assert estimate.storage_bytes == 8 * estimate.overlapping_pairs


def test_matrix_growth(spark, sample_dir):
    exact = run_duckdb_query(
        sample_dir,
        f"""WITH dated AS (SELECT *, date_trunc('month', {sql_parts.RATED_ON})::DATE AS month FROM {LOG})
            SELECT until, count(*), count(DISTINCT user_id), count(DISTINCT item_id), count(DISTINCT (user_id, item_id))
            FROM dated JOIN (SELECT DISTINCT month AS until FROM dated) ON month <= until GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(statistics.approx_matrix_growth(spark, sample_dir).collect())
    for estimate, expected in zip(
        estimates, zip(*exact.to_pydict().values()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_error_quantiles(spark, sample_dir):
    predictions = run_duckdb_query(
        sample_dir, f"FROM {sql_parts.simple_predictions(TRAIN, TEST)}"
    ).to_pandas()
    quantiles = evaluation.approx_error_quantiles(spark, sample_dir).collect()
    assert len(quantiles) == 16
    for method, percentile, n_scored, value in quantiles:
        errors = (
            (predictions.rating - predictions[f"{method}_prediction"]).abs().dropna()
        )
        assert n_scored == len(errors)
        assert (
            100 * (errors < value - 1e-9).mean() - 0.1
            <= percentile
            <= 100 * (errors <= value + 1e-9).mean() + 0.1
        )


@pytest.mark.parametrize(
    ("tolerance", "grows"), [(0.1, False), (0.03, True), (1e-9, True)]
)
def test_sample_grows_until_knn_mae_is_within_tolerance(
    spark, sample_dir, tolerance, grows
):
    exact = run_duckdb_query(
        sample_dir, f"FROM {sql_parts.errors_by_k(TRAIN, TEST, [30, 300])} ORDER BY k"
    ).to_pylist()
    training, test = held_out(spark, sample_dir)
    estimates = sorted(approx_knn_mae(training, test, [30, 300], tolerance).collect())
    assert estimates == [
        (row["k"], row["n_scored"], pytest.approx(row["mae"], abs=tolerance))
        for row in exact
    ]
    initial_size, *later_sizes = (sample.count() for sample in training._polls)
    assert initial_size < exact[0]["n_scored"] and bool(later_sizes) == grows
