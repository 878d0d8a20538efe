"""Test trained models against exact solutions, brute-force rankings and held-out ratings."""

import numpy as np
import pytest

from kindred.jobs.training import train_association_model, train_factor_model
from kindred.operators.evaluation import mean_absolute_error
from kindred.operators.learning.biases import fit_rating_biases
from kindred.operators.learning.blend import fit_blend_weights
from kindred.operators.learning.factors import FactorModel, FactorSettings
from kindred.operators.predictors import predict_baseline
from kindred.operators.ratings import deduplicate_by_max_rating
from kindred.queries.inputs import held_out, movies
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.plan_metrics import measure_shuffle_bytes
from tests.sample_data import GUEST_USER_ID, create_df, generate_skewed_ratings


def test_bias_fit_iterations_do_not_shuffle_ratings(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    id_exprs = (
        "pmod(xxhash64(id, 1), 1000) AS user_id",
        "pmod(xxhash64(id, 2), 1000) AS item_id",
    )
    ratings = (
        spark.range(100_000)
        .selectExpr(*id_exprs)
        .selectExpr("*", "1D + user_id % 3 + item_id % 3 AS rating")
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: fit_rating_biases(ratings).collect())
        < 80 * 100_000
    )


def test_constant_predictor_gets_zero_blend_weight(worked, worked_test):
    stddev = float(np.std([row.rating for row in worked_test.collect()]))
    assert_rows(
        fit_blend_weights(worked, worked_test, ["global"]),
        [("global", 0.0, stddev, 6), ("intercept", 3.0, stddev, 6)],
    )


@pytest.fixture(scope="module")
def baseline_mae(spark, sample_dir):
    return (
        mean_absolute_error(predict_baseline(*held_out(spark, sample_dir))).first().mae
    )


@pytest.fixture(scope="module")
def factor_model(spark, sample_dir, tmp_path_factory):
    return train_factor_model(
        held_out(spark, sample_dir)[0].ratings, str(tmp_path_factory.mktemp("factors"))
    )


def test_hot_key_split_across_tasks_matches_exact_solution(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    ratings = deduplicate_by_max_rating(
        create_df(spark, generate_skewed_ratings(seed=32))
    )
    model = FactorModel.fit(ratings, FactorSettings(iterations=2, regularization=0.1))
    guest = model.users.filter(f"user_id = {GUEST_USER_ID}").first()
    guest_rows = (
        ratings.filter(f"user_id = {GUEST_USER_ID}")
        .join(model.items, "item_id")
        .collect()
    )
    vectors = np.array([row.item_vector for row in guest_rows])
    residuals = [row.rating - row.item_bias - guest.user_base for row in guest_rows]
    exact = np.linalg.solve(
        vectors.T @ vectors + 0.1 * len(guest_rows) * np.eye(model.rank),
        vectors.T @ residuals,
    )
    assert guest.user_vector == pytest.approx(exact, abs=1e-12)


def test_factor_recommendations_match_brute_force(spark, sample_dir, factor_model):
    ratings = held_out(spark, sample_dir)[0].ratings
    titles = movies(spark, sample_dir)
    catalogue = sorted(row.item_id for row in titles.dropna().collect())
    factors_by_item = {
        row.item_id: [row.item_bias, *row.item_vector]
        for row in factor_model.items.collect()
    }
    item_factors = np.array(
        [
            factors_by_item.get(item, [0.0] * (factor_model.rank + 1))
            for item in catalogue
        ]
    )
    rated_pairs = {row[:2] for row in ratings.collect()}
    expected = []
    for user in factor_model.users.collect():
        scores = np.round(item_factors @ [1.0, *user.user_vector], 9)
        unrated = [
            i
            for i in np.argsort(-scores, kind="stable")
            if (user.user_id, catalogue[i]) not in rated_pairs
        ]
        for rank, i in enumerate(unrated[:5], 1):
            expected.append(
                (user.user_id, rank, catalogue[i], float(user.user_base + scores[i]))
            )
    assert_rows(
        factor_model.recommend(ratings, titles).select(
            "user_id", "rank", "item_id", "score"
        ),
        expected,
    )


@pytest.mark.parametrize("penalty", [0.001, 0.03])
def test_association_recommendations_match_brute_force(
    spark, configure, tmp_path, penalty
):
    configure({"spark.kindred.block_ratings": 40})
    rows = [*generate_skewed_ratings(seed=31), (600, 600, 3.0)]
    dense = DenseRatings(rows)
    ratings = deduplicate_by_max_rating(create_df(spark, rows))
    catalogue = [item for item in dense.items if item % 7]
    titles = create_df(
        spark, [(item, "") for item in catalogue], "item_id long, title string"
    )
    model = train_association_model(ratings, titles, str(tmp_path), penalty)

    item_to_user = dense.rated.T / (dense.rated.sum(axis=0)[:, None] + 10)
    user_to_item = np.nan_to_num((dense.ratings - 1) / 4) / dense.rated.sum(
        axis=1, keepdims=True
    )
    association_weights = np.maximum(item_to_user @ user_to_item - penalty, 0)
    scores = np.round(dense.rated @ association_weights, 9)
    scores = np.where(scores > 0, scores, -1 / dense.rated.sum(axis=0))
    expected = []
    for user, user_scores, rated in zip(dense.users, scores, dense.rated):
        unrated = [
            i
            for i in np.argsort(-user_scores, kind="stable")
            if not rated[i] and dense.items[i] in catalogue
        ]
        expected += [
            (user, rank, dense.items[i], "", float(user_scores[i]))
            for rank, i in enumerate(unrated[:5], 1)
        ]
    assert_rows(model.recommend(ratings, titles), expected)
