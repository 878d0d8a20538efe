"""Test that a wide guest user (many ratings) who fits in a stored block is scored there, avoiding joins on all ratings."""

from functools import partial

import pytest

from kindred.operators import evaluation
from kindred.operators.predictors import (
    TrainingSet,
    predict_cosine,
    predict_jaccard,
    predict_knn,
)
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.plan_metrics import measure_total_shuffle_bytes
from tests.sample_data import create_df, generate_long_tail_ratings

GUEST_USER_ID = -1
ROWS = generate_long_tail_ratings(1500, n_items=600, flatness=100) + [
    (GUEST_USER_ID, item, 1.0 + item % 5) for item in range(500)
]
TARGETS = [(user, user * 7 % 600, 1.0 + user % 5) for user in range(1500)]
TARGETS += [(GUEST_USER_ID, item, 3.0) for item in range(300, 600)]

STORED_BLOCK_SETTINGS = {
    "spark.kindred.copied_ratings": 0,
    "spark.kindred.broadcast_ratings": 0,
    "spark.kindred.tile_values": 100_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def training(spark):
    training_set = TrainingSet(create_df(spark, ROWS))
    assert training_set.vectors.most_items == 500
    return training_set


def assert_wide_user_shuffle_bounded(spark, training, configure, evaluate):
    def run_evaluation():
        return evaluate(training, create_df(spark, TARGETS))

    expected = []
    configure(STORED_BLOCK_SETTINGS | {"spark.kindred.block_ratings": 500})
    baseline_bytes = measure_total_shuffle_bytes(
        spark, lambda: expected.extend(run_evaluation().collect())
    )
    configure({"spark.kindred.block_ratings": 499})
    assert (
        0
        < measure_total_shuffle_bytes(
            spark, lambda: assert_rows(run_evaluation(), expected)
        )
        < 1.15 * baseline_bytes
    )


def test_wide_user_keeps_mae_comparison_shuffle_bounded(spark, training, configure):
    evaluate = partial(evaluation.judge_against_given_mae, given_mae=1.0)
    assert_wide_user_shuffle_bounded(spark, training, configure, evaluate)


@pytest.mark.parametrize(("more_targets", "is_joined"), [(0, False), (30_000, True)])
def test_wide_user_predictions_are_exact_with_or_without_join_fallback(
    spark, training, configure, more_targets, is_joined
):
    configure(
        STORED_BLOCK_SETTINGS
        | {"spark.kindred.block_ratings": 499, "spark.kindred.strip_blocks": 1}
    )
    targets_df = create_df(
        spark,
        TARGETS + [(GUEST_USER_ID, 1000 + item, 3.0) for item in range(more_targets)],
    )
    reference = DenseRatings(ROWS)
    tiles = training.poll(targets_df)._tiles
    assert tiles.has_wide_users and tiles.grid_shape[1] > 1
    assert tiles.with_wide_users.has_wide_users == is_joined
    for predictions_df, expected in (
        (predict_knn(training, targets_df, 30), reference.predictions(TARGETS, 30)),
        (predict_cosine(training, targets_df), reference.predictions(TARGETS, None)),
        (
            predict_jaccard(training, targets_df),
            reference.predictions(TARGETS, None, metric="jaccard"),
        ),
    ):
        assert_rows(predictions_df.filter("item_id < 1000"), expected)


def test_wide_user_keeps_select_k_shuffle_bounded(spark, training, configure):
    assert_wide_user_shuffle_bounded(spark, training, configure, evaluation.select_k)
