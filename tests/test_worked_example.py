"""Test statistics, neighbors and predictions on 20 ratings, with expected values derived from the formulas."""

from datetime import UTC, date, datetime
from math import log2

import pytest

from kindred.functions.scale import Scale
from kindred.operators import (
    evaluation,
    neighbor_lists,
    ratings,
    recommend,
    statistics,
    validation,
)
from kindred.operators.predictors import TrainingSet, predict
from kindred.operators.similarity import neighbors, pairs, vectors
from kindred.sources.warehouse import SCHEMAS
from tests.compare import assert_rows
from tests.sample_data import WORKED_TEST, WORKED_TRAIN, create_df

PREDICTIONS = [
    ("global", {}, [3.3] * 6),
    ("User", {}, [3, 3, 3, 3, 3.5, 4]),
    ("ITEM", {}, [3.75, 3.333333, 2.5, 3, 3.75, 3.3]),
    ("baseline", {}, [3.65, 3.333333, 2.366667, 2.888889, 4.0625, 4]),
    (
        "popularity",
        {"threshold": 3},
        [2.937305, 2.166667, 1.999113, 1.944444, 3.238867, 1.142278],
    ),
    ("cosine", {}, [4.222918, 2.554821, 2.244220, 3.401492, 3.5, 4]),
    ("jaccard", {}, [3.729412, 3.333333, 2.573333, 2.875, 3.5, 4]),
    ("knn", {"k": 2}, [4.246235, 5, 1.487146, 3, 3.5, 4]),
    ("knn_with_self", {"k": 1}, [3, 3, 3, 3, 3.5, 4]),
    ("knn_with_self", {"k": 2}, [5, 3, 1.666667, 3, 3.5, 4]),
]


def test_profile(worked):
    assert_rows(
        statistics.rating_profile(worked.ratings),
        [
            ("user", 6, 3.3, 3.0, 4.0, 3.333333, 0.833333, False),
            ("item", 7, 3.3, 2.0, 5.0, 3.333333, 0.571429, False),
        ],
    )


def test_ratio_close_threshold_is_inclusive(worked):
    deviations_df = statistics.absolute_deviation(
        statistics.user_averages(worked.ratings), 3.5, epsilon=0.5
    )
    assert_rows(deviations_df.agg(*statistics.ratio_close()), [(1.0, True)])


def test_norms(worked):
    expected = enumerate(
        [1.414214, 1.581139, 1.581139, 1.229273, 1.166190, 1.563472], 1
    )
    assert_rows(
        vectors.user_norms(worked.ratings).select("user_id", "user_norm"), expected
    )


def test_users_per_item_supports_pagination(worked):
    pages_df = ratings.users_per_item(worked.ratings.filter("item_id = 1"), page_span=3)
    assert_rows(pages_df, [(1, 0, [1, 2], 2), (1, 1, [3], 1), (1, 2, [6], 1)])


def test_score_user_pairs_includes_non_overlapping_and_self_pairs(spark, worked):
    pairs_df = create_df(
        spark,
        [(1, 3), (3, 4), (1, 5), (2, 2), (1, 99)],
        "user_id long, neighbor_id long",
    )
    assert_rows(
        pairs.score_user_pairs(worked.vectors.weights, pairs_df),
        [
            (1, 3, -0.894427, 2),
            (3, 4, 0.0, 3),
            (1, 5, 0.0, 0),
            (2, 2, 1.0, 4),
            (1, 99, 0.0, 0),
        ],
    )


def test_overlap_stats_include_non_overlapping_and_self_pairs(worked):
    assert_rows(pairs.overlap_stats(worked.vectors), [(0, 4, 1.888889, 1.307622, 208)])


def test_zero_similarity_ranks_above_negative_similarity(worked):
    neighbors_df = neighbors.nearest_neighbors(worked.vectors, k=5).filter(
        "user_id IN (3, 5)"
    )
    assert_rows(neighbors_df, [(3, 2, -0.6, 3, 4), (3, 6, -0.876460, 3, 5)])


def test_declared_users_without_ratings_displace_negative_neighbors_from_top_k(worked):
    neighbors_df = neighbors.nearest_neighbors(
        worked.vectors, k=5, population=7
    ).filter("user_id = 3")
    assert_rows(neighbors_df, [(3, 2, -0.6, 3, 5)])


def test_neighbor_ties_are_broken_by_lowest_id(worked):
    neighbors_df = neighbors.nearest_neighbors_with_self(
        worked.vectors, k=3, metric="Jaccard"
    ).filter("user_id = 1")
    assert_rows(neighbors_df, [(1, 1, 1.0, 3, 1), (1, 6, 0.5, 2, 2), (1, 2, 0.4, 2, 3)])


@pytest.mark.parametrize(("model", "options", "expected"), PREDICTIONS)
def test_predictions(worked, worked_test, model, options, expected):
    expected_rows = [
        (*target, float(prediction))
        for target, prediction in zip(WORKED_TEST, expected)
    ]
    assert_rows(predict(worked, worked_test, model, **options), expected_rows)


def test_custom_rating_scale_rescales_predictions(spark, worked_test):
    training = TrainingSet(
        create_df(spark, [(u, i, 25 * (r - 3)) for u, i, r in WORKED_TRAIN]),
        Scale(-50, 50),
    )
    for model, options, expected in PREDICTIONS[4:6]:
        expected_rows = [
            (*target, 25.0 * (prediction - 3))
            for target, prediction in zip(WORKED_TEST, expected)
        ]
        assert_rows(
            predict(training, worked_test, model, **options),
            expected_rows,
            tolerance=25e-6,
        )


def test_predict_rejects_invalid_model_metric_or_k(worked, worked_test):
    with pytest.raises(ValueError, match="Unknown model 'median'"):
        predict(worked, worked_test, "median")
    with pytest.raises(ValueError, match="Unknown metric 'pearson'"):
        predict(worked, worked_test, "knn", metric="pearson")
    with pytest.raises(ValueError, match="at least one place"):
        predict(worked, worked_test, "knn", k=0)


def test_knn_mae_is_computed_for_every_k(worked, worked_test):
    mae_df = evaluation.knn_mae_by_k(worked, worked_test, range(1, 7)).select(
        "k", "mae"
    )
    assert_rows(
        mae_df,
        enumerate([0.638889, 0.876515, 0.635648, 0.802315, 0.836372, 0.487242], 1),
    )


def test_unseen_user_is_counted_but_not_scored(spark, worked):
    predictions_df = predict(
        worked, create_df(spark, [*WORKED_TEST, (9, 1, 5.0)]), "baseline"
    )
    assert_rows(evaluation.mean_absolute_error(predictions_df), [(0.537269, 6, 7)])
    assert_rows(
        evaluation.mean_absolute_error(predictions_df, over_all_targets=True),
        [(0.537269 * 6 / 7, 6, 7)],
    )


@pytest.mark.parametrize(
    ("baseline_mae", "marked"),
    [(0.81, [(1, True, False), (4, False, True)]), (0.1, [])],
)
def test_lowest_k_and_closest_k_can_differ(worked, worked_test, baseline_mae, marked):
    by_k_df = evaluation.select_k(worked, worked_test, range(1, 7), baseline_mae)
    assert_rows(
        by_k_df.filter("is_lowest_k OR is_closest_k").select(
            "k", "is_lowest_k", "is_closest_k"
        ),
        marked,
    )


def test_recommendations(spark, worked):
    titles_df = create_df(
        spark,
        [(item, f"Movie {item}") for item in range(1, 8)] + [(8, None)],
        "item_id long, title string",
    )

    def get_first_user_recs(recs_df):
        return recs_df.filter("user_id = 1").select("rank", "item_id", "prediction")

    baseline_recs_df = recommend.recommend_all(
        worked.baseline, worked.ratings, titles_df
    )
    assert_rows(
        get_first_user_recs(baseline_recs_df),
        [(1, 6, 5.0), (2, 4, 3.65), (3, 5, 3.333333), (4, 7, 1.8)],
    )
    knn_recs_df = neighbor_lists.recommend_all_knn(worked.vectors, titles_df, k=3)
    assert_rows(
        get_first_user_recs(knn_recs_df),
        [(1, 5, 5.0), (2, 4, 4.246235), (3, 6, 3.0), (4, 7, 3.0)],
    )


def test_ranking_quality(spark, worked):
    # Items ranked by mean rating: 6, 1, 4, 5, 2, 3, 7. User 2 has too few candidate items and user 9 is unseen.
    test_rows = [
        (1, item, r)
        for item, r in [
            (6, 2.0),
            (6, 5.0),
            (1, 1.0),
            (4, 4.0),
            (5, 3.0),
            (2, 2.0),
            (7, 5.0),
        ]
    ]
    test_rows += [(2, item, 5.0) for item in range(1, 6)] + [
        (9, item, 5.0) for item in range(1, 8)
    ]
    dcg, idcg = (
        sum(r / log2(i + 2) for i, r in enumerate(gains))
        for gains in ([5, 1, 4, 3, 2], [5, 5, 4, 3, 2])
    )
    assert_rows(
        evaluation.ranking_quality(worked, create_df(spark, test_rows), ["item"]),
        [("item", 1, 0.4, dcg / idcg)],
    )


def test_error_by_segment(spark, worked):
    # Users 5 and 6 have two and three ratings, item 1 has four, and user 9 and item 8 have none.
    test_df = create_df(spark, [(5, 1, 4.0), (6, 8, 3.0), (9, 1, 1.0)])
    by_user = [
        ("user", 0, 1, 0, None, None),
        ("user", 1, 1, 1, 0.0625, 0.5),
        ("user", 3, 1, 1, 1.0, 1.0),
    ]
    by_item = [("item", 0, 1, 1, 1.0, 1.0), ("item", 3, 2, 1, 0.0625, 0.5)]
    assert_rows(
        evaluation.error_by_segment(worked, test_df, floors=(0, 1, 3)),
        by_user + by_item,
    )


def test_calibration(worked, worked_test):
    expected_bins = [
        ("user", 6, 4, 3.0, 2.75, 0.75),
        ("user", 7, 1, 3.5, 4.0, 0.5),
        ("user", 8, 1, 4.0, 3.0, 1.0),
    ]
    assert_rows(
        evaluation.prediction_calibration(worked, worked_test, ["user"]), expected_bins
    )


def test_exposure(spark, worked):
    recs_df = create_df(
        spark,
        [(1, 1, 8), (1, 2, 4), (2, 1, 4), (2, 2, 6)],
        "user_id long, rank long, item_id long",
    )
    expected = [
        ("some", 4, 2, 1, 4, 0.5),
        ("some", 6, 1, 0, 1, 0.75),
        ("some", 8, 1, 1, 0, 1.0),
    ]
    assert_rows(
        recommend.recommendation_exposure({"some": recs_df}, worked.baseline), expected
    )


def test_cross_validation_excludes_held_out_fold_from_training(spark):
    # Fold 0 is the last two rows. Without them the means are 3 overall, 2 for user 1 and 5 for item 4 (deviation 1).
    ratings_df = create_df(
        spark, [(1, 1, 2.0), (2, 4, 5.0), (2, 1, 2.0), (1, 4, 4.0), (3, 2, 1.0)]
    )
    expected = [
        (0, "global", 1.5, 2, 2),
        (0, "user", 2.0, 1, 2),
        (0, "item", 1.5, 2, 2),
        (0, "baseline", 1.0, 1, 2),
    ]
    assert_rows(
        validation.cross_validate_simple_models(ratings_df).filter("fold = 0"), expected
    )


def test_backtest_trains_on_all_previous_quarters(spark):
    # In Q2, user 2's mean of 3 is adjusted by item 1's deviation of 1/2. By Q4 that user's mean is 4.
    rows = [
        (1, 1, 4.0, 1),
        (1, 2, 2.0, 2),
        (2, 2, 3.0, 3),
        (2, 1, 5.0, 4),
        (3, 1, 1.0, 6),
        (2, 9, 2.0, 12),
    ]
    timestamped_rows = [
        (*row[:3], datetime(2023, row[3], 1, tzinfo=UTC)) for row in rows
    ]
    backtest_df = validation.backtest_baseline(
        create_df(spark, timestamped_rows, SCHEMAS["ratings"])
    )
    expected = [(1, None, 0, 3), (4, 1.0, 1, 2), (10, 2.0, 1, 1)]
    assert_rows(
        backtest_df, [(date(2023, month, 1), *metrics) for month, *metrics in expected]
    )
