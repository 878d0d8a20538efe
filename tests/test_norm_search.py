"""Tests that the pruned index search matches brute force and scales subquadratically."""

from functools import cache

import numpy as np
import pytest

from kindred.jobs.sheet_index import SheetIndex, index_ratings
from kindred.operators.predictors import TrainingSet, predict_knn_with_self
from kindred.operators.similarity import neighbors, norm_search
from kindred.operators.similarity.tiles import SearchSpec, Tiles
from tests.brute_force import DenseRatings, top_k_cosine_neighbors
from tests.compare import assert_rows
from tests.plan_metrics import measure_shuffle_bytes
from tests.sample_data import (
    create_df,
    generate_long_tail_ratings,
    generate_skewed_ratings,
)

FORCE_PRUNING = {"spark.kindred.pruning_products": 0}
TINY_LIMITS = {
    f"spark.kindred.{name}": n
    for name, n in (("long_raters", 6), ("paired_items", 7), ("part_raters", 3))
}


@pytest.fixture
def work(monkeypatch):
    """Record the number of postings and cells a search compares and the number of terms in its exact scores."""
    counts = []
    original_meet = norm_search.meet
    original_exact_scores = norm_search.exact_scores

    def meet_spy(*args):
        comparisons_df = original_meet(*args)
        counts.append(comparisons_df.count())
        return comparisons_df

    def exact_scores_spy(*args):
        scores_df = original_exact_scores(*args)
        counts.append(scores_df.selectExpr("nvl(sum(overlap), 0)").first()[0])
        return scores_df

    monkeypatch.setattr(norm_search, "meet", meet_spy)
    monkeypatch.setattr(norm_search, "exact_scores", exact_scores_spy)
    return counts


@cache
def vectors_of(spark, n_users: int):
    return TrainingSet(create_df(spark, generate_long_tail_ratings(n_users))).vectors


@pytest.mark.parametrize("k", [2, 110])
def test_pruning_is_exact_with_identical_users_guest_and_negative_similarities(
    spark, configure, k
):
    configure(FORCE_PRUNING | TINY_LIMITS | {"spark.kindred.block_ratings": 40})
    rows = generate_skewed_ratings(seed=11)
    vectors = TrainingSet(create_df(spark, rows)).vectors
    assert neighbors.should_prune(
        Tiles(vectors.weights, vectors.weights), SearchSpec("cosine", k)
    )
    assert_rows(
        neighbors.nearest_neighbors(vectors, k), DenseRatings(rows).neighbors(k)
    )


def test_long_tail_predictions_match_brute_force(spark, configure):
    configure(
        FORCE_PRUNING
        | {"spark.kindred.long_raters": 20, "spark.kindred.paired_items": 30}
    )
    targets = [
        (user, item, 3.0) for user in range(1500) for item in (user % 7, user % 400)
    ]
    rows = generate_long_tail_ratings(1500, n_items=2000)
    predictions_df = predict_knn_with_self(
        TrainingSet(create_df(spark, rows)), create_df(spark, targets), k=6
    )
    assert_rows(
        predictions_df, DenseRatings(rows).predictions(targets, 6, include_self=True)
    )


def test_search_cost_grows_subquadratically_with_user_count(spark, work):
    costs = []
    for n_users in (3000, 12_000):
        weights = vectors_of(spark, n_users).weights
        neighbors_df = neighbors.pruned_neighbors(weights, weights, 10).filter(
            "user_id % 10 = 0"
        )
        assert_rows(
            neighbors_df,
            top_k_cosine_neighbors(
                generate_long_tail_ratings(n_users), range(0, n_users, 10), 10
            ),
        )
        costs.append((sum(work), Tiles(weights, weights).products))
        work.clear()
    pruned_growth, unpruned_growth = np.divide(costs[1], costs[0])
    assert unpruned_growth > 15 and pruned_growth < 9 and costs[1][0] < costs[1][1] / 5


def test_users_tied_on_two_hot_items_are_pruned_by_id(spark, work):
    rows = [
        row
        for user in range(3000)
        for row in ((user, -1, 5.0), (user, -2, 4.0), (user, user, 1.0))
    ]
    weights = TrainingSet(create_df(spark, rows)).vectors.weights
    assert_rows(
        neighbors.pruned_neighbors(weights, weights, 3),
        top_k_cosine_neighbors(rows, range(3000), 3),
    )
    assert sum(work) < 300 * 3000


@pytest.mark.parametrize("k", [1, 60])
def test_block_indexes_are_exact_with_identical_users_guest_and_extreme_ids(
    spark, configure, k
):
    limits = {
        "copied_ratings": 0,
        "tile_values": 1500,
        "tile_pairs": 400,
        "block_ratings": 40,
        "prolific_items": 40,
    }
    configure({f"spark.kindred.{name}": limit for name, limit in limits.items()})
    rows = generate_skewed_ratings(seed=11)
    weights = TrainingSet(create_df(spark, rows)).vectors.weights
    expected = [row for row in DenseRatings(rows).neighbors(k) if row[2] > 0]
    assert_rows(neighbors.pruned_neighbors(weights, weights, k), expected)


def test_large_search_does_not_shuffle_postings_or_candidates(spark, configure):
    configure({"spark.kindred.copied_ratings": 100_000})
    rows = generate_long_tail_ratings(3000)
    weights = vectors_of(spark, 3000).weights
    expected = top_k_cosine_neighbors(rows, range(3000), 3)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_rows(neighbors.pruned_neighbors(weights, weights, 3), expected),
    )
    assert 0 < shuffle_bytes < 100 * len(rows)


def test_pruning_depends_on_products_per_rating(spark, configure):
    weights = vectors_of(spark, 3000).weights
    assert not neighbors.should_prune(Tiles(weights, weights), SearchSpec("cosine", 10))
    configure({"spark.kindred.pruning_products": 100})
    tiles = Tiles(weights, weights)
    specs = [
        SearchSpec("cosine", 10),
        SearchSpec("cosine", 900),
        SearchSpec("jaccard", 10),
        SearchSpec("cosine", 10, min_overlap=2),
    ]
    assert [neighbors.should_prune(tiles, spec) for spec in specs] == [
        True,
        False,
        False,
        False,
    ]


def test_bulk_sheet_search_is_exact_without_shuffling_candidates(
    spark, tmp_path, configure
):
    rows = generate_long_tail_ratings(1500)
    index_ratings(
        create_df(spark, [row for row in rows if row[0] < 1200]), str(tmp_path), k=30
    )
    index = SheetIndex.load(spark, str(tmp_path))
    query_vectors = TrainingSet(
        create_df(spark, [row for row in rows if row[0] >= 1000])
    ).vectors
    expected = [row[:3] for row in top_k_cosine_neighbors(rows, range(1000, 1500), 30)]
    configure({"spark.kindred.copied_ratings": 100_000})

    def run_search():
        assert_rows(
            index._neighbors(query_vectors, 30, 1499).select(
                "user_id", "neighbor_id", "similarity"
            ),
            expected,
        )

    assert 0 < measure_shuffle_bytes(spark, run_search) < 60 * len(rows)
