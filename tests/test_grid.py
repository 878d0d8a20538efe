"""Test that tiling over stored blocks matches brute force without shuffling a copy of the rating lists per block."""

from collections import Counter
from functools import partial

import pytest

from kindred.jobs.refresh import StoredNeighbors
from kindred.operators.predictors import (
    TrainingSet,
    predict_cosine,
    predict_jaccard,
    predict_knn,
)
from kindred.operators.similarity import neighbors, pairs
from kindred.operators.similarity.tiles import SearchSpec, Tiles
from kindred.plans.scratch import materialize
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.plan_metrics import measure_shuffle_bytes
from tests.sample_data import (
    create_df,
    generate_long_tail_ratings,
    generate_skewed_ratings,
)

ROWS = generate_skewed_ratings(seed=11)
DENSE = DenseRatings(ROWS)
TARGETS = generate_skewed_ratings(seed=12, n_users=100)

# Large enough to include some, but not all, neighbors with negative similarity.
LARGE_K = len(DENSE.users) - 25


def limits(**overrides: int) -> dict[str, int]:
    defaults = {
        "copied_ratings": 0,
        "broadcast_ratings": 0,
        "tile_values": 2500,
        "tile_pairs": 4000,
    }
    return {
        f"spark.kindred.{name}": limit for name, limit in (defaults | overrides).items()
    }


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(create_df(spark, ROWS))


@pytest.mark.parametrize(
    ("more", "metric", "k"),
    [({}, "cosine", LARGE_K), ({}, "jaccard", 3), ({"hit_raters": 25}, "cosine", 2)],
)
def test_neighbors_and_knn_predictions_match_brute_force(
    spark, training, configure, more, metric, k
):
    configure(limits(**more))
    assert min(Tiles(training.vectors.weights, training.vectors.weights).grid_shape) > 1
    assert_rows(
        neighbors.nearest_neighbors(training.vectors, k, metric),
        DENSE.neighbors(k, metric),
    )
    assert_rows(
        predict_knn(training, create_df(spark, TARGETS), k, metric),
        DENSE.predictions(TARGETS, k, metric=metric),
    )


def test_blocks_with_disjoint_items_do_not_affect_results(spark, configure):
    configure(limits(tile_values=1000, block_ratings=100))
    rows = [
        (user, user // 10 * 4 + item, 1.0 + (user * item + item) % 5)
        for user in range(90)
        for item in range(4)
    ]
    dense = DenseRatings(rows)
    training = TrainingSet(create_df(spark, rows))
    targets = create_df(spark, rows[::3])
    assert training.poll(targets)._tiles.grid_shape[1] > 2
    assert_rows(neighbors.nearest_neighbors(training.vectors, 4), dense.neighbors(4))
    assert_rows(predict_knn(training, targets, k=4), dense.predictions(rows[::3], 4))
    assert_rows(predict_cosine(training, targets), dense.predictions(rows[::3], None))
    counts = Counter(dense.overlap.astype(int).ravel())
    assert_rows(
        pairs.overlap_histogram(training.vectors).drop("n_self_pairs"), counts.items()
    )


def assert_predicts_without_replication(spark, configure, predict, k):
    configure(limits(block_ratings=400, tile_values=100_000))
    rows = generate_long_tail_ratings(1500, n_items=600, flatness=100)
    training = TrainingSet(create_df(spark, rows))
    targets = [(user, user % 600, 3.0) for user in range(1500)]
    expected = DenseRatings(rows).predictions(targets, k)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_rows(predict(training, create_df(spark, targets)), expected),
    )
    assert 0 < shuffle_bytes < 150 * len(rows)


def test_all_rater_predictions_do_not_shuffle_replicated_ratings(spark, configure):
    assert_predicts_without_replication(spark, configure, predict_cosine, None)


def test_knn_predictions_do_not_shuffle_replicated_ratings(spark, configure):
    assert_predicts_without_replication(
        spark, configure, partial(predict_knn, k=10), 10
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return ratings and their training set, where nearly every user overlaps with users in every block."""
    rows = generate_long_tail_ratings(1500, n_items=600, flatness=100)
    return rows, TrainingSet(create_df(spark, rows))


def test_top_k_candidates_are_pruned_across_blocks_before_shuffle(
    spark, crowd, configure
):
    rows, training = crowd
    configure(limits(block_ratings=400, tile_values=30_000, tile_pairs=100_000))
    tiles = Tiles(training.vectors.weights, training.vectors.weights)
    actual = SearchSpec("cosine", 40).in_tiles(tiles, training.vectors.n_users)
    assert tiles.grid.right.n_blocks > 4
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows(actual, DenseRatings(rows).neighbors(40))
    )
    assert 0 < shuffle_bytes < 15 * len(rows)


@pytest.fixture(scope="module")
def circle(spark):
    """Build a dataset of 90 mostly overlapping users, each with identical users in other blocks."""
    items_by_group = {
        group: [item for item in range(12) if (group + item) % 3] for group in range(29)
    }
    rows = [
        (user, item, 1.0 + (user % 29 * item % 13) % 5)
        for user in range(90)
        for item in items_by_group[user % 29]
    ]
    targets = [(user, item, 3.0) for user in range(90) for item in (user % 12, 5)]
    return DenseRatings(rows), TrainingSet(create_df(spark, rows)), targets


@pytest.mark.parametrize(
    ("metric", "k", "strip_blocks"),
    [("cosine", 70, 3), ("jaccard", 3, 4), ("cosine", 1, 32)],
)
def test_ties_and_negative_similarities_are_exact_across_strips(
    spark, circle, configure, metric, k, strip_blocks
):
    dense, training, targets = circle
    configure(limits(tile_values=900, block_ratings=100, strip_blocks=strip_blocks))
    assert Tiles(training.vectors.weights, training.vectors.weights).grid_shape[1] > 4
    assert_rows(
        neighbors.nearest_neighbors(training.vectors, k, metric),
        dense.neighbors(k, metric),
    )
    assert_rows(
        predict_knn(training, create_df(spark, targets), k, metric),
        dense.predictions(targets, k, metric=metric),
    )


def test_all_rater_deviations_are_not_shuffled_per_block(spark, crowd, configure):
    rows, training = crowd
    configure(limits(block_ratings=400, tile_values=30_000))
    targets = [(user, item, 3.0) for user in range(1500) for item in range(10)]
    voting = training.poll(create_df(spark, targets))
    deviations = voting.deviations_of_all(["cosine", "jaccard"])
    assert voting._tiles.grid.right.n_blocks > 4
    assert (
        0
        < measure_shuffle_bytes(spark, deviations.collect)
        < 15 * len(rows) + 60 * len(targets)
    )


@pytest.mark.parametrize(
    ("predict", "metric"), [(predict_cosine, "cosine"), (predict_jaccard, "jaccard")]
)
def test_all_rater_predictions_are_exact_across_strips(
    spark, circle, configure, predict, metric
):
    dense, training, rows = circle
    configure(limits(tile_values=900, block_ratings=100, strip_blocks=3))
    targets = create_df(spark, rows)
    assert training.poll(targets)._tiles.grid_shape[1] > 3
    assert_rows(
        predict(training, targets), dense.predictions(rows, None, metric=metric)
    )


def test_pairwise_similarity_does_not_shuffle_replicated_ratings(
    spark, crowd, configure
):
    rows, training = crowd

    def sample_pairs():
        return pairs.cosine_similarity(training.vectors).filter(
            "pmod(user_id + neighbor_id, 50) = 0"
        )

    expected = sample_pairs().collect()
    configure(limits(block_ratings=1000, tile_values=100_000, tile_pairs=100_000))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: assert_rows(sample_pairs(), expected))
        < 50 * len(rows)
    )


@pytest.mark.parametrize("block_ratings", [6, 1000])
def test_stored_blocks_emit_each_overlapping_pair_once(
    training, configure, block_ratings
):
    configure(limits(block_ratings=block_ratings))
    expected = [
        row[:4]
        for row in DENSE.neighbors(len(DENSE.users), "jaccard")
        if row[0] < row[1]
    ]
    assert_rows(
        pairs.jaccard_similarity(training.item_sets).drop("union_size"), expected
    )


def test_delete_only_update_skips_reranking_neighbors(spark, crowd):
    rows, training = crowd
    stored = materialize(neighbors.nearest_neighbors(training.vectors, 40))
    deleted_users = create_df(spark, [(7,)], "user_id long")
    remaining = [row for row in rows if row[0] != 7]
    updated = neighbors.update_neighbors(
        stored, TrainingSet(create_df(spark, remaining)).vectors, deleted_users, 40
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows(updated, DenseRatings(remaining).neighbors(40))
    )
    assert 0 < shuffle_bytes < 35 * len(rows)


def test_refresh_diffs_old_and_new_neighbor_lists_once(
    spark, crowd, configure, tmp_path
):
    rows, training = crowd
    stored = StoredNeighbors(spark, str(tmp_path), k=200)
    new_rows = [(-1, 598, 5.0), (-1, 599, 1.0)]
    stored.fit(training.ratings)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: stored.refresh(create_df(spark, new_rows))
    )
    expected = DenseRatings(rows + new_rows).neighbors(200)
    assert 0 < shuffle_bytes < 115 * len(expected)
    assert_rows(stored.current(), expected)
