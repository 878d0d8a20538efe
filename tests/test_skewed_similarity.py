"""Tests that force the plans for large or skewed data onto small inputs and compare the results with brute force."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from kindred.operators import neighbor_lists
from kindred.operators.predictors import (
    TrainingSet,
    predict_cosine,
    predict_jaccard,
    predict_knn,
)
from kindred.operators.similarity import approximate, neighbors, pairs
from kindred.operators.similarity.kernels import NEIGHBOR_SCHEMA
from kindred.operators.similarity.tiles import Tiles
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.sample_data import (
    GUEST_USER_ID,
    create_df,
    generate_long_tail_ratings,
    generate_skewed_ratings,
    generate_hot_item_ratings,
)

ROWS = generate_skewed_ratings(seed=11)
DENSE = DenseRatings(ROWS)
TARGETS = generate_skewed_ratings(seed=12, n_users=100) + [
    (2, item, 3.0) for item in range(60)
]

# Large enough to include some, but not all, neighbors with negative similarity.
LARGE_K = len(DENSE.users) - 25

WIDE_USER_SETTINGS = {"spark.kindred.block_ratings": 40}
SHARD_SETTINGS = {"spark.kindred.list_ratings": 30}
HOT_ITEM_SETTINGS = {"spark.kindred.hit_raters": 25}
CLUSTER_SETTINGS = {"spark.kindred.clustered_blocks": 2}
NO_BROADCAST = {"spark.kindred.broadcast_ratings": 0}
ALL_SKEW_SETTINGS = WIDE_USER_SETTINGS | SHARD_SETTINGS | HOT_ITEM_SETTINGS


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(create_df(spark, ROWS))


def test_configured_limits_determine_plan(training, configure):
    weights = training.vectors.weights
    default_tiles = Tiles(weights, weights)
    assert (
        default_tiles.has_wide_users,
        default_tiles.shards,
        default_tiles.is_ruled_by_hits,
    ) == (False, 1, False)

    configure({"spark.kindred.tile_values": 1800})
    small_tiles = Tiles(weights, weights)
    assert small_tiles.blocks > default_tiles.blocks and small_tiles.shards == 1

    configure(ALL_SKEW_SETTINGS)
    skew_tiles = Tiles(weights, weights)
    assert (
        skew_tiles.has_wide_users
        and skew_tiles.is_ruled_by_hits
        and skew_tiles.shards > 1
        and skew_tiles.blocks > 1
    )
    assert_rows(skew_tiles.wide.select("user_id").distinct(), [(GUEST_USER_ID,)])


@pytest.mark.parametrize(
    ("limits", "metric", "k"),
    [
        (WIDE_USER_SETTINGS, "cosine", LARGE_K),
        (SHARD_SETTINGS, "cosine", LARGE_K),
        (WIDE_USER_SETTINGS | SHARD_SETTINGS | CLUSTER_SETTINGS, "jaccard", 9),
        (HOT_ITEM_SETTINGS, "cosine", 2),
        (HOT_ITEM_SETTINGS, "jaccard", 3),
        (HOT_ITEM_SETTINGS | NO_BROADCAST, "jaccard", 3),
        (ALL_SKEW_SETTINGS, "cosine", LARGE_K),
    ],
)
def test_neighbors_match_brute_force(training, configure, limits, metric, k):
    configure(limits)
    assert_rows(
        neighbors.nearest_neighbors(training.vectors, k, metric),
        DENSE.neighbors(k, metric),
    )


@pytest.mark.parametrize("n_too_many", [0, 1])
def test_posting_lists_within_limit_are_broadcast_instead_of_shuffled(
    training, configure, capsys, n_too_many
):
    configure(
        {"spark.kindred.broadcast_ratings": training.vectors.n_entries - n_too_many}
    )
    neighbors_df = neighbors.nearest_neighbors(training.vectors, LARGE_K)
    neighbors_df.explain()
    plan = capsys.readouterr().out
    assert (
        ("Broadcast" not in plan)
        == ("Exchange" in plan.partition("Join")[0])
        == bool(n_too_many)
    )
    assert_rows(neighbors_df, DENSE.neighbors(LARGE_K))


def test_clustered_blocks_are_balanced_and_reduce_posting_list_replication(
    spark, configure
):
    rows = generate_long_tail_ratings(2000, n_items=2000, flatness=10)
    vectors = TrainingSet(create_df(spark, rows)).vectors
    block_loads = []
    for clustered_blocks in (1000, 2):
        configure(
            {
                "spark.kindred.block_ratings": 400,
                "spark.kindred.clustered_blocks": clustered_blocks,
            }
        )
        postings_df = Tiles(vectors.weights, vectors.weights)._rows
        sizes_df = postings_df.selectExpr(
            "block", "size(left_user_id) AS own", "size(right_user_id) AS copied"
        )
        block_loads.append(
            sizes_df.groupBy("block").sum("own", "copied").toArrow().to_pandas()
        )
    hashed, clustered = block_loads
    assert clustered["sum(copied)"].sum() < 0.9 * hashed["sum(copied)"].sum()
    assert clustered["sum(own)"].max() < 2 * 400 and len(clustered) == len(hashed)
    assert_rows(
        neighbors.nearest_neighbors(vectors, 3), DenseRatings(rows).neighbors(3)
    )


@pytest.fixture
def products(configure, monkeypatch):
    """Treat items with over 100 raters as hot and record the product count of each `Tiles.run` call."""
    counts, original_run = [], Tiles.run

    def run_spy(tiles, *args, **kwargs):
        counts.append(tiles.products)
        return original_run(tiles, *args, **kwargs)

    monkeypatch.setattr(Tiles, "run", run_spy)
    configure({"spark.kindred.hit_raters": 100})
    return counts


@pytest.mark.parametrize(
    ("n_hits", "metric"),
    [(3, "cosine"), (40, "cosine"), (200, "cosine"), (40, "jaccard")],
)
def test_hot_item_plan_computes_fewer_products_than_default_plan(
    spark, products, n_hits, metric
):
    rows = generate_hot_item_ratings(n_hits)
    dense = DenseRatings(rows)
    vectors = TrainingSet(create_df(spark, rows)).vectors
    assert_rows(
        neighbors.nearest_neighbors(vectors, 5, metric), dense.neighbors(5, metric)
    )
    assert 0 < sum(products) < dense.overlap.sum() / 3


def test_hot_item_plan_applies_to_predictions_new_users_refreshes_and_histograms(
    spark, products
):
    rows = generate_hot_item_ratings(40, n_users=900)
    dense = DenseRatings(rows)
    training = TrainingSet(create_df(spark, rows))

    def assert_rows_and_cost(result_df, expected):
        assert_rows(result_df, expected)
        assert 0 < sum(products) < dense.overlap.sum() / 3
        products.clear()

    targets = [
        (user, item, 3.0) for user in range(900) for item in (user % 40, 1000 + user)
    ]
    assert_rows_and_cost(
        predict_knn(training, create_df(spark, targets), k=5),
        dense.predictions(targets, 5),
    )
    overlap_counts = Counter(dense.overlap.astype(int).ravel())
    assert_rows_and_cost(
        pairs.overlap_histogram(training.vectors).drop("n_self_pairs"),
        overlap_counts.items(),
    )

    new_vectors, existing_vectors = (
        TrainingSet(training.ratings.where(predicate)).vectors
        for predicate in ("user_id >= 450", "user_id < 450")
    )
    scores = dense.similarity()[450:, :450]
    expected_neighbors = [
        (450 + u, v)
        for u, user_scores in enumerate(scores)
        for v in np.argsort(-user_scores, kind="stable")[:2].tolist()
    ]
    assert_rows_and_cost(
        neighbors.new_user_neighbors(new_vectors, existing_vectors, 2).select(
            "user_id", "neighbor_id"
        ),
        expected_neighbors,
    )
    stored_df = create_df(
        spark,
        DenseRatings([row for row in rows if row[0] < 450]).neighbors(2),
        NEIGHBOR_SCHEMA,
    )
    refreshed_df = neighbors.update_neighbors(
        stored_df, training.vectors, new_vectors.users.select("user_id"), 2
    )
    assert_rows_and_cost(refreshed_df, dense.neighbors(2))


def test_prediction_cost_for_non_hot_items_scales_linearly_with_hot_item_raters(
    spark, products
):
    for n_users in (600, 1800):
        rows = generate_hot_item_ratings(2, n_users)
        targets = [(user, 1000 + user, 3.0) for user in range(n_users)]
        predictions_df = predict_cosine(
            TrainingSet(create_df(spark, rows)), create_df(spark, targets)
        )
        assert_rows(predictions_df, DenseRatings(rows).predictions(targets, None))
    assert products[1] < 3.5 * products[0]


def test_hot_item_search_avoids_all_pairs_comparison(spark, products):
    n_users = 1500
    rows = [(user, 0, float(1 + user % 5)) for user in range(n_users)]
    rows += [
        (u, 1 + (7 * u + j * j) % 2000, 1 + (u * j + u // 7) % 9 / 2)
        for u in range(n_users)
        for j in range(3)
    ]
    expected = [row for row in DenseRatings(rows).neighbors(5) if row[2] > 0]
    assert_rows(
        neighbors.positive_neighbors(TrainingSet(create_df(spark, rows)).vectors, 5),
        expected,
    )
    assert 0 < sum(products) < n_users**2 / 10


def test_users_tied_on_hot_item_are_pruned_by_id(spark, products):
    n_users = 1500
    rows = [
        row for user in range(n_users) for row in ((user, -1, 5.0), (user, user, 1.0))
    ]
    expected = [row for row in DenseRatings(rows).neighbors(5) if row[2] > 0]
    assert_rows(
        neighbors.positive_neighbors(TrainingSet(create_df(spark, rows)).vectors, 5),
        expected,
    )
    assert 0 < sum(products) < 20 * n_users


@pytest.mark.parametrize(
    "limits", [WIDE_USER_SETTINGS | SHARD_SETTINGS, ALL_SKEW_SETTINGS]
)
def test_overlap_histogram_matches_brute_force(training, configure, limits):
    configure(limits)
    pair_counts = Counter(DENSE.overlap.astype(int).ravel())
    self_pair_counts = Counter(DENSE.rated.sum(axis=1))
    assert_rows(
        pairs.overlap_histogram(training.vectors),
        [(n, count, self_pair_counts[n]) for n, count in pair_counts.items()],
    )


@pytest.mark.parametrize("broadcast_ratings", [0, 1_000_000])
def test_overlapping_pairs_are_emitted_once_without_python_udfs_or_shuffle(
    training, configure, capsys, broadcast_ratings
):
    configure(
        {
            "spark.kindred.tile_pairs": 400,
            "spark.kindred.broadcast_ratings": broadcast_ratings,
        }
    )
    pairs.cosine_similarity(training.vectors).explain()
    plan = capsys.readouterr().out
    downstream_plan, pairing_operator, _ = plan.partition(
        "BroadcastHashJoin" if broadcast_ratings else "Generate"
    )
    assert (
        pairing_operator and "Arrow" not in plan and "Exchange" not in downstream_plan
    )
    expected = [
        row[:4]
        for row in DENSE.neighbors(len(DENSE.users), "jaccard")
        if row[0] < row[1]
    ]
    assert_rows(
        pairs.jaccard_similarity(training.item_sets).drop("union_size"), expected
    )


@pytest.mark.parametrize("limits", [WIDE_USER_SETTINGS, SHARD_SETTINGS])
def test_knn_predictions_match_brute_force(spark, training, configure, limits):
    configure(limits)
    assert_rows(
        predict_knn(training, create_df(spark, TARGETS), k=20),
        DENSE.predictions(TARGETS, 20),
    )


@pytest.mark.parametrize("limits", [{}, WIDE_USER_SETTINGS | NO_BROADCAST])
def test_small_target_set_filters_ratings_to_target_users(
    spark, training, configure, limits
):
    configure(limits)
    target_rows = [row for row in TARGETS if row[0] in (2, 3, GUEST_USER_ID)]
    targets_df = create_df(spark, target_rows)
    assert_rows(
        predict_knn(training, targets_df, k=20), DENSE.predictions(target_rows, 20)
    )
    assert_rows(
        training.poll(targets_df)._entries.select("user_id").distinct(),
        [(2,), (3,), (GUEST_USER_ID,)],
    )


def test_targeting_most_users_reuses_stored_ratings_and_excludes_untargeted_guest(
    spark, configure
):
    configure(WIDE_USER_SETTINGS)
    rows = generate_hot_item_ratings(1, n_users=300) + [
        (-1, 1000 + item, 1.0 + item % 5) for item in range(45)
    ]
    # User 0 has no prediction targets, and user 1 has more than fit in one block.
    target_rows = [(user, 1000 + user, 3.0) for user in range(2, 300)] + [
        (1, 1000 + item, 3.0) for item in range(50)
    ]
    training = TrainingSet(create_df(spark, rows))
    targets_df = create_df(spark, target_rows)
    tiles = training.poll(targets_df)._tiles
    assert set(training.vectors.entries.inputFiles()) <= set(tiles.left.inputFiles())
    assert not tiles.left.where("user_id = 0").isEmpty()
    assert_rows(tiles.wide.select("user_id").distinct(), [(1,)])
    assert_rows(
        predict_knn(training, targets_df, k=20),
        DenseRatings(rows).predictions(target_rows, 20),
    )
    assert_rows(
        predict_cosine(training, targets_df),
        DenseRatings(rows).predictions(target_rows, None),
    )


@pytest.mark.parametrize(
    "limits", [WIDE_USER_SETTINGS | SHARD_SETTINGS, ALL_SKEW_SETTINGS]
)
def test_predictions_from_all_raters_are_exact(spark, training, configure, limits):
    expected_jaccard = predict_jaccard(training, create_df(spark, TARGETS)).collect()
    configure(limits)
    assert_rows(
        predict_cosine(training, create_df(spark, TARGETS)),
        DENSE.predictions(TARGETS, None),
    )
    assert_rows(predict_jaccard(training, create_df(spark, TARGETS)), expected_jaccard)


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_find_similar_item_sets_returns_all_pairs_meeting_threshold(
    spark, configure, monkeypatch, threshold
):
    configure(WIDE_USER_SETTINGS)
    monkeypatch.setattr(approximate, "RARE_ITEM_RATERS", 5)
    rows = ROWS + [
        (777, item, rating)
        for user, item, rating in ROWS
        if user == GUEST_USER_ID and item % 9
    ]
    dense = DenseRatings(rows)
    expected = [
        (user, neighbor, overlap, similarity)
        for user, neighbor, similarity, overlap, _ in dense.neighbors(
            len(dense.users), "jaccard"
        )
        if user < neighbor and similarity >= threshold
    ]
    assert (GUEST_USER_ID, 777) in {row[:2] for row in expected}
    assert_rows(
        approximate.find_similar_item_sets(create_df(spark, rows), threshold), expected
    )


@pytest.mark.parametrize("k", [12, LARGE_K])
def test_recommendations_are_exact_for_users_with_prolific_neighbors(
    spark, training, configure, monkeypatch, k
):
    configure({"spark.kindred.prolific_items": 10})
    monkeypatch.setattr(neighbor_lists, "FAVORITES", 6)
    catalog_items = [item for item in [*DENSE.items, 500, 501] if item % 7]
    rated_pairs = {row[:2] for row in ROWS}
    unrated_pairs = [
        (user, item)
        for user in DENSE.users
        for item in catalog_items
        if (user, item) not in rated_pairs
    ]
    scored_rows = sorted(
        (u, -round(p, 9), i)
        for u, i, p in DENSE.predictions(unrated_pairs, k, include_self=True)
    )
    expected = [
        (user, rank, item, "", -score)
        for user, user_rows in groupby(scored_rows, key=lambda row: row[0])
        for rank, (_, score, item) in zip(range(1, 6), user_rows)
    ]
    titles_df = create_df(
        spark, [(item, "") for item in catalog_items], "item_id long, title string"
    )
    assert_rows(
        neighbor_lists.recommend_all_knn(training.vectors, titles_df, k), expected
    )


def test_approximate_neighbors_have_exact_scores_with_all_skew_settings(
    training, configure
):
    configure(ALL_SKEW_SETTINGS)
    neighbor_rows = approximate.approx_nearest_neighbors(
        training.vectors, k=20, deferred_share=0.5
    ).collect()
    expected_scores = DENSE.similarity()
    assert GUEST_USER_ID in {row.neighbor_id for row in neighbor_rows}
    for user, neighbor, similarity, _ in neighbor_rows:
        assert similarity == pytest.approx(
            expected_scores[DENSE.row_of[user], DENSE.row_of[neighbor]], abs=2e-9
        )
