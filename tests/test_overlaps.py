"""Tests that overlap statistics computed from counts and bitmaps match the dense all-pairs matrix."""

import numpy as np

from kindred.operators.similarity import overlaps
from kindred.operators.similarity.pairs import overlap_stats, similarity_storage
from kindred.operators.similarity.vectors import ItemSets
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.plan_metrics import measure_shuffle_bytes
from tests.sample_data import (
    create_df,
    generate_long_tail_ratings,
    generate_skewed_ratings,
    generate_hot_item_ratings,
)


def assert_exact_overlap_stats(spark, rows):
    overlap = DenseRatings(rows).overlap
    expected = (
        int(overlap.min()),
        int(overlap.max()),
        overlap.mean(),
        overlap.std(),
        8 * np.count_nonzero(overlap),
    )
    assert_rows(
        overlap_stats(ItemSets.of(create_df(spark, rows))), [expected], tolerance=1e-9
    )


def test_stats_are_exact_with_identical_users_guest_and_extreme_ids(spark, configure):
    configure({"spark.kindred.hit_raters": 25, "spark.kindred.part_raters": 2})
    assert_exact_overlap_stats(spark, generate_skewed_ratings(seed=11))


def test_stats_are_exact_when_hot_items_exceed_bitmask_width(spark, configure):
    configure({"spark.kindred.hit_raters": 3})
    assert_exact_overlap_stats(spark, generate_hot_item_ratings(2, n_users=400))


def test_min_overlap_is_nonzero_when_all_users_share_items(spark):
    assert_exact_overlap_stats(
        spark, [(user, item, 3.0) for user in range(9) for item in (-1, -2, user % 3)]
    )


def test_hot_item_raters_are_not_joined_pairwise(spark, configure, monkeypatch):
    join_row_counts = []
    original_join = overlaps.spread_join

    def join_spy(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    configure({"spark.kindred.hit_raters": 100})
    monkeypatch.setattr(overlaps, "spread_join", join_spy)
    assert_exact_overlap_stats(spark, generate_hot_item_ratings(3, n_users=2000))
    assert sum(join_row_counts) < 15 * 2000


def test_stats_are_exact_when_users_and_items_exceed_block_size(spark, configure):
    configure(
        {
            "spark.kindred.hit_raters": 45,
            "spark.kindred.block_ratings": 10,
            "spark.kindred.tile_values": 1200,
        }
    )
    assert_exact_overlap_stats(spark, generate_skewed_ratings(seed=11))


def test_user_pairs_and_item_pairs_are_not_shuffled(spark, configure):
    configure({"spark.kindred.hit_raters": 1000})
    rows = generate_long_tail_ratings(3000, n_items=2000)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: assert_exact_overlap_stats(spark, rows))
        < 100 * len(rows)
    )


def test_similarity_storage_is_zero_for_empty_input(spark):
    assert_rows(similarity_storage(ItemSets.of(create_df(spark, []))), [(0, 0)])
