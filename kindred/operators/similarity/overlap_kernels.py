"""Kernels that aggregate over the ordered pairs in one `Grid.triangle` tile and its transpose."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from kindred.operators.similarity.kernels import (
    Columns,
    Side,
    Tile,
    find_runs,
    expand_runs,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Merging a bitmap costs as much as scanning BITMAP_RATERS postings, plus one for every WORDS_PER_RATER words.
BITMAP_RATERS, WORDS_PER_RATER = 64, 8

# Memory budget for a tile's bitmaps in 64-bit words, excluding hot-item bitmaps.
TILE_WORDS = 4_000_000


def squared_overlaps(tile: Tile) -> Iterator[Columns]:
    """Yield `squares`, the sum of squared overlaps over pairs of distinct users."""
    total = 0.0
    for entries in tile.steps():
        total += np.square(
            find_runs(np.sort(tile.meet(entries)[2]))[1], dtype=float
        ).sum()
    self_pair_total = np.square(np.bincount(tile.left.user), dtype=float).sum()
    yield {
        "squares": np.array(
            [total - self_pair_total if _is_diagonal(tile) else 2 * total]
        )
    }


def partner_counts(tile: Tile, hits: Sequence[int]) -> Iterator[Columns]:
    """Yield `n_pairs`, the number of pairs that share an item but no hot item (`hits`), including self-pairs."""
    left, right = tile.left, tile.right
    n_words = -(-len(right.user_ids) // 64)
    hot_index_by_item = pd.Index(hits, dtype=np.int64).get_indexer(tile.item_ids)
    is_hot = hot_index_by_item >= 0
    left_masks = _hot_item_bitmasks(left, hot_index_by_item)
    right_masks = _hot_item_bitmasks(right, hot_index_by_item)

    is_long = ~is_hot & (right.list_sizes > BITMAP_RATERS + n_words // WORDS_PER_RATER)
    long_list_items = np.flatnonzero(is_long)
    is_long[
        long_list_items[np.argsort(-right.list_sizes[long_list_items])][
            TILE_WORDS // n_words :
        ]
    ] = False
    bitmaps = {
        item: _build_bitmap(right, item, n_words)
        for item in np.flatnonzero(is_long | is_hot).tolist()
    }
    short_sizes = right.list_sizes * ~(is_long | is_hot)
    total = 0

    for entries in tile.steps(short_sizes, user_work=1 + n_words // WORDS_PER_RATER):
        first_user = left.user[entries[0]]
        user, item = left.user[entries] - first_user, left.item[entries]
        match_bitmaps = np.zeros((user[-1] + 1, n_words), np.uint64)
        has_long = np.bincount(user, is_long[item]) > 0
        for user_index, item_index in zip(
            user[is_long[item]].tolist(), item[is_long[item]].tolist()
        ):
            match_bitmaps[user_index] |= bitmaps[item_index]
        is_excluded = is_hot[item] & has_long[user]
        for user_index, item_index in zip(
            user[is_excluded].tolist(), item[is_excluded].tolist()
        ):
            match_bitmaps[user_index] &= ~bitmaps[item_index]

        sizes = short_sizes[item]
        right_users = right.user[expand_runs(right.list_ends[item], sizes)]
        bit_indices = np.repeat(user * 64 * n_words, sizes) + right_users
        bit_indices = bit_indices[
            np.repeat(left_masks[user + first_user], sizes) & right_masks[right_users]
            == 0
        ]
        bit_indices = bit_indices[
            match_bitmaps.view(np.uint8).ravel()[bit_indices >> 3] >> (bit_indices & 7)
            & 1
            == 0
        ]
        total += int(
            np.bitwise_count(match_bitmaps[has_long]).sum()
        ) + np.count_nonzero(np.diff(np.sort(bit_indices), prepend=-1))
    yield {"n_pairs": np.array([total if _is_diagonal(tile) else 2 * total], np.int64)}


def _is_diagonal(tile: Tile) -> bool:
    return tile.left.user_ids[0] == tile.right.user_ids[0]


def _hot_item_bitmasks(side: Side, hot_index_by_item: np.ndarray) -> np.ndarray:
    """Encode each user's hot items as an integer bitmask."""
    masks = np.zeros(len(side.user_ids), np.int64)
    hot_indices = hot_index_by_item[side.item]
    np.bitwise_or.at(
        masks, side.user[hot_indices >= 0], 1 << hot_indices[hot_indices >= 0]
    )
    return masks


def _build_bitmap(right: Side, item: int, n_words: int) -> np.ndarray:
    has_rated = np.zeros(64 * n_words, bool)
    end = right.list_ends[item]
    has_rated[right.user[end - right.list_sizes[item] : end]] = True
    return np.packbits(has_rated, bitorder="little").view(np.uint64)
