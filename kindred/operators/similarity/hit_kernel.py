"""Compute the `HotItemVotes` corrections for one `Grid` tile, pre-aggregated within the task."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from kindred.operators.similarity.grid_kernels import terms_by_user
from kindred.operators.similarity.kernels import Columns, Tile, round_scores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each voter has a weight, a has-rated indicator and a deviation per hot item.
VALUES_PER_HOT_ITEM = 3

# A user who rated at least this many hot items is a heavy rater.
HEAVY_RATER_HOT_ITEMS = 3


def vote_corrections(
    tile: Tile, hits: Sequence[int], metrics: Sequence[str]
) -> Iterator[Columns]:
    """Yield the change in each left `is_target` entry's vote totals when items outside `hits` are included."""
    left = tile.left
    right = tile.right
    n_hot_items = len(hits)
    hot_index_by_item = pd.Index(hits, dtype=np.int64).get_indexer(tile.item_ids)
    non_hot_list_sizes = right.list_sizes * (hot_index_by_item < 0)
    term_by_voter = np.empty(len(right.user_ids), np.int64)

    voter_features = np.zeros((len(term_by_voter), VALUES_PER_HOT_ITEM * n_hot_items))
    voter_n_items = np.zeros(len(term_by_voter))
    hot_entries = np.flatnonzero(hot_index_by_item[right.item] >= 0)
    for field, values in enumerate(
        (right["weight"][hot_entries], 1, right["deviation"][hot_entries])
    ):
        voter_features[
            right.user[hot_entries],
            field * n_hot_items + hot_index_by_item[right.item[hot_entries]],
        ] = values
    voter_n_items[right.user] = right["n_items"]
    is_heavy_rater = (
        np.bincount(right.user[hot_entries], minlength=len(term_by_voter))
        >= HEAVY_RATER_HOT_ITEMS
    )
    self_indices = pd.Index(right.user_ids).get_indexer(left.user_ids)

    def compute_user_deltas(
        left_entries: np.ndarray, right_entries: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return the weight and total deltas for cosine, then Jaccard, with one column per target of a single user."""
        # Group each voter's terms under one representative term index to avoid a sort.
        voter = right.user[right_entries]
        term_by_voter[voter] = np.arange(len(right_entries))
        group = term_by_voter[voter]
        overlap = np.bincount(group, minlength=len(right_entries))
        pair = np.flatnonzero(
            (overlap > 0) & (voter != self_indices[left.user[left_entries[0]]])
        )
        voter = voter[pair]
        overlap = overlap[pair]
        dot = np.bincount(group, terms)[pair]

        hot_index = hot_index_by_item[left.item[left_entries]]
        is_target = left["is_target"][left_entries]
        features = voter_features.take(voter, axis=0)
        hot_dot = np.zeros(len(voter))
        hot_overlap = np.zeros(len(voter))
        for entry in np.flatnonzero((hot_index >= 0) & ~is_target):
            hot_dot += (
                left["weight"][left_entries[entry]] * features[:, hot_index[entry]]
            )
            hot_overlap += features[:, n_hot_items + hot_index[entry]]
        full_cosine = round_scores(hot_dot + dot)
        union_size = (
            left["n_items"][left_entries[0]] + voter_n_items[voter] - hot_overlap
        )
        if np.count_nonzero((hot_index >= 0) & ~is_target) >= HEAVY_RATER_HOT_ITEMS:
            hot_dot = np.where(is_heavy_rater[voter], round_scores(hot_dot), hot_dot)

        jaccard_delta = (hot_overlap + overlap) / (
            union_size - overlap
        ) - hot_overlap / union_size
        sums = (
            np.array(
                [
                    np.abs(full_cosine) - np.abs(hot_dot),
                    full_cosine - hot_dot,
                    jaccard_delta,
                ]
            )
            @ features[:, n_hot_items:]
        )
        weight_deltas = sums[:, hot_index[is_target]]
        total_deltas = sums[:, n_hot_items + hot_index[is_target]]
        return np.array(
            [weight_deltas[0], total_deltas[1], weight_deltas[2], total_deltas[2]]
        )

    for entries in tile.steps(non_hot_list_sizes, user_work=n_hot_items):
        deltas = np.hstack(
            [
                compute_user_deltas(*user_terms)
                for user_terms in terms_by_user(tile, entries, non_hot_list_sizes)
            ]
        )
        has_changed = deltas.any(axis=0)
        target = entries[left["is_target"][entries]][has_changed]
        deltas = deltas[:, has_changed]
        columns = {
            "user_id": left["user_id"][target],
            "item_id": tile.item_ids[left.item[target]],
        }
        for metric in metrics:
            weight, total = deltas[:2] if metric == "cosine" else deltas[2:]
            columns |= {f"weight_{metric}": weight, f"total_{metric}": total}
        yield columns
