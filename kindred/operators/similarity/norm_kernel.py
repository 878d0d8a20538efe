"""An in-memory norm-pruned index for one block of users, searched within a single task.

The block's most frequent items form its head, and users are sorted by their norm over those items. The head
contributes at most the product of two such norms to a cosine. A search therefore scans the short posting lists in
full, derives a score threshold from the highest-norm users, and scans the head only while that bound reaches it.
"""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

from kindred.functions.rounding import SCORE_DECIMALS
from kindred.operators.similarity.grid_kernels import Candidates, terms_by_user
from kindred.operators.similarity.kernels import Side, Tile, round_scores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size limits for the dense head matrix: maximum items, and maximum matrix cells per entry in the block.
HEAD_ITEMS, HEAD_CELLS = 64, 2

# Number of highest-norm users scored per requested neighbour to set the initial threshold.
SEEDS_PER_NEIGHBOR = 64

# Scores more than TIE_MARGIN apart cannot round to a tie, and scores below LEAST_SCORE round to 0.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS
LEAST_SCORE = 0.4 * 10.0**-SCORE_DECIMALS


class BlockIndex:
    """Index over the right side of a tile. The head is stored as a dense item-by-user matrix."""

    def __init__(self, right: Side):
        n_users = len(right.user_ids)
        head_items = np.argsort(-right.list_sizes)[
            : min(HEAD_ITEMS, HEAD_CELLS * len(right.user) // n_users)
        ]
        self.row_of_item = np.full(len(right.list_sizes), -1)
        self.row_of_item[head_items] = np.arange(len(head_items))
        self.short_sizes = right.list_sizes * (self.row_of_item < 0)

        head_entries = np.flatnonzero(self.row_of_item[right.item] >= 0)
        norms = np.sqrt(
            np.bincount(
                right.user[head_entries], right["weight"][head_entries] ** 2, n_users
            )
        )
        order = np.argsort(-norms)
        self.user_ids = right.user_ids[order]
        self.negated_norms = -norms[order]
        self.column_of_entry = np.argsort(order)[right.user]

        coords = (
            self.row_of_item[right.item[head_entries]],
            self.column_of_entry[head_entries],
        )
        self.weights = np.zeros((len(head_items), n_users))
        self.rated = np.zeros((len(head_items), n_users), bool)
        self.weights[coords], self.rated[coords] = right["weight"][head_entries], True
        # Accumulators for the short posting lists, reset to 0 after each search.
        self.dots = np.zeros(n_users)
        self.counts = np.zeros(n_users, np.int64)

    def nearest(
        self,
        items: np.ndarray,
        weights: np.ndarray,
        matches: np.ndarray,
        terms: np.ndarray,
        n: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, cosines and overlaps of a vector's top `n` users, given its short-list dot product terms."""
        rows, matches, dots = (
            self.row_of_item[items],
            self.column_of_entry[matches],
            self.dots,
        )
        rows, weights = rows[rows >= 0], weights[rows >= 0]
        np.add.at(dots, matches, terms)
        np.add.at(self.counts, matches, 1)

        def score_prefix(n_users: int) -> np.ndarray:
            return np.dot(weights, self.weights[rows, :n_users]) + dots[:n_users]

        threshold = _top_n_threshold(score_prefix(SEEDS_PER_NEIGHBOR * n), n)
        norm = np.dot(weights, weights) ** 0.5
        scan_limit = (
            self.negated_norms.searchsorted(-threshold / norm, "right") if norm else 0
        )
        tail_matches = matches[
            (matches >= scan_limit)
            & (dots[matches] - norm * self.negated_norms[matches] >= threshold)
        ]
        tail_matches = tail_matches[
            np.dot(weights, self.weights[rows[:, None], tail_matches])
            + dots[tail_matches]
            >= threshold
        ]
        candidates = np.concatenate(
            [
                np.flatnonzero(score_prefix(scan_limit) >= threshold),
                np.unique(tail_matches),
            ]
        )

        scores = (
            np.dot(weights, self.weights[rows[:, None], candidates]) + dots[candidates]
        )
        meets_threshold = scores >= _top_n_threshold(scores, n)
        candidates = candidates[meets_threshold]
        scores = round_scores(scores[meets_threshold])
        top_indices = np.lexsort((self.user_ids[candidates], -scores))[:n]
        candidates = candidates[top_indices]
        overlaps = self.counts[candidates] + self.rated[rows[:, None], candidates].sum(
            axis=0
        )
        dots[matches], self.counts[matches] = 0, 0
        return self.user_ids[candidates], scores[top_indices], overlaps


def pruned_contenders(tile: Tile, k: int) -> Iterator[Candidates]:
    """Yield at least each left user's top `k` positive cosine matches among the right users, excluding self-pairs."""
    left, index = tile.left, BlockIndex(tile.right)
    for entries in tile.steps(index.short_sizes, user_work=k):
        # Request k + 1 neighbours, since one of them may be the query user.
        results = [
            index.nearest(
                left.item[user_entries],
                left["weight"][user_entries],
                matches,
                terms,
                k + 1,
            )
            for user_entries, matches, terms in terms_by_user(
                tile, entries, index.short_sizes
            )
        ]
        user_id = np.repeat(
            np.unique(left["user_id"][entries]), [len(ids) for ids, _, _ in results]
        )
        neighbor_id, similarity, overlap = map(np.concatenate, zip(*results))
        valid_indices = np.flatnonzero((user_id != neighbor_id) & (similarity > 0))
        ranking_columns = {
            "user_id": user_id[valid_indices],
            "similarity": similarity[valid_indices],
            "n_rows": np.ones_like(valid_indices),
        }
        yield ranking_columns, {
            "neighbor_id": neighbor_id[valid_indices],
            "overlap": overlap[valid_indices],
        }


def _top_n_threshold(scores: np.ndarray, n: int) -> float:
    """Return a lower bound on the scores that can be among the top `n` positive ones after rounding."""
    return (
        max(np.partition(scores, -n)[-n] - TIE_MARGIN, LEAST_SCORE)
        if len(scores) >= n
        else LEAST_SCORE
    )
