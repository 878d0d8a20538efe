"""Brute-force NumPy reference implementations for results that SQL cannot express or that need other options."""

from collections.abc import Iterable

import numpy as np


class DenseRatings:
    """Valid ratings as a dense user-item matrix. Duplicate pairs keep the highest rating."""

    def __init__(self, rows: list[tuple]):
        self.users, self.items = (
            sorted({row[column] for row in rows}) for column in (0, 1)
        )
        self.row_of = {user: index for index, user in enumerate(self.users)}
        self.column_of = {item: index for index, item in enumerate(self.items)}
        ratings = np.full((len(self.users), len(self.items)), np.nan)
        for user, item, rating in sorted(rows, key=lambda row: row[2]):
            ratings[self.row_of[user], self.column_of[item]] = rating

        self.ratings = ratings
        self.rated = ~np.isnan(ratings)
        self.means = np.nanmean(ratings, axis=1)
        centered = np.nan_to_num(ratings - self.means[:, None])
        max_deviation = np.where(
            centered > 0, 5 - self.means[:, None], self.means[:, None] - 1
        )
        self.deviations = np.divide(
            centered,
            max_deviation,
            out=np.zeros_like(centered),
            where=np.abs(centered) > 1e-12,
        )
        self.overlap = self.rated.astype(float) @ self.rated.T

    def similarity(self, metric: str = "cosine") -> np.ndarray:
        """Return the user-user similarity matrix with a zero diagonal."""
        if metric == "jaccard":
            rating_counts = self.rated.sum(axis=1)
            scores = self.overlap / (
                rating_counts[:, None] + rating_counts - self.overlap
            )
        else:
            unit_vectors = self.deviations / np.maximum(
                np.linalg.norm(self.deviations, axis=1, keepdims=True), 1e-300
            )
            scores = np.round(unit_vectors @ unit_vectors.T, 9)
        np.fill_diagonal(scores, 0)
        return scores

    def neighbors(self, k: int, metric: str = "cosine") -> list[tuple]:
        """Return each user's top `k` neighbors as (user, neighbor, similarity, overlap, rank) tuples."""
        return [
            (
                self.users[u],
                self.users[v],
                float(scores[v]),
                int(self.overlap[u, v]),
                rank,
            )
            for u, scores in enumerate(self.similarity(metric))
            for rank, v in enumerate(np.argsort(-scores, kind="stable")[:k], 1)
            if scores[v]
        ]

    def voted_deviations(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted mean deviation of the item's raters for each user-item pair."""
        return (
            weights @ self.deviations / np.maximum(np.abs(weights) @ self.rated, 1e-300)
        )

    def predictions(
        self,
        targets: list[tuple],
        k: int | None,
        include_self: bool = False,
        metric: str = "cosine",
    ) -> list[tuple]:
        """Append a predicted rating to each target, using the top `k` neighbors, or all users if `k` is None."""
        weights = self.similarity(metric)
        if k is not None:
            ranking_scores = weights + 2 * include_self * np.eye(len(weights))
            np.put_along_axis(
                weights,
                np.argsort(-ranking_scores, axis=1, kind="stable")[:, k:],
                0,
                axis=1,
            )
        deviations = self.voted_deviations(weights)

        def predict(user: int, item: int) -> float | None:
            if user not in self.row_of:
                return None
            mean = self.means[self.row_of[user]]
            deviation = (
                deviations[self.row_of[user], self.column_of[item]]
                if item in self.column_of
                else 0.0
            )
            return float(mean + deviation * (5 - mean if deviation > 0 else mean - 1))

        return [(*target, predict(*target[:2])) for target in targets]


def top_k_cosine_neighbors(
    rows: list[tuple], target_users: Iterable[int], k: int
) -> list[tuple]:
    """Return the positive-similarity rows of `DenseRatings.neighbors` for `target_users`.

    Intended for datasets too large for a dense matrix. User-item pairs must be unique.
    """
    user_ids, item_ids, ratings = map(np.array, zip(*rows))
    (users, user_idx), (items, item_idx) = (
        np.unique(ids, return_inverse=True) for ids in (user_ids, item_ids)
    )
    means = (np.bincount(user_idx, ratings) / np.bincount(user_idx))[user_idx]
    deviations = (ratings - means) / np.where(
        ratings > means, 5 - means, np.where(ratings < means, means - 1, 1)
    )
    weights = (
        deviations
        / np.maximum(np.sqrt(np.bincount(user_idx, deviations**2)), 1e-300)[user_idx]
    )

    result = []
    for user in target_users:
        vector = np.full(len(items), np.nan)
        vector[item_idx[user_ids == user]] = weights[user_ids == user]
        shared = np.flatnonzero(~np.isnan(vector)[item_idx] & (user_ids != user))
        scores = np.round(
            np.bincount(
                user_idx[shared], weights[shared] * vector[item_idx[shared]], len(users)
            ),
            9,
        )
        overlaps, top_k = (
            np.bincount(user_idx[shared], minlength=len(users)),
            np.argsort(-scores, kind="stable")[:k],
        )
        result += [
            (user, users[v], scores[v], overlaps[v], rank)
            for rank, v in enumerate(top_k, 1)
            if scores[v] > 0
        ]
    return result
