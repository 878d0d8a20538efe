"""Binary codes whose Hamming distance approximates the angle between vectors, and an index to search them."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from kindred.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16

ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCode:
    """Encodes a unit vector as one sign bit per column of `projection`, after subtracting `center`."""

    center: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_bits: int) -> "BinaryCode":
        """Fit by iterative quantisation (Gong and Lazebnik, 2011): rotate the PCA axes to minimise quantisation error.

        With more bits than dimensions, several rotations are learned from different random initialisations.
        """
        if n_bits < 64 or n_bits % 64:
            raise ValueError("A code is made of whole 64-bit words")
        center = unit_vectors.mean(axis=0)
        rng = np.random.default_rng(0)
        centered = unit_vectors - center
        axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -n_bits:]
        reduced = centered @ axes
        n_components = axes.shape[1]
        rotated_axes = []
        for _ in range(ceil(n_bits / n_components)):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components))).Q
            for _ in range(ROTATION_STEPS):
                u, _, vh = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vh
            rotated_axes.append(axes @ rotation)
        return cls(center, np.hstack(rotated_axes)[:, :n_bits])

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.center) @ self.projection

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits(self.project(unit_vectors) > 0, axis=1).view(np.uint64)

    def radii(
        self, query: np.ndarray, candidates: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return, for each candidate, a Hamming radius that vectors equally close to `query` rarely exceed.

        `query` is a single unit vector or one per candidate. Each bit differs with probability angle / pi.
        `margin` is in standard deviations of the number of differing bits.
        """
        query_proj = self.project(query)
        candidate_proj = self.project(candidates)
        n_bits = self.projection.shape[1]
        norm_products = np.linalg.norm(candidate_proj, axis=1) * np.linalg.norm(
            query_proj, axis=-1
        )
        cosines = np.vecdot(candidate_proj, query_proj) / np.maximum(
            norm_products, np.finfo(float).tiny
        )
        flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return np.ceil(
            n_bits * flip_prob + margin * np.sqrt(n_bits * flip_prob * (1 - flip_prob))
        ).astype(np.int64)


class MultiIndex:
    """Multi-index hashing with one hash table per code substring (Norouzi, Punjani and Fleet, 2012)."""

    def __init__(self, codes: np.ndarray):
        self.words = np.ascontiguousarray(codes.T)
        substrings = codes.view(np.uint16)
        self.n_tables = substrings.shape[1]
        self.first_buckets = np.arange(self.n_tables) << SUBSTRING_BITS
        buckets = (substrings + self.first_buckets).ravel()
        self.rows = np.argsort(buckets, kind="stable") // self.n_tables
        self.sizes = np.bincount(
            buckets, minlength=self.n_tables << SUBSTRING_BITS
        ).astype(np.int32)
        self.starts, self.is_filled = (
            lengths_to_offsets(self.sizes).astype(np.int32),
            self.sizes > 0,
        )
        masks = np.arange(1 << SUBSTRING_BITS)
        self.flips = [
            masks[np.bitwise_count(masks) == n_flipped]
            for n_flipped in range(SUBSTRING_BITS + 1)
        ]

    def shells(self, query_code: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each Hamming distance, starting at 0, with the rows at exactly that distance from `query_code`.

        By the pigeonhole principle, a code at distance `r` has a substring that differs in at most
        `r // n_tables` bits. Each step therefore only needs to widen one table's search radius by one bit.
        """
        is_unseen = np.ones(self.words.shape[1], bool)
        rows = np.empty(len(is_unseen), np.intp)
        distances = np.empty(len(is_unseen), np.int16)
        n_found = 0
        query_buckets = query_code.view(np.uint16) + self.first_buckets
        for distance in range(self.n_tables * SUBSTRING_BITS + 1):
            n_flipped, table = divmod(distance, self.n_tables)
            buckets = self.flips[n_flipped] ^ query_buckets[table]
            buckets = buckets.compress(self.is_filled.take(buckets))
            if len(buckets):
                candidates = self.rows.take(
                    concat_ranges(self.starts.take(buckets), self.sizes.take(buckets))
                )
                candidates = candidates.compress(is_unseen.take(candidates))
                word_distances = np.bitwise_count(
                    self.words.take(candidates, axis=1) ^ query_code[:, None]
                )
                new_slice = slice(n_found, n_found + len(candidates))
                n_found = n_found + len(candidates)
                is_unseen[candidates], rows[new_slice], distances[new_slice] = (
                    False,
                    candidates,
                    word_distances.sum(axis=0, dtype=np.int16),
                )
            yield distance, rows[:n_found].compress(distances[:n_found] == distance)
