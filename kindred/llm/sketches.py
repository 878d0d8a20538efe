"""Shingle sets, bottom-k sketches, and in-memory similarity search over the sets within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred.llm.arrays import (
    chain_hashes,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Parity bitmaps get one 64-bit word per this many shingles, based on the average size of the compared sets.
SHINGLES_PER_WORD = 24


@dataclass(frozen=True)
class Resemblance:
    """Similarity settings. Two texts are near-duplicates if their word shingle sets reach the Jaccard `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Number of smallest hashes kept per set (the k in bottom-k).
    sketch_size: int = 64
    # Maximum false negative rate of the sketches for pairs exactly at the threshold. Far lower for more similar pairs.
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.sketch_size < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles and sketches are not empty, and the threshold is above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def least_matches(self) -> int:
        """The minimum number of hashes two near-duplicates share in a full sketch of their union, up to `miss_rate`."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles. ASCII letters are lowercased first.

    A text shorter than `shingle_words` yields a single shingle, and a text without words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    # Zero-pad short texts to one full shingle.
    padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    hashes = shingles = np.insert(hash_words(words), np.repeat(offsets[1:], padding), 0)
    for shift in range(1, shingle_words):
        shingles = chain_hashes(shingles[:-1], hashes[shift:])

    sets = []
    for start, end in pairwise(lengths_to_offsets(n_words + padding)):
        doc_hashes = np.sort(
            shingles[start : max(start, end - shingle_words + 1)].view(np.int64)
        )
        sets.append(
            np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )
        )
    return sets


class SketchIndex:
    """An inverted index over the sketches of non-empty shingle sets. Hashes are replaced by their ranks."""

    def __init__(self, sets: list[np.ndarray], resemblance: Resemblance):
        self.resemblance = resemblance
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        _, shingles, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.shingles = shingles.astype(np.int32)
        self.blank = len(doc_freqs)
        self.shareable = np.add.reduceat(doc_freqs[shingles] > 1, self.starts)
        self.is_marked = np.zeros(self.blank, bool)
        self.parities = self._parities(doc_freqs)

        sketch_sizes = np.minimum(self.sizes, resemblance.sketch_size)
        values = self.shingles[concat_ranges(self.starts, sketch_sizes)]
        self.sketches = np.full(
            (len(sets), resemblance.sketch_size), self.blank, np.int32
        )
        self.sketches[np.arange(resemblance.sketch_size) < sketch_sizes[:, None]] = (
            values
        )
        postings = np.repeat(np.arange(len(sets)), sketch_sizes)[np.argsort(values)]
        self.lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(values, minlength=self.blank + 1)), postings
        )
        self.sets = pa.ListArray.from_arrays(
            lengths_to_offsets(self.sizes), self.shingles
        )

    def links(
        self, labels: np.ndarray, queries: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield edges between labels that connect each query set to all its near-duplicates among the candidates.

        Sets with the same label are already connected and are not compared, so a cluster of near-duplicates
        takes one pass and there are fewer edges than sets.
        """
        labels = labels.copy()
        is_candidate = is_candidate.copy()
        for query in queries:
            is_candidate[query] = False
            candidates = np.flatnonzero(is_candidate & (labels != labels[query]))
            for predicate in (
                self._have_room,
                self._differ_little,
                self._overlap,
                self._estimate_high,
                self._are_near,
            ):
                if len(candidates):
                    candidates = candidates[predicate(query, candidates)]
            if len(candidates):
                merged_labels = {labels[query], *labels[candidates]}
                labels[np.isin(labels, list(merged_labels))] = min_label = min(
                    merged_labels
                )
                yield from ((min_label, label) for label in merged_labels - {min_label})

    def _parities(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Build a parity bitmap per set: a row of 64-bit words in which each of its shingles toggles one bit.

        Bits are assigned round-robin to shingles found in at most half the sets, since those are discriminative.
        """
        n_words = 1 + len(self.shingles) // len(self.sizes) // SHINGLES_PER_WORD
        word, bit = np.divmod(
            np.cumsum(2 * doc_freqs <= len(self.sizes)) % (64 * n_words), 64
        )
        parities = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_indices = (
            np.repeat(np.arange(0, len(parities), n_words), self.sizes)
            + word[self.shingles]
        )
        np.bitwise_xor.at(
            parities, word_indices, (1 << bit.astype(np.uint64))[self.shingles]
        )
        return parities.reshape(-1, n_words)

    def _have_room(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Check the Jaccard upper bound given by each set's count of shingles that also occur in another set."""
        return self._suffices(
            np.minimum(self.shareable[query], self.shareable[candidates]),
            query,
            candidates,
        )

    def _differ_little(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Check the Jaccard upper bound given by the Hamming distance between the parity bitmaps."""
        n_differing = np.bitwise_count(
            self.parities[candidates] ^ self.parities[query]
        ).sum(axis=1, dtype=np.int64)
        return self._suffices(
            (self.sizes[query] + self.sizes[candidates] - n_differing) // 2,
            query,
            candidates,
        )

    def _overlap(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether each candidate shares enough posting lists with the query."""
        (numerator, denominator), min_matches = (
            self.resemblance.ratio,
            self.resemblance.least_matches,
        )
        overlap = np.bincount(
            self.lists.take(self.sketches[query]).flatten(), minlength=len(self.sizes)
        )[candidates]
        return (overlap >= min_matches) | (
            denominator * overlap
            >= numerator * np.maximum(self.sizes[query], self.sizes[candidates])
        )

    def _estimate_high(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether enough of the union's bottom-k hashes, a random sample of the union, occur in both sets."""
        (numerator, denominator), k = (
            self.resemblance.ratio,
            self.resemblance.sketch_size,
        )
        merged = np.sort(
            np.hstack(
                [
                    self.sketches[candidates],
                    np.broadcast_to(self.sketches[query], (len(candidates), k)),
                ]
            )
        )
        is_value = merged[:, 1:] != self.blank
        is_match = is_value & (merged[:, 1:] == merged[:, :-1])
        n_sampled = 1 + np.cumsum(is_value & ~is_match, axis=1, dtype=np.int32)
        n_matches = (is_match & (n_sampled <= k)).sum(axis=1)
        meets_threshold = denominator * n_matches >= numerator * np.minimum(
            n_sampled[:, -1], k
        )
        return meets_threshold | (n_matches >= self.resemblance.least_matches)

    def _are_near(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Check the exact Jaccard similarity of the full sets against the threshold."""
        query_shingles = self.shingles[self.starts[query] :][: self.sizes[query]]
        self.is_marked[query_shingles] = True
        is_shared = self.is_marked.take(self.sets.take(candidates).flatten())
        self.is_marked[query_shingles] = False
        return self._suffices(
            np.add.reduceat(is_shared, lengths_to_offsets(self.sizes[candidates])[:-1]),
            query,
            candidates,
        )

    def _suffices(
        self, n_shared: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.resemblance.ratio
        return denominator * n_shared >= numerator * (
            self.sizes[query] + self.sizes[candidates] - n_shared
        )
