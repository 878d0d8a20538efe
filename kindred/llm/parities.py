"""Compact parity bitmaps that prune most dissimilar pairs of sets (Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit in its set's bitmap. Shared shingles flip the same bits in both bitmaps, so their
Hamming distance is a lower bound on the size of the sets' symmetric difference. Shared boilerplate cancels out
regardless of its length, so the filter is selective where sketches are not, and it has no false negatives.
"""

import numpy as np

from kindred.llm.sketches import Resemblance


def parity(shingles: np.ndarray) -> bytes:
    """Return the set's parity bitmap. Its width is a power of two, with at least one bit per shingle."""
    n_bits = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def find_candidate_groups(
    parities: list[bytes],
    sizes: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    resemblance: Resemblance,
) -> np.ndarray:
    """Return a group ID per set, such that candidate near-duplicates share an ID.

    Inputs must be sorted by ascending `sizes`. Only pairs that differ in both `labels` and `sides` are considered.
    """
    numerator, denominator = resemblance.ratio
    bitmaps = [np.frombuffer(packed, np.uint64) for packed in parities]
    ends = np.searchsorted(sizes, sizes * denominator // numerator, side="right")
    groups = np.arange(len(sizes))
    widths, starts, counts = np.unique(
        [len(b) for b in bitmaps], return_index=True, return_counts=True
    )
    for width, first, last in zip(widths, starts, starts + counts - 1):
        # XORing the two halves of a bitmap gives the parity bitmap of half the width.
        folded = np.stack(
            [
                np.bitwise_xor.reduce(b.reshape(-1, width))
                for b in bitmaps[first : ends[last]]
            ],
            axis=1,
        )
        for i in range(first, last + 1):
            larger = folded[:, i + 1 - first : ends[i] - first]
            hamming_distances = np.bitwise_count(larger ^ folded[:, [i - first]]).sum(
                axis=0, dtype=np.int64
            )
            bounds = (denominator - numerator) * (sizes[i] + sizes[i + 1 : ends[i]])
            hits = (
                i
                + 1
                + np.flatnonzero(
                    (denominator + numerator) * hamming_distances <= bounds
                )
            )
            hits = hits[
                (labels[hits] != labels[i])
                & (sides[hits] != sides[i])
                & (groups[hits] != groups[i])
            ]
            if len(hits):
                groups[np.isin(groups, groups[hits])] = groups[i]
    return groups
