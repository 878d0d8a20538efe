"""Vectorized NumPy kernels that process one tile within a task.

A tile has one row per item, with each side's posting list of raters in the `left_<field>` and
`right_<field>` columns. Each kernel takes a tile and yields column batches. User pairs exist only as
temporary arrays, built for a few left users at a time.

Besides `user_id` and `weight`, entries may carry their user's hot-item weights (`hits`), in which case those items
have no posting lists. A left `is_target` entry generates pairs without counting towards their overlap. An
`is_deferred` entry generates no pairs and is only looked up for the few that can still reach the top k.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from kindred.functions.rounding import SCORE_DECIMALS

# Serialize the kernels with the tasks so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Products per batch: small enough to fit in the CPU cache, large enough to amortize call overhead.
PRODUCTS_PER_STEP = 100_000

# Kernel output schemas.
COUNT_SCHEMA = "overlap long, n_pairs long"
NEIGHBOR_SCHEMA = (
    "user_id long, neighbor_id long, similarity double, overlap long, rank long"
)
VOTE_SCHEMA = "user_id long, item_id long, neighbor_id long, rank long, similarity double, deviation double"
PAIR_SCHEMA = "user_id long, neighbor_id long, dot double, overlap long, n_both long"
SCORED_ITEM_SCHEMA = "user_id long, item_id long, score double"

Columns = dict[str, np.ndarray]
Kernel = Callable[..., Iterator[Columns]]


class Side:
    """The entries on one side of a tile, with their posting list indices. Right entries are ordered by list."""

    def __init__(self, fields: Columns, item: np.ndarray, n_lists: int):
        self.fields, self.item = fields, item
        self.list_sizes = np.bincount(item, minlength=n_lists)
        self.list_ends = np.cumsum(self.list_sizes)
        self.user, self.user_ids = pd.factorize(self.fields["user_id"], sort=True)
        if "hits" in self.fields:
            hot_weights = self["hits"].reshape(len(self.user), -1)[
                np.unique(self.user, return_index=True)[1]
            ]
            self.hit_weights = np.nan_to_num(hot_weights)
            self.hits_rated = np.isfinite(hot_weights).astype(np.float32)

    @classmethod
    def of_lists(cls, table: pa.Table, prefix: str) -> "Side":
        lists = {
            name.removeprefix(prefix): table[name]
            for name in table.column_names
            if name.startswith(prefix)
        }
        fields = {
            field: pc.list_flatten(values, recursive=True).to_numpy()
            for field, values in lists.items()
        }
        sizes = pc.list_value_length(lists["user_id"]).to_numpy()
        return cls(fields, np.repeat(np.arange(len(table)), sizes), len(table))

    def __getitem__(self, field: str) -> np.ndarray:
        return self.fields[field]

    @cached_property
    def entry_keys(self) -> np.ndarray:
        """An ascending composite (item, user) key for each entry."""
        return self.item * len(self.user_ids) + self.user


class Tile:
    def __init__(
        self, item_ids: np.ndarray, left: Side, right: Side, n_partitions: int = 1
    ):
        self.item_ids = item_ids
        self.left = left
        self.right = right
        # Assign left users to partitions with roughly equal entry counts. A batch never spans two partitions.
        sizes = np.bincount(left.user)
        self.parts = (np.cumsum(sizes) - sizes) * n_partitions // len(left.user)

    @classmethod
    def of_lists(cls, table: pa.Table) -> "Tile":
        # Sum in item order so similarities do not depend on input row order.
        table = table.sort_by("item_id")
        return cls(
            table["item_id"].to_numpy(),
            Side.of_lists(table, "left_"),
            Side.of_lists(table, "right_"),
        )

    def steps(
        self, list_work: np.ndarray | None = None, user_work: int = 0
    ) -> list[np.ndarray]:
        """Split the left entries into batches of about `PRODUCTS_PER_STEP` products, without splitting a user.

        An entry costs one product per right entry in its posting list, unless overridden by `list_work`.
        """
        list_work = self.right.list_sizes if list_work is None else list_work
        work = np.bincount(self.left.user, list_work[self.left.item]) + user_work
        batch_ids = (np.cumsum(work) - work) // PRODUCTS_PER_STEP + self.parts
        entries = np.argsort(self.left.user, kind="stable")
        return np.split(entries, find_runs(batch_ids[self.left.user[entries]])[0][1:])

    def meet(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join left `entries` to right entries on item, returning both indices and a user-pair key per match."""
        item = self.left.item[entries]
        sizes = self.right.list_sizes[item]
        left = np.repeat(entries, sizes)
        right = expand_runs(self.right.list_ends[item], sizes)
        return (
            left,
            right,
            self.left.user[left] * len(self.right.user_ids) + self.right.user[right],
        )


class Pairs:
    """Pairs of one batch's left users and the right users they share an item with, ordered by both ids."""

    def __init__(self, tile: Tile, entries: np.ndarray, skip_equal_ids: bool = True):
        self.tile = tile
        self.left_terms, self.right_terms, pair_key = tile.meet(entries)
        self._order = np.argsort(pair_key, kind="stable")
        self._starts, self._n_terms = find_runs(pair_key[self._order])
        first_terms = self._order[self._starts]
        self._kept = slice(None)
        if skip_equal_ids:
            self._kept = (
                tile.left["user_id"][self.left_terms[first_terms]]
                != tile.right["user_id"][self.right_terms[first_terms]]
            )
        first_terms = first_terms[self._kept]

        self.left, self.right = (
            self.left_terms[first_terms],
            self.right_terms[first_terms],
        )
        self.dot = self.total(
            tile.left["weight"][self.left_terms]
            * tile.right["weight"][self.right_terms]
        )
        self.overlap = self._n_terms[self._kept]
        self.shared_hits = np.zeros(len(first_terms), np.int64)
        if "is_target" in tile.left.fields:
            self.overlap = self.overlap - self.total(
                tile.left["is_target"][self.left_terms]
            )
        if "hits" in tile.left.fields and len(first_terms):
            users = tile.left.user[self.left], tile.right.user[self.right]
            self.dot += row_dot_products(
                tile.left.hit_weights, tile.right.hit_weights, *users
            )
            self.shared_hits = row_dot_products(
                tile.left.hits_rated, tile.right.hits_rated, *users
            ).astype(np.int64)
            self.overlap = self.overlap + self.shared_hits

    def total(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by pair. The input must be aligned with `left_terms`."""
        return np.add.reduceat(terms[self._order], self._starts)[self._kept]

    def target_terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target entry, rater entry and pair indices for each rating of a target item by another user."""
        positions = np.flatnonzero(
            self.tile.left["is_target"][self.left_terms][self._order]
        )
        pair = np.repeat(
            np.where(self._kept, np.cumsum(self._kept) - 1, -1), self._n_terms
        )[positions]
        terms = self._order[positions[pair >= 0]]
        return self.left_terms[terms], self.right_terms[terms], pair[pair >= 0]

    def complete(self, deferred: np.ndarray, k: int) -> None:
        """Add the deferred terms to pairs within `reach` of their user's k-th best score, and zero the rest."""
        left = self.tile.left
        right = self.tile.right
        user = self.tile.left.user[self.left]
        index, rank = self.best(self.dot, k, None)
        kth_score = np.bincount(
            user[index], self.dot[index] * (rank == k), len(left.user_ids)
        )
        is_pruned = self.dot < kth_score[user] * (1 - self.of_user("reach"))
        self.dot[is_pruned], pair = 0, np.flatnonzero(~is_pruned)

        counts = np.bincount(left.user[deferred], minlength=len(left.user_ids))
        left_entries = deferred[
            expand_runs(np.cumsum(counts)[user[pair]], counts[user[pair]])
        ]
        pair = np.repeat(pair, counts[user[pair]])
        lookup_keys = (
            left.item[left_entries] * len(right.user_ids) + right.user[self.right[pair]]
        )
        right_entries = np.searchsorted(right.entry_keys, lookup_keys, "right") - 1
        is_rated = right.entry_keys[right_entries] == lookup_keys
        self.dot += np.bincount(
            pair,
            left["weight"][left_entries] * right["weight"][right_entries] * is_rated,
            len(self.dot),
        )
        self.overlap += np.bincount(pair[is_rated], minlength=len(self.dot))

    def of_user(self, field: str) -> np.ndarray:
        return self.tile.left[field][self.left]

    def of_neighbor(self, field: str) -> np.ndarray:
        return self.tile.right[field][self.right]

    def similarity(self, metric: str) -> np.ndarray:
        if metric == "jaccard":
            return self.overlap / (
                self.of_user("n_items") + self.of_neighbor("n_items") - self.overlap
            )
        return round_scores(self.dot) if metric == "cosine" else self.dot

    def best(
        self, similarity: np.ndarray, k: int, population: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        return rank_top_k(self.tile.left.user[self.left], similarity, k, population)


def rank_top_k(
    user: np.ndarray, similarity: np.ndarray, k: int, population: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each user's top `k` pairs. `user` must be sorted; ties go to the earlier pair.

    The rest of the `population` implicitly scores 0 and ranks between the positive and negative pairs.
    If `population` is None, only positive pairs are ranked.
    """
    starts, sizes = find_runs(user)
    user = np.repeat(np.arange(len(starts)), sizes)
    is_candidate = similarity > 0
    n_zero_scores = np.zeros_like(sizes)
    if population is not None:
        n_non_negative = population - np.add.reduceat(similarity < 0, starts)
        n_zero_scores = n_non_negative - np.add.reduceat(is_candidate, starts)
        is_candidate |= (similarity < 0) & (n_non_negative < k)[user]

    index = np.flatnonzero(is_candidate)
    index = index[top_k_candidate_mask(user[index], similarity[index], k)]
    index = index[np.lexsort((-similarity[index], user[index]))]
    starts, sizes = find_runs(user[index])
    rank = np.arange(1, len(index) + 1) - np.repeat(starts, sizes)
    rank += np.where(similarity[index] < 0, n_zero_scores[user[index]], 0)
    return index[rank <= k], rank[rank <= k]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(values))


def expand_runs(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the runs with the given exclusive `ends` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)


def row_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, using one matrix product if they are dense enough. `left_rows` must be sorted."""
    block = left[left_rows[0] : left_rows[-1] + 1]
    if len(block) * len(right) <= 8 * len(left_rows):
        return (block @ right.T)[left_rows - left_rows[0], right_rows]
    return sum(
        left_col[left_rows] * right_col[right_rows]
        for left_col, right_col in zip(left.T, right.T)
    )


def top_k_candidate_mask(group: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each group's `k` highest scores, including near ties. `group` must be sorted.

    Sorting plain values is ten times as fast as an exact, stable sort, so this pre-filter leaves few rows for the latter.
    """
    sort_key = group * 4.0 * np.abs(score).max(initial=0) - score
    starts, sizes = find_runs(group)
    return sort_key <= np.repeat(
        np.sort(sort_key)[starts + np.minimum(sizes, k) - 1], sizes
    )


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores the same way as the `round_score` column function."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale


def as_arrow_function(kernel: Kernel) -> Callable:
    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(Tile.of_lists(pa.Table.from_batches(batches))):
            yield pa.record_batch(columns)

    return reduce_tile


def all_pairs(tile: Tile, fields: Sequence[str]) -> Iterator[Columns]:
    """Yield every pair with the given `fields` of both users."""
    for entries in tile.steps():
        pairs = Pairs(tile, entries)
        columns = {
            "user_id": pairs.of_user("user_id"),
            "neighbor_id": pairs.of_neighbor("user_id"),
        }
        columns |= {"dot": pairs.dot, "overlap": pairs.overlap}
        for field in fields:
            columns |= {
                field: pairs.of_user(field),
                f"neighbor_{field}": pairs.of_neighbor(field),
            }
        yield columns


def ascending_pairs(tile: Tile) -> Iterator[Columns]:
    """Yield the pairs where `user_id < neighbor_id`, with the sum of both users' item counts."""
    for columns in all_pairs(tile, ["n_items"]):
        columns["n_both"] = columns.pop("n_items") + columns.pop("neighbor_n_items")
        is_ascending = columns["user_id"] < columns["neighbor_id"]
        yield {name: values[is_ascending] for name, values in columns.items()}


def overlap_counts(tile: Tile) -> Iterator[Columns]:
    """Count pairs by overlap, weighting each user by `copies`.

    Unless hot-item raters are paired in this tile, each pair is also subtracted from the count for its
    hot-item overlap, where it is counted separately.
    """
    for entries in tile.steps():
        pairs = Pairs(tile, entries)
        multiplicity = pairs.of_user("copies") * pairs.of_neighbor("copies")
        counts = np.zeros(pairs.overlap.max(initial=0) + 1, np.int64)
        np.add.at(counts, pairs.overlap, multiplicity)
        if "is_target" not in tile.left.fields:
            np.subtract.at(counts, pairs.shared_hits, multiplicity)
        overlap = np.flatnonzero(counts[1:]) + 1
        yield {"overlap": overlap, "n_pairs": counts[overlap]}


def score_pairs(
    tile: Tile, metric: str, k: int, min_overlap: int
) -> Iterator[tuple[Pairs, np.ndarray]]:
    """Yield each batch's pairs and similarities, zeroing scores below the user's threshold (`floor`)."""
    for entries in tile.steps():
        is_deferred = (
            tile.left["is_deferred"][entries]
            if "is_deferred" in tile.left.fields
            else entries < 0
        )
        pairs = Pairs(tile, entries[~is_deferred])
        if is_deferred.any():
            pairs.complete(entries[is_deferred], k)
        similarity = pairs.similarity(metric) * (pairs.overlap >= min_overlap)
        if "floor" in tile.left.fields:
            similarity = np.where(similarity < pairs.of_user("floor"), 0.0, similarity)
        yield pairs, similarity


def best_pairs(
    tile: Tile, metric: str, k: int, population: int | None, min_overlap: int
) -> Iterator[Columns]:
    """Yield each left user's top `k` pairs, excluding any that score below the user's `floor`, if set."""
    for pairs, similarity in score_pairs(tile, metric, k, min_overlap):
        index, rank = pairs.best(similarity, k, population)
        yield {
            "user_id": tile.left["user_id"][pairs.left[index]],
            "neighbor_id": tile.right["user_id"][pairs.right[index]],
            "similarity": similarity[index],
            "overlap": pairs.overlap[index],
            "rank": rank,
        }


def votes(tile: Tile, metric: str, k: int, population: int) -> Iterator[Columns]:
    """Yield the ratings of each target item by the requesting user's top `k` neighbours."""
    for entries in tile.steps():
        pairs = Pairs(tile, entries)
        similarity = pairs.similarity(metric)
        index, top_ranks = pairs.best(similarity, k, population)
        rank = np.zeros(len(similarity), np.int64)
        rank[index] = top_ranks
        target, rater, pair = pairs.target_terms()
        is_vote = rank[pair] > 0
        target = target[is_vote]
        rater = rater[is_vote]
        pair = pair[is_vote]
        yield {
            "user_id": tile.left["user_id"][target],
            "item_id": tile.item_ids[tile.left.item[target]],
            "neighbor_id": tile.right["user_id"][rater],
            "rank": rank[pair],
            "similarity": similarity[pair],
            "deviation": tile.right["deviation"][rater],
        }


def vote_totals(tile: Tile, metrics: Sequence[str]) -> Iterator[Columns]:
    """Aggregate the votes of all raters of each target, for each metric."""
    for entries in tile.steps():
        pairs = Pairs(tile, entries)
        target, rater, pair = pairs.target_terms()
        index, target = pd.factorize(target)
        columns = {
            "user_id": tile.left["user_id"][target],
            "item_id": tile.item_ids[tile.left.item[target]],
        }
        for metric in metrics:
            similarity = pairs.similarity(metric)[pair]
            for name, terms in (
                ("weight", np.abs(similarity)),
                ("total", similarity * tile.right["deviation"][rater]),
            ):
                columns[f"{name}_{metric}"] = np.bincount(index, terms).astype(float)
        yield columns


def best_weighted_sums(tile: Tile, n: int) -> Iterator[Columns]:
    """Yield each left user's top `n` items by positive dot product. Right-side ids are item ids here."""
    for entries in tile.steps():
        pairs = Pairs(tile, entries, skip_equal_ids=False)
        score = round_scores(pairs.dot)
        yield _select_top_items(pairs, score, score, n)


def best_predictions(tile: Tile, n: int, low: float, high: float) -> Iterator[Columns]:
    """Yield each left user's top `n` items by neighbour-based predicted rating, on a scale from `low` to `high`.

    Left weights are similarities, right weights are deviations, and the join key is the neighbour.
    """
    for entries in tile.steps():
        pairs = Pairs(tile, entries, skip_equal_ids=False)
        mean = pairs.of_user("user_avg")
        deviation = pairs.dot / pairs.total(
            np.abs(tile.left["weight"][pairs.left_terms])
        )
        score = round_scores(
            mean + deviation * np.where(deviation > 0, high - mean, mean - low)
        )
        yield _select_top_items(pairs, score, score - low + 1, n)


def _select_top_items(
    pairs: Pairs, score: np.ndarray, positive_score: np.ndarray, n: int
) -> Columns:
    index, _ = pairs.best(positive_score, n, None)
    return {
        "user_id": pairs.tile.left["user_id"][pairs.left[index]],
        "item_id": pairs.tile.right["user_id"][pairs.right[index]],
        "score": score[index],
    }
