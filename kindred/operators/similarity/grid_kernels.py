"""Executor-side helpers for `Grid`: serialize blocks, build tiles from block pairs, and merge ranked results.

A ranking kernel yields `Candidates`: the top-k candidates for the users in one step, with their `user_id`,
`similarity` and `n_rows`, plus `n_rows` result rows per candidate. Tied candidates are ordered by id.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from kindred.functions.rounding import SCORE_DECIMALS
from kindred.operators.similarity import kernels
from kindred.operators.similarity.kernels import (
    Columns,
    Kernel,
    Pairs,
    Side,
    Tile,
    rank_top_k,
    find_runs,
    expand_runs,
)
from kindred.plans.packing import unpack_table, pack_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "first_id long, n_users long, entries binary"
SLICE_SCHEMA = "slice int, left binary"
CANDIDATE_SCHEMA = (
    "block long, part long, first_id long, n_places long, places binary, results binary"
)

# A task compacts its buffer once it exceeds this multiple of the expected size after merging.
MERGE_RATIO = 2

Candidates = tuple[Columns, Columns]
RankingKernel = Callable[..., Iterator[Candidates]]


def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's entries into one row. Empty partitions yield nothing."""
    if non_empty := [batch for batch in batches if len(batch)]:
        entries = pa.Table.from_batches(non_empty)
        users = pc.unique(entries["user_id"]).to_numpy()
        yield pa.record_batch(
            {
                "first_id": [users.min()],
                "n_users": [len(users)],
                "entries": [pack_table(entries)],
            }
        )


def slice_blocks(
    batches: Iterator[pa.RecordBatch], n_slices: int
) -> Iterator[pa.RecordBatch]:
    """Split blocks sorted by user into numbered slices with roughly equal user counts."""
    for batch in batches:
        for block_number, cell in zip(batch["number"].to_pylist(), batch["entries"]):
            entries = unpack_table(cell)
            starts = find_runs(pd.factorize(entries["user_id"].to_numpy())[0])[0]
            bounds = [
                *(
                    chunk[0]
                    for chunk in np.array_split(starts, min(n_slices, len(starts)))
                ),
                len(entries),
            ]
            for i, (start, end) in enumerate(pairwise(bounds), block_number * n_slices):
                yield pa.record_batch(
                    {
                        "slice": pa.array([i], pa.int32()),
                        "left": [pack_table(entries[start:end])],
                    }
                )


def as_map_function(kernel: Kernel, within: Sequence[str]) -> Callable:
    def reduce_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield from map(
                    pa.record_batch,
                    kernel(
                        _build_tile(
                            _unpack_columns(left), _unpack_columns(right), within
                        )
                    ),
                )

    return reduce_tiles


def as_strip_function(
    reducer: Callable, within: Sequence[str], n_parts: int
) -> Callable:
    """Build a `mapInArrow` function for a single-slice task. Right entries are filtered to the slice's items."""

    def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
        left = None
        for batch in batches:
            for packed_left, packed_right in zip(batch["left"], batch["right"]):
                if left is None:
                    left = _unpack_columns(packed_left)
                    left_items = np.sort(pd.unique(left["item_id"]))
                right = unpack_table(packed_right)
                right_items = right["item_id"].to_numpy()
                right = right.filter(
                    left_items[np.searchsorted(left_items, right_items, "right") - 1]
                    == right_items
                )
                if len(right):
                    yield _build_tile(
                        dict(left), _table_to_columns(right), within, n_parts
                    )

    def reduce_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reducer(iter_tiles(batches))

    return reduce_strip


def strip_sums(
    tiles: Iterator[Tile], kernel: Kernel, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Run `kernel` on all tiles, group its output by `keys` and sum the remaining columns."""
    buffer: list[pa.RecordBatch] = []
    n_summed = 0
    for tile in tiles:
        buffer.extend(map(pa.record_batch, kernel(tile)))
        if sum(map(len, buffer)) > MERGE_RATIO * n_summed:
            buffer = _sum_by_keys(buffer, keys)
            n_summed = sum(map(len, buffer))
    if buffer:
        yield from _sum_by_keys(buffer, keys)


def strip_contenders(
    tiles: Iterator[Tile], kernel: RankingKernel, k: int, finish: Callable | None = None
) -> Iterator[pa.RecordBatch]:
    """Collect top-k candidates across all tiles. For each part, yield one row, or the output of `finish` if given."""
    buffers: dict[int, list[pa.RecordBatch]] = defaultdict(list)
    for tile in tiles:
        max_candidates = MERGE_RATIO * k * np.bincount(tile.parts)
        for row in pack_candidates(tile, kernel):
            part = row["part"][0].as_py()
            buffers[part].append(row)
            if (
                sum(batch["n_places"][0].as_py() for batch in buffers[part])
                > max_candidates[part]
            ):
                buffers[part] = _prune_candidates(buffers[part], k)
    for rows in buffers.values():
        yield from (
            finish(rows)
            if finish
            else _merge_candidate_rows(_prune_candidates(rows, k))
        )


def pack_candidates(tile: Tile, kernel: RankingKernel) -> Iterator[pa.RecordBatch]:
    """Serialize a ranking kernel's output into one row per part of the left block."""

    def get_part(step: Candidates) -> int:
        return tile.parts[np.searchsorted(tile.left.user_ids, step[0]["user_id"][0])]

    for part, steps in groupby(
        (step for step in kernel(tile) if len(step[0]["user_id"])), get_part
    ):
        origin = {
            "block": [tile.left.user_ids[0]],
            "part": [part],
            "first_id": [tile.right.user_ids[0]],
        }
        yield _build_candidate_row(origin, *map(_concat_columns, zip(*steps)))


def as_merge_function(
    k: int, population: int | None, output_cols: Sequence[str]
) -> Callable:
    def merge_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Right blocks and strips are id ranges, so sorting by `first_id` breaks ties between them.
        packed = pa.Table.from_batches(batches).sort_by("first_id")
        scores = _concat_columns(map(_unpack_ranks, packed["places"]))
        results = _concat_columns(map(_unpack_columns, packed["results"]))
        order = np.argsort(scores["user_id"], kind="stable")
        index, rank = rank_top_k(
            pd.factorize(scores["user_id"][order])[0],
            scores["similarity"][order],
            k,
            population,
        )
        top_index = order[index]
        n_rows = scores["n_rows"][top_index]
        row_index = expand_runs(np.cumsum(scores["n_rows"])[top_index], n_rows)
        columns = {
            "user_id": scores["user_id"][top_index],
            "similarity": scores["similarity"][top_index],
            "rank": rank,
        }
        columns = {name: np.repeat(values, n_rows) for name, values in columns.items()}
        yield pa.record_batch(
            columns | {name: values[row_index] for name, values in results.items()}
        ).select(output_cols)

    return merge_part


def pair_contenders(
    tile: Tile, metric: str, k: int, is_signed: bool, min_overlap: int
) -> Iterator[Candidates]:
    """Variant of `kernels.best_pairs` for users whose neighbours span multiple tiles."""
    for pairs, similarity in kernels.score_pairs(tile, metric, k, min_overlap):
        index = _select_candidates(pairs, similarity, k, is_signed)
        scores = {
            "user_id": tile.left["user_id"][pairs.left[index]],
            "similarity": similarity[index],
        }
        results = {
            "neighbor_id": tile.right["user_id"][pairs.right[index]],
            "overlap": pairs.overlap[index],
        }
        yield scores | {"n_rows": np.ones_like(index)}, results


def vote_contenders(tile: Tile, metric: str, k: int) -> Iterator[Candidates]:
    """Variant of `kernels.votes` for neighbours spanning multiple tiles. Those without votes yield only a score."""
    for entries in tile.steps():
        pairs = Pairs(tile, entries)
        similarity = pairs.similarity(metric)
        index = _select_candidates(pairs, similarity, k, is_signed=True)
        candidate_pos = np.full(len(similarity), -1)
        candidate_pos[index] = np.arange(len(index))
        target, rater, pair = pairs.target_terms()
        vote = np.flatnonzero(candidate_pos[pair] >= 0)
        vote = vote[np.argsort(candidate_pos[pair[vote]], kind="stable")]
        scores = {
            "user_id": tile.left["user_id"][pairs.left[index]],
            "similarity": similarity[index],
        }
        results = {
            "item_id": tile.item_ids[tile.left.item[target[vote]]],
            "neighbor_id": tile.right["user_id"][rater[vote]],
            "deviation": tile.right["deviation"][rater[vote]],
        }
        yield scores | {
            "n_rows": np.bincount(candidate_pos[pair[vote]], minlength=len(index))
        }, results


def terms_by_user(
    tile: Tile, entries: np.ndarray, list_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each user in a step, return their entries, the matching right entries, and the products of the weights.

    Posting lists with a size of 0 in `list_sizes` are skipped.
    """
    item = tile.left.item[entries]
    sizes = list_sizes[item]
    matches = expand_runs(tile.right.list_ends[item], sizes)
    terms = (
        np.repeat(tile.left["weight"][entries], sizes) * tile.right["weight"][matches]
    )
    starts = find_runs(tile.left.user[entries])[0][1:]
    offsets = np.cumsum(sizes)[starts - 1]
    return zip(
        np.split(entries, starts), np.split(matches, offsets), np.split(terms, offsets)
    )


def _select_candidates(
    pairs: Pairs, similarity: np.ndarray, k: int, is_signed: bool
) -> np.ndarray:
    """Select each user's top `k` positive pairs and, if `is_signed`, all negative pairs of users with unfilled ranks.

    A user with unfilled ranks globally also has them in every tile. So whenever a negative pair reaches the top `k`,
    the merge sees all of that user's negative pairs and can count the users with zero similarity.
    """
    index, _ = pairs.best(similarity, k, None)
    if not is_signed:
        return index
    starts, sizes = find_runs(pairs.tile.left.user[pairs.left])
    n_non_negative = (
        len(pairs.tile.right.user_ids) - 1 - np.add.reduceat(similarity < 0, starts)
    )
    return np.concatenate(
        [index, np.flatnonzero((similarity < 0) & np.repeat(n_non_negative < k, sizes))]
    )


def _sum_by_keys(
    batches: list[pa.RecordBatch], keys: list[str]
) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    renames = {f"{name}_sum": name for name in table.column_names if name not in keys}
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in renames.values()]
    )
    return sums.rename_columns(renames).select(table.column_names).to_batches()


def _build_candidate_row(
    origin: dict[str, list], scores: Columns, results: Columns
) -> pa.RecordBatch:
    # Run-length encode the scores, since ties make consecutive duplicates common.
    n_candidates = len(scores["user_id"])
    starts = np.flatnonzero(
        np.append(
            True,
            np.any([values[1:] != values[:-1] for values in scores.values()], axis=0),
        )
    )
    scores = _take_rows(scores, starts) | {
        "n_equal": np.diff(starts, append=n_candidates)
    }
    # Rounded similarities take half the space as fixed-point int32 values.
    fixed_point = np.rint(
        np.clip(scores["similarity"], -1, 1) * 10.0**SCORE_DECIMALS
    ).astype(np.int32)
    if np.array_equal(fixed_point / 10.0**SCORE_DECIMALS, scores["similarity"]):
        scores = scores | {"similarity": fixed_point}
    packed = {
        "places": [pack_table(pa.table(scores))],
        "results": [pack_table(pa.table(results))],
    }
    return pa.record_batch(origin | {"n_places": [n_candidates]} | packed)


def _prune_candidates(rows: list[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
    """Drop a part's positive candidates that rank outside their user's top `k`. Negative candidates are kept."""
    rows = sorted(rows, key=lambda row: row["first_id"][0].as_py())
    chunks = [_unpack_ranks(row["places"][0]) for row in rows]
    user, similarity = (
        np.concatenate([chunk[name] for chunk in chunks])
        for name in ("user_id", "similarity")
    )
    order = np.argsort(user, kind="stable")
    keep_mask = similarity < 0
    pruned_rows = []
    keep_mask[
        order[rank_top_k(pd.factorize(user[order])[0], similarity[order], k, None)[0]]
    ] = True
    ends = np.cumsum([len(chunk["user_id"]) for chunk in chunks])
    for row, scores, chunk_mask in zip(rows, chunks, np.split(keep_mask, ends[:-1])):
        if chunk_mask.any():
            results = _take_rows(
                _unpack_columns(row["results"][0]),
                np.repeat(chunk_mask, scores["n_rows"]),
            )
            pruned_rows.append(
                _build_candidate_row(
                    _get_origin_keys(row), _take_rows(scores, chunk_mask), results
                )
            )
    return pruned_rows


def _merge_candidate_rows(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge candidates from id-ordered blocks into one descending list per user, sized independently of the blocks."""
    if rows:
        scores = _concat_columns(_unpack_ranks(row["places"][0]) for row in rows)
        results = _concat_columns(_unpack_columns(row["results"][0]) for row in rows)
        order = np.lexsort((-scores["similarity"], scores["user_id"]))
        row_index = expand_runs(
            np.cumsum(scores["n_rows"])[order], scores["n_rows"][order]
        )
        yield _build_candidate_row(
            _get_origin_keys(rows[0]),
            _take_rows(scores, order),
            _take_rows(results, row_index),
        )


def _get_origin_keys(row: pa.RecordBatch) -> dict[str, list]:
    return row.select(["block", "part", "first_id"]).to_pydict()


def _take_rows(columns: Columns, index: np.ndarray) -> Columns:
    return {name: values[index] for name, values in columns.items()}


def _build_tile(
    left: Columns, right: Columns, within: Sequence[str], n_parts: int = 1
) -> Tile:
    def factorize_key(key: str) -> tuple[np.ndarray, np.ndarray]:
        return pd.factorize(np.concatenate([left.pop(key), right.pop(key)]), sort=True)

    item_codes, item_ids = factorize_key("item_id")
    for codes, values in map(factorize_key, within):
        item_codes, composite_keys = pd.factorize(
            item_codes * len(values) + codes, sort=True
        )
        item_ids = item_ids[composite_keys // len(values)]
    left_codes, right_codes = np.split(item_codes, [len(left["user_id"])])
    return Tile(
        item_ids,
        Side(left, left_codes, len(item_ids)),
        Side(right, right_codes, len(item_ids)),
        n_parts,
    )


def _unpack_columns(cell: pa.BinaryScalar) -> Columns:
    return _table_to_columns(unpack_table(cell))


def _table_to_columns(table: pa.Table) -> Columns:
    flat = (
        pc.list_flatten(values) if pa.types.is_list(values.type) else values
        for values in table.columns
    )
    return {name: values.to_numpy() for name, values in zip(table.column_names, flat)}


def _unpack_ranks(cell: pa.BinaryScalar) -> Columns:
    scores = _unpack_columns(cell)
    if scores["similarity"].dtype == np.int32:
        scores["similarity"] = scores["similarity"] / 10.0**SCORE_DECIMALS
    run_lengths = scores.pop("n_equal")
    return {name: np.repeat(values, run_lengths) for name, values in scores.items()}


def _concat_columns(pieces: Iterable[Columns]) -> Columns:
    pieces = list(pieces)
    return {
        name: np.concatenate([piece[name] for piece in pieces]) for name in pieces[0]
    }
