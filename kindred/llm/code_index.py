"""A multi-index hash over all binary codes in a table, partitioned by bucket instead of by row.

Each of the N codes is split into substrings of about log2(N) bits, so a bucket holds only a few codes at any
scale (Norouzi, Punjani and Fleet, 2012). The leading bits of a substring identify its cell, and a task holds
one cell of one substring's hash table. A query is routed only to the cells within the per-table search radius
given by the pigeonhole principle. Only IDs and codes are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.arrays import from_binary, lengths_to_offsets, concat_ranges
from kindred.llm.resident_tiles import query_tiles
from kindred.plans.concurrency import compute_heavy_partition_count

NEAR_PAIR_SCHEMA = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64()})

SHORTEST_SUBSTRING, LONGEST_SUBSTRING = 8, 32

# A table has at most 2 ** MAX_CELL_BITS cells, which bounds the broadcast list of oversized cells.
MAX_CELL_BITS = 12

# Bucket lookups or code comparisons per NumPy call. A batch may exceed this by one query's worth.
PROBES_PER_BATCH = 500_000


@dataclass(frozen=True)
class Substrings:
    """The layout of a code as `n_tables` disjoint substrings, each made of cell bits followed by bucket bits."""

    n_tables: int
    cell_bits: int
    bucket_bits: int
    # Target number of codes per cell. A cell with more than twice this many is split into parts.
    cell_codes: int

    @classmethod
    def of(cls, n_bits: int, n_codes: int, cell_codes: int) -> "Substrings":
        n_tables = ceil(
            n_bits
            / min(max(n_codes.bit_length(), SHORTEST_SUBSTRING), LONGEST_SUBSTRING)
        )
        cell_bits = min(
            (n_codes // cell_codes).bit_length(), MAX_CELL_BITS, n_bits // n_tables
        )
        return cls(n_tables, cell_bits, n_bits // n_tables - cell_bits, cell_codes)

    def cut(self, codes: np.ndarray) -> np.ndarray:
        """Split each row of 64-bit words into a row of substrings."""
        width = self.cell_bits + self.bucket_bits
        bits = np.unpackbits(codes.view(np.uint8), axis=1, count=self.n_tables * width)
        return bits.reshape(len(codes), self.n_tables, width) @ (1 << np.arange(width))


def find_near_codes(
    codes: DataFrame, queries: DataFrame, substrings: Substrings, crowd: int
) -> DataFrame:
    """Return the (`query_id`, `vec_id`) pairs with a Hamming distance above `covered` and at most `radius`.

    Both inputs need `vec_id`, `code` and `substrings` columns. If a query hits more than `crowd` codes in one
    bucket or verification batch, those matches are omitted. A row with a null `vec_id` marks the overflow,
    and the caller must fall back to another search method for that query.
    """
    n_tables = substrings.n_tables
    cell_bits = substrings.cell_bits
    bucketed_codes = _assign_buckets(
        codes.select("vec_id", "code", "substrings"), substrings
    )
    # Pigeonhole principle: if every substring differed by more than its `flips`, the total would exceed the radius.
    bucketed_queries = (
        _assign_buckets(
            queries.select("vec_id", "code", "substrings", "covered", "radius"),
            substrings,
        )
        .filter("table <= radius")
        .selectExpr("*", f"(radius - table) DIV {n_tables} AS flips")
    )
    masks, n_masks = (
        f"array({', '.join(map(str, values))})"
        for values in _build_probe_masks(cell_bits)
    )
    probes = bucketed_queries.selectExpr(
        "*", f"explode(slice({masks}, 1, {n_masks}[least(flips, {cell_bits})])) AS mask"
    )
    probes = probes.withColumns(
        {"cell": F.expr("cell ^ mask"), "flips": F.expr("flips - bit_count(mask)")}
    )

    n_cells = n_tables << cell_bits
    n_parts = F.expr(f"ceil(count(*) / {2 * substrings.cell_codes}) AS n_parts")
    oversized_cells = F.broadcast(
        bucketed_codes.groupBy("cell").agg(n_parts).filter("n_parts > 1")
    )

    def assign_tiles(df: DataFrame, part_expr: str, *extra_cols: str) -> DataFrame:
        salted = (
            df.join(oversized_cells, "cell", "left")
            .fillna(1, "n_parts")
            .selectExpr("*", f"{part_expr} AS part")
        )
        return salted.selectExpr(
            "vec_id", "code", "bucket", *extra_cols, f"part * {n_cells} + cell AS tile"
        )

    return query_tiles(
        assign_tiles(bucketed_codes, "pmod(xxhash64(vec_id), n_parts)"),
        assign_tiles(
            probes, "explode(sequence(0L, n_parts - 1))", "flips", "covered", "radius"
        ),
        (
            max(n_cells, compute_heavy_partition_count(codes.sparkSession))
            if cell_bits
            else n_cells
        ),
        lambda rows: IndexCell(rows, substrings.bucket_bits, crowd).near,
        NEAR_PAIR_SCHEMA,
    ).distinct()


class IndexCell:
    """An in-memory index of one cell's codes, sorted by `bucket`."""

    def __init__(self, rows: pa.Table, bucket_bits: int, crowd: int):
        rows = rows.select(["vec_id", "code", "bucket"]).sort_by("bucket")
        self.ids = rows["vec_id"].to_numpy()
        self.codes = codes_to_words(rows["code"].combine_chunks())
        self.crowd = crowd
        self.sizes = np.bincount(rows["bucket"].to_numpy(), minlength=1 << bucket_bits)
        self.starts, (self.masks, self.n_masks) = lengths_to_offsets(
            self.sizes
        ), _build_probe_masks(bucket_bits)

    def near(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Probe the buckets within `flips` bits of each query's bucket and yield rows for `find_near_codes`."""
        n_probes = self.n_masks.take(queries["flips"].to_numpy(), mode="clip")
        query_buckets = queries["bucket"].to_numpy()
        for query_slice in _slice_by_cost(n_probes):
            query_idx = np.repeat(
                np.arange(query_slice.start, query_slice.stop), n_probes[query_slice]
            )
            buckets = (
                query_buckets[query_idx]
                ^ self.masks[concat_ranges(0, n_probes[query_slice])]
            )
            is_nonempty = self.sizes[buckets] > 0
            query_idx = query_idx[is_nonempty]
            buckets = buckets[is_nonempty]
            overflow_idx = np.unique(query_idx[self.sizes[buckets] > self.crowd])
            yield _build_overflow_markers(queries, overflow_idx)
            should_scan = ~np.isin(query_idx, overflow_idx)
            query_idx = query_idx[should_scan]
            buckets = buckets[should_scan]
            for probe_slice in _slice_by_cost(self.sizes[buckets]):
                yield from self._verified(
                    queries, query_idx[probe_slice], buckets[probe_slice]
                )

    def _verified(
        self, queries: pa.RecordBatch, query_idx: np.ndarray, buckets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        code_idx, query_idx = concat_ranges(
            self.starts[buckets], self.sizes[buckets]
        ), np.repeat(query_idx, self.sizes[buckets])
        distances = np.bitwise_count(
            self.codes[code_idx] ^ codes_to_words(queries["code"])[query_idx]
        ).sum(axis=1, dtype=np.int64)
        covered, radii = (
            queries[name].to_numpy()[query_idx] for name in ("covered", "radius")
        )
        is_match = (covered < distances) & (distances <= radii)
        is_overflow = (
            np.bincount(query_idx[is_match], minlength=len(queries)) > self.crowd
        )
        yield _build_overflow_markers(queries, np.flatnonzero(is_overflow))
        should_emit = is_match & ~is_overflow[query_idx]
        yield pa.record_batch(
            [
                queries["vec_id"].take(query_idx[should_emit]),
                self.ids[code_idx[should_emit]],
            ],
            NEAR_PAIR_SCHEMA,
        )


def codes_to_words(codes: pa.Array) -> np.ndarray:
    """Convert each binary code to a row of 64-bit words."""
    return from_binary(codes, np.uint64)[0].reshape(len(codes), -1)


def _assign_buckets(df: DataFrame, substrings: Substrings) -> DataFrame:
    """Explode each row into one per `table`, adding its `cell` (unique across tables) and `bucket` in that cell."""
    return df.selectExpr(
        "*", "posexplode(substrings) AS (table, substring)"
    ).selectExpr(
        "*",
        f"shiftleft(table, {substrings.cell_bits}) + shiftright(substring, {substrings.bucket_bits}) AS cell",
        f"substring & {(1 << substrings.bucket_bits) - 1} AS bucket",
    )


def _build_probe_masks(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all bit masks sorted by popcount, and the number of masks with at most 0, 1, 2... bits set."""
    popcounts = np.bitwise_count(np.arange(1 << n_bits))
    return np.argsort(popcounts, kind="stable"), np.cumsum(np.bincount(popcounts))


def _slice_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Return contiguous slices with a total cost of about `PROBES_PER_BATCH` each."""
    boundaries = np.flatnonzero(
        np.diff(
            lengths_to_offsets(costs)[:-1] // PROBES_PER_BATCH, prepend=-1, append=-1
        )
    )
    return (slice(start, end) for start, end in pairwise(boundaries))


def _build_overflow_markers(
    queries: pa.RecordBatch, query_idx: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [queries["vec_id"].take(query_idx), pa.nulls(len(query_idx), pa.int64())],
        NEAR_PAIR_SCHEMA,
    )
