"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion variants (Zhang et al., 2013).

1. Every bit of a document's fingerprint is the majority vote of its shingles' hashes. Documents with equal
   fingerprints become one node.
2. Fingerprints are split into `radius // 2 + 1` segments, so any two within the Hamming radius have a segment
   that differs in at most one bit.
3. Each distinct segment is indexed once per bit, with that bit as a wildcard. Only two segments can share
   such a signature, so the join on it has no hot key.
4. Fingerprints that share a segment, or whose segments matched in the join, form a candidate cell. Each cell
   is verified on full fingerprints and emits fewer edges than it has members.
5. Oversized cells skip pairwise comparison. Their members are segmented and indexed again on the remaining bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kindred.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
)
from kindred.llm.documents import (
    filter_kept_rows,
    row_key,
    select_texts,
    use_small_batches,
)
from kindred.plans.components import connected_components
from kindred.plans.joins import skew_join, union_all
from kindred.plans.scratch import materialize, measured, materialize_with_cleanup

BITS = 64

# XXH64 seed, matching Spark's xxhash64.
HASH_SEED = 42

# Shingle strings are built in batches of this size to bound memory use on very long texts.
SHINGLES_PER_BATCH = 100_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Two texts are near-duplicates if their fingerprints differ in at most `radius` bits."""

    shingle_words: int = 5
    radius: int = 3
    # Cells with more fingerprints than this are split. Affects only the query plan, never the result.
    cell_size: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.cell_size < 1 or not 0 <= self.radius <= 7:
            raise ValueError(
                "Shingles and cells are not empty, and the radius is from 0 to 7 bits"
            )


def find_simhash_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return each row's hex `fingerprint`, the smallest id in its connected component, and whether it has that id.

    A null text or one without words has fingerprint zero and is matched like any other. Texts are never
    truncated, and a tied vote yields a 0 bit. Matching uses only the text, so duplicate rows get identical
    results, and a row with a null id is `kept` only if all ids in its component are null. Only `doc_id` and
    `text` are read. Empty input returns no rows.
    """
    groups = _build_groups(docs, config).drop("row_key")
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def drop_simhash_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return the full rows that `find_simhash_groups` marks as kept, deduplicated by id and text."""
    return filter_kept_rows(docs, _build_groups(docs, config))


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and 64-bit `fingerprint`. ASCII letters are lowercased first."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = _compute_majority_bits(
                *_hash_shingles(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    use_small_batches(docs.sparkSession)
    return select_texts(docs, row_key()).mapInArrow(
        fingerprint_batches, "doc_id long, row_key long, fingerprint long"
    )


def find_hamming_edges(nodes: DataFrame, config: SimHash) -> DataFrame:
    """Return (`one`, `other`) edges that connect, possibly transitively, all fingerprint pairs within the radius.

    `nodes` must be materialized and hold distinct fingerprints.
    """
    n_segments = config.radius // 2 + 1
    # Members are compared only within their `cell`, and are distinguished by the lowest `width` bits of `rest`.
    members = nodes.selectExpr("0L AS cell", "fingerprint", "fingerprint AS rest")
    width = BITS
    edges = []
    while True:
        segments = _explode_segments(members, width, n_segments)
        cells, metrics = measured(
            _build_candidate_cells(segments, -(-width // n_segments)),
            "nvl(max(size), 0) AS largest",
        )
        members = skew_join(segments.hint("merge"), cells, ["scope", "segment"])
        members = members.select("cell", "size", "fingerprint", "rest")
        width -= width // n_segments
        # If too few bits remain to split again, a cell cannot have many distinct members.
        max_cell_size = (
            config.cell_size if width >= 2 * n_segments else metrics["largest"]
        )
        edges.append(
            _find_spanning_edges(
                members.filter(f"size <= {max_cell_size}"), config.radius
            )
        )
        if metrics["largest"] <= max_cell_size:
            return union_all(edges)
        members = materialize(members.filter(f"size > {max_cell_size}"))


def _build_groups(docs: DataFrame, config: SimHash) -> DataFrame:
    def build() -> DataFrame:
        rows = materialize(compute_fingerprints(docs, config.shingle_words))
        nodes = materialize(
            rows.groupBy("fingerprint").agg(F.expr("min(doc_id) AS first_id"))
        )
        components = connected_components(
            find_hamming_edges(nodes, config)
        ).withColumnRenamed("node", "fingerprint")
        min_ids = (
            nodes.join(components, "fingerprint")
            .groupBy("component")
            .agg(F.expr("min(first_id) AS reached_id"))
        )
        labelled = nodes.join(
            skew_join(components, min_ids, "component"), "fingerprint", "left"
        )
        return (
            skew_join(rows, labelled, "fingerprint", "left")
            .selectExpr(
                "doc_id",
                "row_key",
                "fingerprint",
                "nvl(reached_id, first_id) AS component_id",
            )
            .selectExpr("*", "doc_id <=> component_id AS kept")
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and their count per text. A short text is one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.dictionary_decode().cast(pa.binary())
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    sizes = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    hashes = np.empty(len(shingle_starts), np.uint64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        batch = slice(start, start + SHINGLES_PER_BATCH)
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes[batch]),
            words.take(concat_ranges(shingle_starts[batch], sizes[batch])),
        )
        shingles = pc.binary_join(word_lists, b" ").to_numpy(zero_copy_only=False)
        hashes[batch] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)
        )
    return hashes, n_shingles


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each consecutive group of `counts` hashes, return the bits that are set in more than half of them."""
    fingerprints = np.zeros(len(counts), np.uint64)
    has_hashes = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_hashes]
    half_counts = (counts[has_hashes] // 2).astype(np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        n_ones = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[has_hashes] |= (n_ones > half_counts).astype(np.uint64) << bit
    return fingerprints


def _explode_segments(members: DataFrame, width: int, n_segments: int) -> DataFrame:
    """Emit one row per member and `segment`, with the other bits in `rest`. `scope` identifies a cell's nth segment."""

    def bit_range_expr(start: int, end: int) -> str:
        return f"(shiftrightunsigned(rest, {start}) & {(1 << end - start) - 1 if end - start < BITS else -1}L)"

    segment_exprs = (
        f"""struct(xxhash64(cell, {start}) AS scope, {bit_range_expr(start, end)} AS segment,
                   {bit_range_expr(0, start)} | shiftleft({bit_range_expr(end, width)}, {start}) AS rest)"""
        for start, end in pairwise(
            width * i // n_segments for i in range(n_segments + 1)
        )
    )
    return members.selectExpr(
        "fingerprint", f"inline(array({', '.join(segment_exprs)}))"
    )


def _build_candidate_cells(segments: DataFrame, segment_bits: int) -> DataFrame:
    """Return the one or two segments of each `cell` whose `size` is at least two fingerprints."""
    segment_counts = materialize(
        segments.groupBy("scope", "segment").agg(F.expr("count(*) AS size"))
    )
    wildcards = ", ".join(f"shiftleft(1L, {bit})" for bit in range(segment_bits))
    variants = segment_counts.selectExpr(
        "*", f"explode(array({wildcards})) AS wildcard"
    ).selectExpr(
        "scope",
        "wildcard",
        "segment & ~wildcard AS signature",
        "segment & wildcard != 0 AS is_set",
        "size",
    )
    bit_unset = variants.filter("NOT is_set").drop("is_set")
    bit_set = (
        variants.filter("is_set").drop("is_set").withColumnRenamed("size", "other_size")
    )
    # Force a sort-merge join: the planner ignores rows added by `explode` and would collect all variants to broadcast.
    one_bit_matches = bit_unset.join(
        bit_set.hint("merge"), ["signature", "wildcard", "scope"]
    ).selectExpr(
        "xxhash64(scope, signature, wildcard) AS cell",
        "size + other_size AS size",
        "scope",
        "explode(array(signature, signature | wildcard)) AS segment",
    )
    exact_matches = segment_counts.filter("size > 1").selectExpr(
        "xxhash64(scope, segment) AS cell", "size", "scope", "segment"
    )
    return one_bit_matches.union(exact_matches)


def _find_spanning_edges(members: DataFrame, radius: int) -> DataFrame:
    """Within each cell, emit an edge between each fingerprint and the smallest one in its connected component."""
    is_within_radius = f"exists(part, known -> bit_count(known ^ added) <= {radius})"
    components_expr = f"""
        aggregate(collect_list(fingerprint), CAST(array() AS array<array<bigint>>), (parts, added) ->
            array_append(filter(parts, part -> NOT {is_within_radius}),
                         array_append(flatten(filter(parts, part -> {is_within_radius})), added))) AS parts"""
    components = (
        members.groupBy("cell")
        .agg(F.expr(components_expr))
        .selectExpr("explode(parts) AS part")
    )
    return components.selectExpr(
        "array_min(part) AS one", "explode(part) AS other"
    ).filter("one != other")
