"""Near-duplicate detection with bottom-k MinHash (Broder, 1997).

1. Hash all shingles with one hash function and keep each document's smallest hashes as its sketch. Documents
   with identical shingle sets collapse into one node.
2. Generate candidates by prefix filtering. Near duplicates share most of their sketches, so they appear together
   in the posting list of one of their rarest shared values. This excludes very common phrases.
3. Choose each list's most representative member as its leader, and merge lists with the same leader into a
   candidate group. Tasks compare small partitions of a group: first by posting list overlap, then by the
   estimate from the sketch of the union, then by exact Jaccard similarity. Pairs pruned by exact bounds skip
   all three. The leader is replicated to every partition, which connects a large cluster in linear time.
4. If a large group still spans several components, parity signatures of a few bytes prune nearly all pairs
   across them. Only the remaining nodes are compared by text, in bounded tiles. No posting list is truncated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kindred.llm.arrays import lengths_to_offsets, slice_batches
from kindred.llm.documents import (
    filter_kept_rows,
    row_key,
    select_texts,
    use_small_batches,
)
from kindred.llm.parities import parity, find_candidate_groups
from kindred.llm.sketches import SketchIndex, Resemblance, build_shingle_sets
from kindred.plans.components import connected_components
from kindred.plans.joins import broadcast_if_small, skew_join
from kindred.plans.scratch import materialize, materialize_with_cleanup

# Target nodes per partition of a candidate group in the first pass, or fewer if they would not fit in a block.
PART_NODES = 48

# Target shingles per block (one side of a tile), and the per-node overhead measured in shingles.
BLOCK_SHINGLES, NODE_SHINGLES = 600_000, 300

# Number of blocks that one side of a tile covers when it holds only parity signatures.
PARITY_BLOCKS = 8

# Bit flags; two nodes that share a flag need no comparison. SETTLED: the node is in its group's largest component.
# ALOOF: the node has so many exclusive shingles that it can only match a node with fewer.
SETTLED, ALOOF = 1, 2


def near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest ID in the row's connected component, and a row is `kept` if that is its own ID.
    A text that is null or has no words has no shingles and never matches. Texts are never truncated.
    Rows are matched on text alone, so duplicate rows get identical results, and a row with a null ID is
    `kept` only if every ID in its component is null. Empty input returns no rows.
    """
    return _find_components(docs, resemblance).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return the full rows that `near_duplicates` flags as `kept`, deduplicated by ID and text."""
    return filter_kept_rows(docs, _find_components(docs, resemblance))


def _find_components(docs: DataFrame, resemblance: Resemblance) -> DataFrame:
    def build_components() -> DataFrame:
        sketches = materialize(
            _compute_sketches(docs, resemblance).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles", "sketch"
        )
        nodes = materialize(
            by_fingerprint.agg(
                F.expr("min(row) AS node"), F.expr("min(doc_id) AS first_id")
            )
        )
        groups = materialize_with_cleanup(
            docs.sparkSession, lambda: _build_candidate_groups(nodes, resemblance)
        )
        labels = _label_components(
            groups, _get_candidate_texts(docs, sketches, groups), resemblance
        )

        labelled_nodes = nodes.join(labels, "node", "left").selectExpr(
            "fingerprint", "first_id", "nvl(label, node) AS label"
        )
        component_ids = labelled_nodes.groupBy("label").agg(
            F.expr("min(first_id) AS component_id")
        )
        return (
            skew_join(
                sketches,
                skew_join(labelled_nodes, component_ids, "label"),
                "fingerprint",
                "left",
            )
            .selectExpr(
                "doc_id",
                "row_key",
                "n_shingles",
                "nvl(component_id, doc_id) AS component_id",
            )
            .selectExpr("*", "doc_id <=> component_id AS kept")
        )

    use_small_batches(docs.sparkSession)
    return materialize_with_cleanup(docs.sparkSession, build_components)


def _compute_sketches(docs: DataFrame, resemblance: Resemblance) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], resemblance.shingle_words)
            sketches = [
                shingles[: resemblance.sketch_size] for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": pa.ListArray.from_arrays(
                        lengths_to_offsets(list(map(len, sketches))),
                        np.concatenate(sketches),
                    ),
                }
            )

    schema = "doc_id long, row_key long, n_shingles long, fingerprint binary, sketch array<long>"
    return select_texts(docs, row_key()).mapInArrow(sketch_batches, schema)


def _build_candidate_groups(sketches: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return each `node` and its `n_shingles` with the `leader` of every posting list it shares with another node."""
    numerator, denominator = resemblance.ratio
    # When the union of two sets fits in a sketch, the sketch overlap equals the set overlap.
    min_overlap_expr = f"least({resemblance.least_matches}, ({numerator} * n_shingles + {denominator - 1}) DIV {denominator})"
    postings = sketches.selectExpr("node", "n_shingles", "explode(sketch) AS value")
    # Materializing one side lets a plain join split skewed keys, so postings do not need a second hash.
    shared_values = materialize(postings.groupBy("value").count().filter("count > 1"))
    # Prefix filter: if two nodes share m values, the rarest cannot be among either node's last m - 1.
    prefix_postings = materialize(
        postings.join(shared_values, "value")
        .groupBy("node", "n_shingles")
        .agg(
            F.expr("sort_array(collect_list(struct(count, value))).value AS values"),
            F.expr("sum(count) AS typical"),
        )
        .selectExpr(
            "*",
            f"CAST(greatest(size(values) - {min_overlap_expr} + 1, 0) AS INT) AS n_listed",
        )
        .selectExpr(
            "node",
            "n_shingles",
            "typical",
            "explode(slice(values, 1, n_listed)) AS value",
        )
    )
    leader = F.expr("max_by(node, struct(typical, node)) AS leader")
    list_stats = prefix_postings.groupBy("value").agg(leader, F.expr("count(*) AS n"))
    return (
        skew_join(prefix_postings, list_stats.filter("n > 1"), "value")
        .select("leader", "node", "n_shingles")
        .distinct()
    )


def _get_candidate_texts(
    docs: DataFrame, sketches: DataFrame, groups: DataFrame
) -> DataFrame:
    """Materialize the `text` and `n_shingles` of every `node` in a candidate group."""
    candidate_keys = sketches.selectExpr("row AS node", "row_key", "n_shingles").join(
        groups, "node", "left_semi"
    )
    candidate_texts = select_texts(docs, row_key()).join(
        broadcast_if_small(materialize(candidate_keys)), "row_key"
    )
    return materialize(candidate_texts.select("node", "n_shingles", "text").distinct())


def _label_components(
    groups: DataFrame, candidates: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Assign a connected component `label` to every `node` that has a near duplicate."""
    n_parts_expr = f"ceil(greatest(count(*) / {PART_NODES}, sum(n_shingles) / {BLOCK_SHINGLES})) AS n_parts"
    groups = skew_join(
        groups, groups.groupBy("leader").agg(F.expr(n_parts_expr)), "leader"
    )
    block_expr = "pmod(xxhash64(leader, node), n_parts) AS block"
    blocks = groups.selectExpr(
        "leader", block_expr, "explode(array(node, leader)) AS node"
    ).distinct()
    labels = _link_tiles(
        blocks.selectExpr("*", "node AS label", "block AS against"),
        candidates,
        resemblance,
    )

    large_groups = groups.filter("n_parts > 1").join(labels, "node", "left")
    unresolved = materialize(
        _find_unresolved_groups(
            large_groups.selectExpr("leader", "node", "nvl(label, node) AS label")
        )
    )
    if unresolved.isEmpty():
        return labels
    signatures = materialize(
        _compute_parity_signatures(
            candidates.join(unresolved, "node", "left_semi"), resemblance
        )
    )
    refined = materialize(
        _refine_candidate_groups(
            _plan_block_comparisons(unresolved, signatures, PARITY_BLOCKS),
            signatures,
            resemblance,
        )
    )
    if refined.isEmpty():
        return labels
    merged = _link_tiles(
        _plan_block_comparisons(_find_unresolved_groups(refined), signatures),
        candidates,
        resemblance,
    )
    relabelled = skew_join(
        labels, merged.selectExpr("node AS label", "label AS merged"), "label", "left"
    )
    return relabelled.selectExpr("node", "nvl(merged, label) AS label").union(
        merged.join(labels, "node", "left_anti")
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the members of groups with multiple labels. `is_main` flags those with the group's most common label."""
    label_counts = members.groupBy("leader", "label").count().groupBy("leader")
    main_labels = label_counts.agg(
        F.expr("max_by(label, struct(count, label)) AS main"),
        F.expr("count(*) AS n_labels"),
    )
    unresolved = skew_join(members, main_labels.filter("n_labels > 1"), "leader")
    return unresolved.selectExpr("leader", "node", "label", "label = main AS is_main")


def _compute_parity_signatures(nodes: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return `n_shingles`, `is_aloof` and `parity` for the `nodes` with enough shared shingles to possibly match."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], resemblance.shingle_words)
            yield pa.record_batch(
                {"node": batch["node"], "parity": list(map(parity, shingle_sets))}
            )

    # At Jaccard threshold t, the symmetric difference of two matching sets is at most (1 - t) / (1 + t) of their
    # summed sizes, and every exclusive shingle counts toward that difference.
    numerator, denominator = resemblance.ratio
    return (
        _count_exclusive_shingles(nodes, resemblance)
        .filter(f"(n_shingles - n_own) * {denominator} >= n_shingles * {numerator}")
        .selectExpr(
            "node",
            "n_shingles",
            f"n_own * {denominator + numerator} > n_shingles * {denominator - numerator} AS is_aloof",
        )
        .join(nodes.mapInArrow(compute_signatures, "node long, parity binary"), "node")
    )


def _plan_block_comparisons(
    members: DataFrame, signatures: DataFrame, blocks_per_side: int = 1
) -> DataFrame:
    """Assign each member a `block` and emit one row per block in its group that it must be compared `against`."""
    kind_expr = f"if(is_main, {SETTLED}, 0) + if(is_aloof, {ALOOF}, 0) AS kind"
    members = materialize(
        members.join(signatures.drop("parity"), "node").selectExpr("*", kind_expr)
    )
    block_counts = (
        members.groupBy("leader", "kind")
        .agg(
            F.expr(
                f"ceil(sum(n_shingles + {NODE_SHINGLES}) / {blocks_per_side * BLOCK_SHINGLES}) AS n_blocks"
            )
        )
        .groupBy("leader")
        .agg(F.expr("map_from_entries(collect_list(struct(kind, n_blocks))) AS kinds"))
    )
    n_kinds = SETTLED + ALOOF + 1
    return (
        skew_join(members, block_counts, "leader")
        .selectExpr(
            "*", f"pmod(xxhash64(node), kinds[kind]) * {n_kinds} + kind AS block"
        )
        .selectExpr("*", "explode(kinds) AS (other_kind, n_blocks)")
        .filter("kind & other_kind = 0")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other_block")
        .selectExpr(
            "leader",
            "node",
            "label",
            "block",
            f"other_block * {n_kinds} + other_kind AS against",
        )
    )


def _count_exclusive_shingles(nodes: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return each node's `n_shingles` and `n_own`, the number of its shingles found in none of the other `nodes`."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], resemblance.shingle_words)
            node_ids = np.repeat(batch["node"], list(map(len, shingle_sets)))
            shingles, first_idx, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles, "node": node_ids[first_idx], "n": counts}
            )

    by_shingle = nodes.mapInArrow(
        count_shingles, "shingle long, node long, n long"
    ).groupBy("shingle")
    exclusive_counts = (
        by_shingle.agg(F.expr("min(node) AS node"), F.expr("sum(n) AS n"))
        .filter("n = 1")
        .groupBy("node")
        .count()
    )
    return nodes.join(exclusive_counts, "node", "left").selectExpr(
        "node", "n_shingles", "nvl(count, 0) AS n_own"
    )


def _refine_candidate_groups(
    members: DataFrame, signatures: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Regroup the members that pass the parity filter with at least one node they are compared `against`."""

    def refine_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
        nodes, labels, sizes = (
            tile[name].to_numpy() for name in ("node", "label", "n_shingles")
        )
        sides = nodes if tile["low"][0] == tile["high"][0] else tile["block"].to_numpy()
        groups = find_candidate_groups(
            tile["parity"].to_pylist(), sizes, labels, sides, resemblance
        )
        assignments = pa.table(
            {"leader": nodes[groups], "node": nodes, "label": labels}
        )
        return assignments.filter(np.bincount(groups)[groups] > 1)

    tiles = _group_by_block_pair(
        members, signatures.select("node", "n_shingles", "parity")
    )
    return tiles.applyInArrow(
        refine_tile, "leader long, node long, label long"
    ).distinct()


def _link_tiles(
    members: DataFrame, candidates: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Compare each (`block`, `against`) pair of blocks and map connected labels to a new shared `label`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        labels = tile["label"].to_numpy()
        is_query = block == tile["low"].to_numpy()
        is_target = block == tile["high"].to_numpy()
        batches = slice_batches(tile.to_batches())
        shingle_sets = [
            shingles
            for batch in batches
            for shingles in build_shingle_sets(batch["text"], resemblance.shingle_words)
        ]
        leader_first = np.argsort(tile["node"].to_numpy() != tile["leader"].to_numpy())
        edges = SketchIndex(shingle_sets, resemblance).links(
            labels, leader_first[is_query[leader_first]], is_target
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T),
            names=["one", "other"],
        )

    edges = _group_by_block_pair(
        members, candidates.select("node", "text")
    ).applyInArrow(compare_tile, "one long, other long")
    return connected_components(edges).withColumnRenamed("component", "label")


def _group_by_block_pair(members: DataFrame, node_data: DataFrame) -> GroupedData:
    """Join `members` to `node_data` and group by `leader` and the (`low`, `high`) pair of blocks to compare."""
    tiles = members.selectExpr(
        "* EXCEPT (against)",
        "least(block, against) AS low",
        "greatest(block, against) AS high",
    )
    return skew_join(tiles, node_data, "node").groupBy("leader", "low", "high")
