"""Size-balanced sharding that co-locates documents with similar metadata. Shards are the leaves of a k-d tree.

Each node is split at a weighted median of its widest dimension. All medians of a level are computed together
by iterative histogram refinement, so the tree is built from aggregates and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from kindred.llm.documents import id_column, text_column
from kindred.plans.joins import skew_join
from kindred.plans.ranking import running_totals
from kindred.plans.scratch import materialize, measured, materialize_with_cleanup

# Storage overhead per document, in addition to its text.
ID_BYTES = 8

# Bit layout of a split key: the coordinate, followed by hashes of the text and the id as tie-breakers.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 18, 22, 22

BINS = 1024

# Acceptable distance between a split and its exact median, as a fraction of the shard size.
TOLERANCE = 0.002


@dataclass
class Node:
    """A k-d tree node covering shards [`first`, `end`), starting at byte offset `before` in the corpus."""

    first: int
    end: int
    before: int
    n_bytes: int
    # The split: rows whose key along `axis` is >= `cut` go to the right child, which starts at shard `middle`.
    axis: int = 0
    cut: int = 0
    left_bytes: int = 0

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2

    def aim(self, shard_bytes: float) -> int:
        """Return the byte offset in this node to split at, derived from a global offset so errors do not accumulate."""
        return min(
            max(round(shard_bytes * self.middle) - self.before, 0), self.n_bytes - 1
        )

    def children(self) -> list["Node"]:
        right = Node(
            self.middle,
            self.end,
            self.before + self.left_bytes,
            self.n_bytes - self.left_bytes,
        )
        return [Node(self.first, self.middle, self.before, self.left_bytes), right]


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign rows to shards, returning each row's `size`, `text_crc32`, `shard` and `slot` (its index there by id).

    Pass exactly one of `n_shards` and `target_bytes` (bytes per shard). `dimensions` are column names: numeric
    columns use a log scale, dates and timestamps a linear scale, and all other types are hashed. Null and NaN
    sort first.

    Exact duplicates use the metadata of the lowest id and share a shard, unless their total size exceeds one.
    Shards therefore stay balanced even if one source or text makes up a third of the corpus. A shard's size
    deviates from the mean by at most `TOLERANCE` or the largest document or unsplit group. A null text counts
    as zero bytes. Rows with the same id and text share a shard, and null ids take the first slots. Empty input
    returns no rows.
    """
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive n_shards or target_bytes"
        )

    def build() -> DataFrame:
        rows, total_bytes, extents = _measure_rows(docs, dimensions)
        shard_count = n_shards or max(1, ceil(total_bytes / target_bytes))
        points = _add_dimension_keys(rows, extents, total_bytes / shard_count)
        # Until a document reaches a leaf, `shard` holds its node's id, which is that node's first shard.
        assigned, nodes = points.withColumn("shard", F.lit(0)), [
            Node(0, shard_count, 0, total_bytes)
        ]
        while nodes := [
            node for node in nodes if node.end - node.first > 1 and node.n_bytes
        ]:
            _find_splits(
                assigned,
                {node.first: node for node in nodes},
                total_bytes / shard_count,
            )
            middle, split_value = (
                _lookup_by_node({node.first: getattr(node, name) for node in nodes})
                for name in ("middle", "cut")
            )
            goes_right = (
                _split_key({node.first: node.axis for node in nodes}) >= split_value
            )
            assigned = assigned.withColumn(
                "shard",
                F.when(goes_right, middle.cast("int")).otherwise(F.col("shard")),
            )
            nodes = [child for node in nodes for child in node.children()]

        counted = assigned.selectExpr(
            "doc_id", "size", "text_crc32", "shard", "1L AS one"
        )
        numbered = running_totals(counted, ["shard"], ["doc_id", "text_crc32"], "one")
        return numbered.selectExpr(
            "doc_id", "size", "text_crc32", "shard", "running_total - 1 AS slot"
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def write_shards(docs: DataFrame, assignments: DataFrame, output_path: str) -> None:
    """Write `docs` as Parquet to a new `output_path`, partitioned by the `shard_documents` shard and sorted by id.

    A large shard is written by several tasks. An existing `shard` column in `docs` is overwritten.
    """
    rows = docs.select(
        id_column(),
        F.crc32(text_column().cast("binary")).alias("crc"),
        F.struct("*").alias("document"),
    )
    shards = assignments.groupBy(F.col("doc_id").alias("placed_id"), "text_crc32").agg(
        F.min("shard").alias("placed_in")
    )
    assigned = rows.join(shards, F.expr("doc_id <=> placed_id AND crc = text_crc32"))
    sharded_docs = assigned.select(
        F.col("document").withField("shard", F.col("placed_in")).alias("document")
    )
    sharded_docs.select("document.*").orderBy("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(output_path)


def _measure_rows(
    docs: DataFrame, dimensions: Sequence[str]
) -> tuple[DataFrame, int, list[tuple]]:
    """Return materialized rows with `size` and `position`, their total size, and each dimension's (min, max)."""
    text = text_column()
    rows = docs.select(
        id_column(),
        (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.array(*(_dimension_position(docs, name) for name in dimensions)).alias(
            "position"
        ),
    )
    axes = range(len(dimensions))
    agg_names = ("min", "max")
    extent_exprs = (
        f"nvl({agg}(position[{axis}]), 0D) AS {agg}_{axis}"
        for axis in axes
        for agg in agg_names
    )
    rows, metrics = measured(rows, "nvl(sum(size), 0) AS total", *extent_exprs)
    return (
        rows,
        metrics["total"],
        [tuple(metrics[f"{agg}_{axis}"] for agg in agg_names) for axis in axes],
    )


def _add_dimension_keys(
    rows: DataFrame, extents: list[tuple], shard_bytes: float
) -> DataFrame:
    """Materialize the rows with `keys`, one split key per dimension. Rows with equal keys are never separated."""
    id_tiebreaker = (
        f"if(group_size > {shard_bytes!r}D, pmod(xxhash64(doc_id), {1 << ID_BITS}), 0)"
    )
    tiebreaker = (
        f"shiftleft(pmod(text_hash, {1 << TEXT_BITS}), {ID_BITS}) + {id_tiebreaker}"
    )

    def key_expr(axis: int, low: float, high: float) -> str:
        normalized = f"(position[{axis}] - {low!r}D) / {(high - low) or 1.0!r}D"
        return f"shiftleft(nvl(1 + floor({normalized} * {(1 << COORDINATE_BITS) - 2}), 0), {TEXT_BITS + ID_BITS}) + {tiebreaker}"

    text_groups = rows.groupBy("text_hash").agg(
        F.expr("min(struct(doc_id, position)).position AS position"),
        F.expr("sum(size) AS group_size"),
    )
    keys = f"array({', '.join(key_expr(axis, *bounds) for axis, bounds in enumerate(extents))}) AS keys"
    joined = skew_join(rows.drop("position"), text_groups, "text_hash")
    return materialize(joined.selectExpr("doc_id", "size", "text_crc32", keys))


def _dimension_position(docs: DataFrame, name: str) -> Column:
    column = docs[name]
    data_type = docs.schema[name].dataType
    if isinstance(data_type, NumericType):
        return F.when(F.abs(column.cast("double")) < float("inf"), F.asinh(column))
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return column.cast("timestamp").cast("double")
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _find_splits(
    assigned: DataFrame, nodes: dict[int, Node], shard_bytes: float
) -> None:
    """Set each node's split axis and value in place. Each pass collects one row per node."""
    keys_by_axis = assigned.select(
        "shard", F.posexplode("keys").alias("axis", "key")
    ).groupBy("shard", "axis")
    width = f"shiftright(high, {TEXT_BITS + ID_BITS}) - shiftright(low, {TEXT_BITS + ID_BITS})"
    widest_axes = (
        keys_by_axis.agg(F.expr("min(key) AS low"), F.expr("max(key) AS high"))
        .groupBy("shard")
        .agg(F.expr(f"max_by(struct(axis, low, high), struct({width}, -axis))"))
    )
    key_ranges = {}
    for node_id, (axis, low, high) in widest_axes.collect():
        if node_id in nodes:
            nodes[node_id].axis, key_ranges[node_id] = axis, (low, high)

    target_offsets = {node_id: node.aim(shard_bytes) for node_id, node in nodes.items()}
    keyed = assigned.select(
        "shard",
        "size",
        _split_key({node_id: node.axis for node_id, node in nodes.items()}).alias(
            "key"
        ),
    )
    while key_ranges:
        for node_id, low, high, bin_offset, n_bytes in _find_median_bins(
            keyed, key_ranges, target_offsets
        ):
            key_ranges[node_id] = low, high
            if low == high or n_bytes <= TOLERANCE * shard_bytes:
                is_left = 2 * (target_offsets[node_id] - bin_offset) > n_bytes
                nodes[node_id].cut, nodes[node_id].left_bytes = (
                    (high + 1, bin_offset + n_bytes) if is_left else (low, bin_offset)
                )
                del key_ranges[node_id]


def _find_median_bins(
    keyed: DataFrame,
    key_ranges: dict[int, tuple[int, int]],
    target_offsets: dict[int, int],
) -> list[tuple]:
    """Divide each node's key range into `BINS` bins and return the one containing its target byte offset."""
    low, high = (
        _lookup_by_node({node_id: bounds[i] for node_id, bounds in key_ranges.items()})
        for i in (0, 1)
    )
    in_range_bin = f"(key - low) DIV ((high - low) DIV {BINS} + 1)"
    bin_index = F.expr(
        f"CASE WHEN key < low THEN -1 WHEN key > high THEN {BINS} ELSE {in_range_bin} END"
    )
    median_bin_expr = """
        aggregate(bins, named_struct('low', 0L, 'high', 0L, 'before', 0L, 'n_bytes', 0L), (last, bin) ->
            if(last.before + last.n_bytes > aim, last, named_struct(
                'low', bin.low, 'high', bin.high, 'before', last.before + last.n_bytes, 'n_bytes', bin.n_bytes)))"""
    medians = (
        keyed.withColumns({"low": low, "high": high})
        .groupBy("shard", bin_index.alias("bin"))
        .agg(
            F.expr("min(key) AS low"),
            F.expr("max(key) AS high"),
            F.expr("sum(size) AS n_bytes"),
        )
        .groupBy("shard")
        .agg(F.expr("sort_array(collect_list(struct(low, high, n_bytes))) AS bins"))
        .withColumn("aim", _lookup_by_node(target_offsets))
        .selectExpr("shard", median_bin_expr)
    )
    return [
        (node_id, *median)
        for node_id, median in medians.collect()
        if node_id in key_ranges
    ]


def _split_key(axes: dict[int, int]) -> Column:
    return F.get("keys", _lookup_by_node(axes).cast("int"))


def _lookup_by_node(values: dict[int, int]) -> Column:
    """Look up the value for each row's node, or null if absent. The lookup array is passed as one string literal."""
    serialized = ",".join(
        str(values.get(node_id, "")) for node_id in range(max(values) + 1)
    )
    return F.get(
        F.split(F.lit(serialized), ",").try_cast("array<long>"), F.col("shard")
    )
