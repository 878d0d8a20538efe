"""Tiled multiplication of two sparse user-item matrices, with bounded task sizes.

A self-join of ratings on item would produce a row for every pair of raters of every item. Instead, left users
are partitioned into blocks and right users into shards, and the join on item matches one rater list per block
with one per shard. Each (block, shard) pair is a tile. A tile receives only the items present on both sides,
and a kernel reduces it to its result within the task.

A right list is replicated to every block that contains a rater of its item. When there are many blocks, users are
therefore clustered by their most popular items. If the right side's row count is small, it is not replicated
through the shuffle at all: its lists are broadcast, and each left row is sent directly to its tile.

When replication would be too expensive, both sides are stored once and tiled as a `Grid`. In that case, lists
are only replicated if the data is so sparse that reading whole blocks would mostly be wasted I/O.

Wide users are left users with too many ratings for one block, such as guest accounts. They are rare and are
excluded from the tiles; `all_pairs_by_join` distributes their work by item. That shuffles the entire right side,
which `with_wide_users` avoids when they fit in the stored blocks.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.operators.similarity import grid_kernels, kernels
from kindred.operators.similarity.grid import Grid, choose_block_count
from kindred.operators.similarity.kernels import Kernel, as_arrow_function
from kindred.operators.similarity.limits import Limits
from kindred.plans.joins import skew_join, union_all
from kindred.plans.ranking import running_totals, top_n

METRICS = ("cosine", "jaccard", "dot")

TILE_KEYS = ["task", "block", "shard"]

# This weight makes a pair's dot product NaN, so the kernels exclude the pair from ranking.
EXCLUSION_WEIGHT = "double('NaN')"

# Below this many products, the overhead of an extra task outweighs the gain.
MIN_TILE_PRODUCTS = 100_000

# Split factors to try so that a block's right lists fit in a single tile.
BLOCK_SPLITS = (1, 2, 4, 8, 16)

# Cost of shuffling a rating relative to reading it from a stored block.
READS_PER_COPY = 10

# Maximum size of the largest right user, or of all wide left users combined, relative to an average stored block.
MAX_WIDTH_IN_BLOCKS = 3

# Number of items to cluster users by, and each item's sort key: its rater count, with a hash as tiebreaker.
CLUSTERED_ITEMS = 6
POPULARITY = "shiftleft(n_right, 24) + pmod(xxhash64(item_id), 16777216)"


class Tiles:
    """Tiled comparison of each left user with every right user who shares an item.

    Both sides have one row per (`user_id`, `item_id`) with a `weight`; extra columns are passed to the
    kernels. `size` is a SQL expression for the row count of a left row's user. `within` lists additional
    join keys. `n_hits` is the length of the hot-item array column `hits`, if present. Both sides are
    read more than once.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        size: str = "n_items",
        within: Sequence[str] = (),
        n_hits: int = 0,
    ):
        self.spark = left.sparkSession
        self.n_hits = n_hits
        self.limits = Limits.of(self.spark)
        self.keys = ["item_id", *within]
        is_wide = f"{size} > {self.limits.block_ratings}"
        self.left = left.filter(f"NOT {is_wide}")
        self.wide = left.filter(is_wide)
        self.right = right

        item_stats = self._census(left.selectExpr(*self.keys, f"{is_wide} AS is_wide"))
        self.products = sum(row.products for row in item_stats)
        self.n_left = sum(row.n_left for row in item_stats)
        self.n_right = sum(row.n_right for row in item_stats)
        self.n_wide = sum(row.n_wide for row in item_stats)
        self.wide_products = sum(row.wide_products for row in item_stats)
        self.is_ruled_by_hits = (
            2 * sum(row.hit_products for row in item_stats) > self.products
        )
        self.longest_list = max((row.longest_list for row in item_stats), default=0)
        self.blocks, self.shards = self._shape(item_stats)
        self.grid_shape = self._grid_shape(item_stats)

    def run(self, kernel: Kernel, schema: str, **options) -> DataFrame:
        """Reduce every tile with `kernel(tile, **options)`."""
        if self.grid_shape:
            return self.grid.run(kernel, schema, **options)
        rows = self._rows if self.products else self._rows.limit(0)
        if options.get("metric") in ("cosine", "dot"):
            rows = rows.drop("left_n_items", "right_n_items")
        return rows.groupBy(TILE_KEYS).applyInArrow(
            as_arrow_function(partial(kernel, **options)), schema
        )

    def partial_sums(
        self, kernel: Kernel, schema: str, keys: Sequence[str], **options
    ) -> DataFrame:
        """Run a kernel that produces partial sums, which the caller must aggregate by `keys`."""
        if self.grid_shape:
            return self.grid.summed(kernel, schema, keys, **options)
        return self.run(kernel, schema, **options)

    @cached_property
    def grid(self) -> Grid:
        """Both sides stored as blocks that are reused across runs. Requires a `grid_shape`."""
        return Grid.store(self.left, self.right, self.grid_shape, self.keys[1:])

    @property
    def has_wide_users(self) -> bool:
        return self.n_wide > 0

    @cached_property
    def with_wide_users(self) -> "Tiles":
        """A copy that includes the wide users if a grid is used and they fit in it; otherwise `self`.

        A user's work per tile is bounded by the size of the right block, regardless of their rating count.
        """
        if not (
            self.grid_shape
            and 0
            < self.n_wide
            <= MAX_WIDTH_IN_BLOCKS * self.n_left / self.grid_shape[0]
        ):
            return self
        combined = copy(self)
        vars(combined).pop("grid", None)
        combined.left, combined.wide = self.left.union(self.wide), self.wide.limit(0)
        combined.n_left, combined.n_wide = self.n_left + self.n_wide, 0
        combined.products, combined.wide_products = (
            self.products + self.wide_products,
            0,
        )
        combined.grid_shape = (
            ceil(self.grid_shape[0] * combined.n_left / self.n_left),
            self.grid_shape[1],
        )
        return combined

    @property
    def broadcasts_right(self) -> bool:
        """Whether the right side is small enough to broadcast, allowing for the size of its hot-item arrays."""
        n_rows = self.n_right * (1 + self.n_hits / len(self.right.columns))
        return self.shards == 1 and n_rows <= self.limits.broadcast_ratings

    @cached_property
    def mean_overlap(self) -> float:
        """The mean number of items shared by a left user and a right user."""
        users = union_all(
            [
                self.left.selectExpr("user_id", "1 AS is_left"),
                self.right.select("user_id"),
            ]
        ).distinct()
        return self.products / max(
            1,
            users.selectExpr(
                "double(count(is_left)) * count_if(is_left IS NULL)"
            ).first()[0],
        )

    def _census(self, left: DataFrame) -> list:
        """Collect item statistics, bucketed by log2 of the left rater count (at most 64 rows)."""
        size_sql = (
            "n_items" if "n_items" in self.right.columns else "bigint(NULL) AS n_items"
        )
        item_counts = (
            union_all([left, self.right.selectExpr(*self.keys, size_sql)])
            .groupBy(self.keys)
            .agg(
                F.expr("count_if(NOT is_wide) AS n_left"),
                F.expr("count_if(is_wide IS NULL) AS n_right"),
                F.expr("count_if(is_wide) AS n_wide"),
                F.expr("max(n_items) AS widest_right"),
            )
            .selectExpr("*", "CAST(n_left AS DOUBLE) * n_right AS products")
        )
        totals = item_counts.groupBy(F.expr("floor(log2(n_left))")).agg(
            F.expr("sum(n_left) AS n_left"),
            F.expr("sum(n_right) AS n_right"),
            F.expr("max(greatest(n_left, n_right)) AS longest_list"),
            F.expr("max(n_right) AS longest_right_list"),
            F.expr("sum(products) AS products"),
            F.expr(
                f"sum(if(products > {self.limits.hit_raters**2}, products, 0)) AS hit_products"
            ),
            F.expr("sum(n_wide) AS n_wide"),
            F.expr("sum(CAST(n_wide AS DOUBLE) * n_right) AS wide_products"),
            F.expr("max(widest_right) AS widest_right"),
        )
        return totals.collect()

    def _shape(self, item_stats: list) -> tuple[int, int]:
        """Choose block and shard counts that use the available cores and keep tiles within their limits."""
        limits = self.limits
        row_width = len(self.right.columns) + self.n_hits

        def estimate_block_values(n_blocks: int) -> float:
            # An item's right list is sent to a given block with probability at most n_left / n_blocks.
            return row_width * sum(
                min(row.n_right, row.products / n_blocks) for row in item_stats
            )

        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            ceil(self.products / MIN_TILE_PRODUCTS),
        )
        min_blocks = max(
            1,
            parallelism,
            ceil(
                self.n_left
                * max(1 / limits.block_ratings, self.n_hits / limits.tile_values)
            ),
        )
        # Prefer smaller blocks to more shards, because a single shard needs no merge step.
        candidates = (min_blocks * split for split in BLOCK_SPLITS)
        n_blocks = next(
            (n for n in candidates if estimate_block_values(n) <= limits.tile_values),
            min_blocks,
        )
        max_list_size = max((row.longest_right_list for row in item_stats), default=0)
        n_shards = max(
            1,
            ceil(estimate_block_values(n_blocks) / limits.tile_values),
            ceil(max_list_size / limits.list_ratings),
        )
        return (
            max(n_blocks, ceil(self.products / n_shards / limits.tile_products)),
            n_shards,
        )

    def _grid_shape(self, item_stats: list) -> tuple[int, int] | None:
        """Return the grid shape if a grid is cheaper than replication and each right user fits a block, else None."""
        n_copies = sum(
            min(row.n_right * self.blocks, row.products) for row in item_stats
        )
        max_right_items = max(
            (row.widest_right for row in item_stats if row.widest_right), default=None
        )
        if (
            self.broadcasts_right
            or n_copies <= self.limits.copied_ratings
            or max_right_items is None
        ):
            return None
        n_shards = choose_block_count(
            self.right, self.n_right, self.n_right * self.n_hits
        )
        n_blocks = choose_block_count(self.left, self.n_left, self.n_left * self.n_hits)
        n_blocks = max(
            n_blocks, ceil(self.products / n_shards / self.limits.tile_products)
        )
        is_cheaper = (
            n_blocks * self.n_right + n_shards * self.n_left
            <= READS_PER_COPY * n_copies
        )
        return (
            (n_blocks, n_shards)
            if is_cheaper
            and max_right_items <= MAX_WIDTH_IN_BLOCKS * self.n_right / n_shards
            else None
        )

    @cached_property
    def _rows(self) -> DataFrame:
        """One row per tile and item, with the left and right rater lists."""
        left = self._in_blocks()
        if self.broadcasts_right:
            left_lists = self._lists(
                self._dealt(left.selectExpr("*", "0L AS shard")), "left"
            )
            return left_lists.join(
                F.broadcast(self._lists(self.right.repartition(*self.keys), "right")),
                self.keys,
            )

        sharded = self.right.selectExpr(
            "*", f"pmod(xxhash64(user_id), {self.shards}) AS shard"
        )
        # Without a hot item, one shuffle by item serves both the grouping and the join.
        is_balanced = self.longest_list <= self.limits.list_ratings and self.shards == 1
        left, right = (
            side.repartition(*self.keys) if is_balanced else side
            for side in (left, sharded)
        )
        # Force a sort-merge join: the planner sizes an array as one value and could broadcast an oversized side.
        left, right = self._lists(left, "left").hint("merge"), self._lists(
            right, "right"
        ).hint("merge")
        if is_balanced:
            return self._dealt(left.join(right, self.keys))
        # Join to the item's shard ids first, so that each shard of a hot item is joined in a separate task.
        routed = skew_join(
            left, sharded.select(*self.keys, "shard").distinct(), self.keys
        )
        return self._dealt(skew_join(routed, right, [*self.keys, "shard"]))

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Assign each tile a `task` id and repartition the rows by it."""
        n_cores = self.spark.sparkContext.defaultParallelism
        n_tasks = min(
            self.blocks * self.shards,
            max(4 * n_cores, int(self.spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        # Assign tiles round-robin: with few tiles, hashing would give some cores two and leave others idle.
        with_task = df.selectExpr(
            "*", f"CAST((block * {self.shards} + shard) % {n_tasks} AS INT) AS task"
        )
        return with_task.repartitionById(n_tasks, "task")

    def _in_blocks(self) -> DataFrame:
        """Add each user's `block` id to the left rows.

        With clustering, users are sorted by their most popular items and split into ranges of equal load.
        A user's load is the average of their share of the rows and their share of the products.
        """
        if self.blocks < self.limits.clustered_blocks or not self.products:
            return self.left.selectExpr(
                "*", f"pmod(xxhash64(user_id), {self.blocks}) AS block"
            )
        rater_counts = self.right.groupBy(self.keys).agg(F.expr("count(*) AS n_right"))
        users = (
            skew_join(self.left.select("user_id", *self.keys), rater_counts, self.keys)
            .groupBy("user_id")
            .agg(
                F.expr(
                    f"slice(sort_array(collect_list({POPULARITY}), false), 1, {CLUSTERED_ITEMS}) AS items"
                ),
                F.expr(
                    f"count(*) / {2 * self.n_left} + sum(n_right) / {2 * self.products!r}D AS load"
                ),
            )
        )
        cumulative_load = running_totals(users, [], ["items", "user_id"], "load")
        block_sql = f"least(floor((running_total - load / 2) / group_total * {self.blocks}), {self.blocks - 1}) AS block"
        return skew_join(
            self.left, cumulative_load.selectExpr("user_id", block_sql), "user_id"
        )

    def _lists(self, df: DataFrame, prefix: str) -> DataFrame:
        """Collect raters into one array per field: a third smaller than an array of structs and faster to transfer."""
        keys = [*self.keys, *(key for key in TILE_KEYS if key in df.columns)]
        columns = [
            "user_id",
            *(column for column in df.columns if column not in ("user_id", *keys)),
        ]
        # Kernels merge the lists, which is three times as fast when they are sorted.
        rater_lists = df.groupBy(keys).agg(
            F.expr(f"sort_array(collect_list(struct({', '.join(columns)}))) AS entries")
        )
        return rater_lists.selectExpr(
            *keys, *(f"entries.{column} AS {prefix}_{column}" for column in columns)
        )


@dataclass(frozen=True)
class SearchSpec:
    """Search parameters: each user's top `k` neighbors by `metric`, with at least `min_overlap` common items."""

    metric: str
    k: int
    min_overlap: int = 1

    def in_tiles(self, tiles: Tiles, population: int | None = None) -> DataFrame:
        """Return each left user's top candidates per tile or grid. Without `population`, keep only positive scores."""
        if tiles.grid_shape:
            options = {
                "metric": self.metric,
                "is_signed": population is not None,
                "min_overlap": self.min_overlap,
            }
            candidate_kernel = partial(grid_kernels.pair_contenders, **options)
            return tiles.grid.ranked(
                candidate_kernel,
                kernels.NEIGHBOR_SCHEMA,
                self.k,
                population,
                tiles.products,
            )
        return tiles.run(
            kernels.best_pairs,
            kernels.NEIGHBOR_SCHEMA,
            population=population,
            **asdict(self),
        )

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Return each user's top `k` candidates by similarity, breaking ties by the smaller id."""
        return top_n(
            candidates, ["user_id"], [F.desc("similarity"), "neighbor_id"], self.k
        )


def build_two_hop_tiles(
    user_edges: DataFrame, item_edges: DataFrame, size: str
) -> Tiles:
    """Build tiles for the sparse product of two-hop paths from users to items, e.g. through their neighbors.

    `user_edges` has `user_id`, `via` and `weight`; `item_edges` has `via`, `item_id` and `weight`. Kernels
    receive the items in place of the right users.
    """
    items = item_edges.selectExpr("item_id AS user_id", "via AS item_id", "weight")
    return Tiles(user_edges.withColumnRenamed("via", "item_id"), items, size)


def all_pairs_by_join(
    left: DataFrame, right: DataFrame, user_fields: Sequence[str] = ("n_items",)
) -> DataFrame:
    """Compute the result of `kernels.all_pairs` with a join and an aggregation. Intended for few left users."""
    neighbor_fields = [f"{field} AS neighbor_{field}" for field in user_fields]
    products = skew_join(
        left.select("item_id", "user_id", "weight", *user_fields),
        right.selectExpr(
            "item_id",
            "user_id AS neighbor_id",
            "weight AS neighbor_weight",
            *neighbor_fields,
        ),
        "item_id",
    )
    return (
        products.filter("user_id != neighbor_id")
        .groupBy(
            "user_id",
            "neighbor_id",
            *user_fields,
            *(f"neighbor_{field}" for field in user_fields),
        )
        .agg(
            F.expr("sum(weight * neighbor_weight) AS dot"),
            F.expr("count(*) AS overlap"),
        )
    )


def metric_name(metric: str) -> str:
    """Return the lowercase metric name, raising `ValueError` if it is unknown."""
    if metric.lower() not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return metric.lower()


def pair_similarity(metric: str) -> Column:
    """Return the similarity expression for a pair row: rounded cosine, Jaccard index or raw dot product."""
    if metric == "jaccard":
        return F.expr("overlap / (n_items + neighbor_n_items - overlap)")
    return round_score(F.col("dot")) if metric == "cosine" else F.col("dot")
