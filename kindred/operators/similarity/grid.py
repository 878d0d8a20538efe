"""Tiles that read their ratings from storage instead of replicating them through a shuffle.

Each side is range-partitioned by user id into blocks and materialized once. Each pair of a left and a right block
forms a tile, which a task reads from the shared directory. A rating is therefore stored once per side, regardless of
how many users it is compared with. The trade-off is that each block is read once per block of the other side.

A tile has the complete similarity of its pairs, but only some of a user's neighbours. To rank neighbours, a task
holds a slice of left users and streams a strip of right blocks, buffering only candidates that can still reach the
top k. With multiple strips, each emits its top scores as one sorted list per user, and the lists are merged for a
few users at a time. Sums over a user's neighbours are likewise pre-aggregated per strip.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, inf, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kindred.operators.similarity import grid_kernels
from kindred.operators.similarity.grid_kernels import RankingKernel
from kindred.operators.similarity.kernels import Kernel
from kindred.operators.similarity.limits import Limits
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import union_all
from kindred.plans.scratch import measured

# Approximate number of additional values a tile derives from each entry.
DERIVED_VALUES = 4

# Below this many entries, the overhead of another block outweighs the benefit.
MIN_BLOCK_ENTRIES = 20_000


@dataclass(frozen=True)
class Blocks:
    """One materialized row per block, with its `number`, `first_id` and serialized `entries`."""

    rows: DataFrame
    n_blocks: int
    n_users: int

    @classmethod
    def store(
        cls, entries: DataFrame, sort_cols: Sequence[str], n_blocks: int
    ) -> "Blocks":
        sorted_entries = entries.repartitionByRange(
            n_blocks, "user_id"
        ).sortWithinPartitions(*sort_cols)
        packed = sorted_entries.mapInArrow(
            grid_kernels.pack_block, grid_kernels.BLOCK_SCHEMA
        )
        numbered = packed.selectExpr("*", "spark_partition_id() AS number")
        rows, metrics = measured(
            numbered,
            "nvl(max(number) + 1, 0) AS n_blocks",
            "nvl(sum(n_users), 0) AS n_users",
        )
        return cls(rows, **metrics)


@dataclass(frozen=True)
class Grid:
    """The cross product of left and right blocks. Entries have the same schema as for `Tiles`.

    A user is never split across blocks, so callers must exclude users with too many entries for one task.
    """

    left: Blocks
    right: Blocks
    within: Sequence[str] = ()

    @classmethod
    def store(
        cls,
        left: DataFrame,
        right: DataFrame,
        shape: Sequence[int],
        within: Sequence[str] = (),
    ) -> "Grid":
        """Materialize both sides, with the left and right block counts given by `shape`."""
        keys = ["item_id", *within]
        sides = run_concurrently(
            left.sparkSession,
            lambda: Blocks.store(left, ["user_id", *keys], shape[0]),
            lambda: Blocks.store(right, [*keys, "user_id"], shape[1]),
        )
        return cls(*sides, within)

    @classmethod
    def triangle(cls, entries: DataFrame, n_blocks: int) -> "Grid":
        """Build a self-join grid with one tile per unordered pair of blocks."""
        blocks = Blocks.store(entries, ["item_id", "user_id"], n_blocks)
        return cls(blocks, blocks)

    def run(self, kernel: Kernel, schema: str, **options) -> DataFrame:
        """Reduce every tile with `kernel(tile, **options)`."""
        left = self.left.rows.selectExpr("first_id AS left_id", "entries AS left")
        right = self.right.rows.selectExpr("first_id AS right_id", "entries AS right")
        tiles = left.crossJoin(right.hint("shuffle_replicate_nl"))
        if self.left is self.right:
            tiles = tiles.filter("left_id <= right_id")
        return tiles.mapInArrow(
            grid_kernels.as_map_function(partial(kernel, **options), self.within),
            schema,
        )

    def summed(
        self, kernel: Kernel, schema: str, keys: Sequence[str], **options
    ) -> DataFrame:
        """Like `run`, but sum the results by `keys` within each strip, giving one row per strip and key."""
        sum_strip = partial(
            grid_kernels.strip_sums, kernel=partial(kernel, **options), keys=list(keys)
        )
        return self._by_strip(sum_strip, schema, self._slices())

    def ranked(
        self,
        kernel: RankingKernel,
        schema: str,
        k: int,
        population: int | None = None,
        n_products: float = inf,
    ) -> DataFrame:
        """Return the results of `kernel(tile, k=k)` for each left user's top `k` candidates across all tiles.

        Each result gets its candidate's `user_id`, `similarity` and `rank`. `n_products` bounds the number of pairs.
        """
        n_slices = self._slices(min(n_products, self.left.n_users * k))
        n_buffered = min(
            n_products,
            self.left.n_users * k * max(self._n_strips, grid_kernels.MERGE_RATIO + 1),
        )
        # A merge holds two copies of its candidates: the input and the sorted result.
        n_parts = max(
            1,
            ceil(
                2
                * n_buffered
                / max(1, self.left.n_blocks * n_slices)
                / self._limits.tile_pairs
            ),
        )
        collect_candidates = partial(
            grid_kernels.strip_contenders, kernel=partial(kernel, k=k), k=k
        )
        merge = grid_kernels.as_merge_function(
            k, population, StructType.fromDDL(schema).names
        )
        if self._n_strips == 1:
            return self._by_strip(
                partial(collect_candidates, finish=merge), schema, n_slices, n_parts
            )
        candidates = self._by_strip(
            collect_candidates, grid_kernels.CANDIDATE_SCHEMA, n_slices, n_parts
        )
        return candidates.groupBy("block", "part").applyInArrow(merge, schema)

    @property
    def _limits(self) -> Limits:
        return Limits.of(self.left.rows.sparkSession)

    @property
    def _n_strips(self) -> int:
        return max(1, ceil(self.right.n_blocks / self._limits.strip_blocks))

    def _strips(self) -> Iterator[DataFrame]:
        """Yield the right blocks in single-partition strips, each covering a contiguous id range."""
        bounds = (
            self.right.n_blocks * strip // self._n_strips
            for strip in range(self._n_strips + 1)
        )
        for start, end in pairwise(bounds):
            blocks = self.right.rows.filter(f"number >= {start} AND number < {end}")
            yield blocks.selectExpr("entries AS right").coalesce(1)

    def _slices(self, n_values: float = 0) -> int:
        """Return the slices per left block needed to use all cores and split `n_values` within the memory limit."""
        tasks_per_strip = (
            self.left.rows.sparkSession.sparkContext.defaultParallelism / self._n_strips
        )
        return ceil(
            max(tasks_per_strip, n_values / self._limits.tile_values)
            / max(1, self.left.n_blocks)
        )

    def _by_strip(
        self, reducer: Callable, schema: str, n_slices: int, n_parts: int = 1
    ) -> DataFrame:
        """Apply `reducer(tiles)` to each combination of a slice of left users and a strip of right blocks."""
        slice_fn = partial(grid_kernels.slice_blocks, n_slices=n_slices)
        slices = self.left.rows.mapInArrow(slice_fn, grid_kernels.SLICE_SCHEMA)
        slices = slices.repartitionById(max(1, self.left.n_blocks * n_slices), "slice")
        # The cross join streams its first side and buffers only the second.
        tiles = union_all(
            strip.crossJoin(slices.hint("shuffle_replicate_nl"))
            for strip in self._strips()
        )
        return tiles.mapInArrow(
            grid_kernels.as_strip_function(reducer, self.within, n_parts), schema
        )


def choose_block_count(
    entries: DataFrame, n_entries: int, extra_values: int = 0
) -> int:
    """Choose a block count that uses all cores and keeps blocks within `tile_values`, with `extra_values` overall."""
    spark = entries.sparkSession
    n_values = n_entries * (len(entries.columns) + DERIVED_VALUES) + extra_values
    blocks_for_parallelism = min(
        sqrt(2 * spark.sparkContext.defaultParallelism), n_entries / MIN_BLOCK_ENTRIES
    )
    return ceil(max(1, blocks_for_parallelism, n_values / Limits.of(spark).tile_values))
