"""Residual layout for large ALS fits: each step stores a vector once instead of replicating it to blocks.

The residuals are packed twice, range-partitioned by user and by item. The vectors of one side are stored in
pages. A task holds one block of the other side, scans a strip (a group of pages) and keeps the vectors it needs.
The trade-off is that each page is read once per block.

A hot key, such as a popular item or guest account, may span ranges. Its partial sums are merged before solving.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.matrices import solve_linear_systems
from kindred.operators.learning import packed_kernels
from kindred.operators.learning.packed_kernels import BLOCK_SCHEMA, PAGE_SCHEMA
from kindred.operators.learning.residual_blocks import OPPOSITE_KEY, bucketed_join_conf
from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.similarity.limits import Limits
from kindred.plans.concurrency import run_concurrently
from kindred.plans.packing import unpack_entries
from kindred.plans.scratch import materialize
from kindred.session import clone_session

# Read one file per task, so that each stored block and each page's vectors get their own task.
FILE_PER_TASK_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
    str(1 << 30),
)

# A vector in a page takes about as much space as this many residuals in a block.
RESIDUALS_PER_VECTOR = 2


@dataclass(frozen=True)
class PackedResiduals:
    """Residuals packed into one stored row per block, keyed by each side's id column."""

    spark: SparkSession
    sides: dict[str, DataFrame]
    n_strips: int

    @classmethod
    def store(
        cls, residuals: DataFrame, n_ratings: int, ratings_per_block: int
    ) -> "PackedResiduals":
        """Range-partition, pack and materialize the residuals. Expects one `residual` per user-item pair."""
        spark = residuals.sparkSession
        residuals = residuals.dropna(subset=PAIR_KEYS).selectExpr(
            *(f"bigint({key}) AS {key}" for key in PAIR_KEYS), "residual"
        )
        n_blocks = max(
            spark.sparkContext.defaultParallelism, ceil(n_ratings / ratings_per_block)
        )
        n_ids = max(residuals.agg(*map(F.approx_count_distinct, PAIR_KEYS)).first())
        n_pages = max(1, ceil(RESIDUALS_PER_VECTOR * n_ids / ratings_per_block))
        session = clone_session(spark, bucketed_join_conf(n_pages) | FILE_PER_TASK_CONF)

        def pack_side(key: str) -> DataFrame:
            sort_keys = key, OPPOSITE_KEY[key]
            ordered = residuals.repartitionByRange(
                n_blocks, *sort_keys
            ).sortWithinPartitions(*sort_keys)
            return materialize(
                ordered.mapInArrow(packed_kernels.pack_block, BLOCK_SCHEMA), session
            )

        sides = run_concurrently(spark, *(partial(pack_side, key) for key in PAIR_KEYS))
        return cls(
            session,
            dict(zip(PAIR_KEYS, sides)),
            ceil(n_pages / Limits.of(spark).strip_blocks),
        )

    def rows(self, key: str) -> DataFrame:
        """Unpack every user-item pair with its `residual`. Rows with the same `key` are contiguous."""
        return self.sides[key].mapInArrow(
            unpack_entries, "user_id long, item_id long, residual double"
        )

    def without(self, biases: DataFrame, key: str) -> "PackedResiduals":
        """Subtract the `bias` of each `key` from its residuals. `biases` must belong to the blocks' session."""
        pages = self._pages(biases.selectExpr(key, "array(bias) AS vector"), key)

        def subtract_bias(blocks: DataFrame) -> DataFrame:
            return materialize(
                _map_blocks_with_pages(
                    blocks, pages, key, packed_kernels.without_bias, BLOCK_SCHEMA
                )
            )

        return replace(
            self,
            sides={name: subtract_bias(blocks) for name, blocks in self.sides.items()},
        )

    def best_vectors(
        self, key: str, fixed_vectors: DataFrame, rank: int, regularization: float
    ) -> DataFrame:
        """Solve the ridge regression per `key`, given the other side's `fixed_vectors` in the blocks' session."""
        other_key = OPPOSITE_KEY[key]
        axes = [f"axis_{axis}" for axis in range(rank)]
        value_columns = [
            *axes,
            *(f"cell_{i}_{j}" for i in range(rank) for j in range(i, rank + 1)),
        ]
        schema = ", ".join(
            [f"{key} long", *(f"{name} double" for name in value_columns)]
        )
        kernel = partial(
            packed_kernels.ridge_step,
            key=key,
            regularization=regularization,
            is_range=self.n_strips == 1,
        )
        partials = _map_blocks_with_pages(
            self.sides[key],
            self._pages(fixed_vectors, other_key),
            other_key,
            kernel,
            schema,
        )
        equations = partials.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        vector_expr = (
            f"if(axis_0 IS NULL, solution, array({', '.join(axes)})) AS vector"
        )
        return solve_linear_systems(equations, rank).selectExpr(key, vector_expr)

    def _pages(self, vectors: DataFrame, key: str) -> DataFrame:
        """Materialize each partition of `vectors` as a page, then coalesce to one partition per strip."""
        pages = vectors.selectExpr(f"{key} AS id", "vector").mapInArrow(
            packed_kernels.pack_page, PAGE_SCHEMA
        )
        return materialize(pages, self.spark).coalesce(self.n_strips)


def _map_blocks_with_pages(
    blocks: DataFrame, pages: DataFrame, key: str, kernel: Callable, schema: str
) -> DataFrame:
    # The cross join streams its left side and buffers only its right side.
    blocks_with_id = blocks.withColumn("number", F.monotonically_increasing_id()).hint(
        "shuffle_replicate_nl"
    )
    return pages.crossJoin(blocks_with_id).mapInArrow(
        packed_kernels.as_map_function(kernel, key), schema
    )
