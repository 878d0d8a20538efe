"""Rated pairs tiled for repeated aggregation by user and item: each step shuffles a few values per id, not ratings.

Users and items are each hash-partitioned into strips. A user strip and an item strip form a tile, stored as one
table bucket. Each value is sent to the tiles in its strip, and each tile returns one partial sum. A task streams its
ratings and holds only the ids of its two strips, so few strips are needed. Tiling also spreads out hot keys.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

from pyspark.sql import DataFrame

from kindred.operators.learning.residual_blocks import bucketed_join_conf
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import BROADCAST_ROWS
from kindred.plans.scratch import materialize
from kindred.session import clone_session
from kindred.sources.buckets import bucket_labels, in_buckets


@dataclass(frozen=True)
class PairTiles:
    """The `pairs` with their `tile`, plus a routing table per side that maps each id to the tiles containing it."""

    pairs: DataFrame
    routes: dict[str, DataFrame]

    @classmethod
    def store(cls, pairs: DataFrame, n_pairs: int, n_ids: int) -> "PairTiles":
        """Bucket `pairs` by tile in a cloned session, sized for up to `n_pairs` rows and about `n_ids` ids on the larger side."""
        n_cores = pairs.sparkSession.sparkContext.defaultParallelism
        n_strips = max(
            round(sqrt(n_cores)),
            ceil(min(n_ids / BROADCAST_ROWS, sqrt(n_pairs / BROADCAST_ROWS))),
        )
        n_buckets = max(n_cores, n_strips**2)
        spark = clone_session(pairs.sparkSession, bucketed_join_conf(n_buckets))
        bucket_expr = f"pmod(xxhash64(user_id), {n_strips}) * {n_strips} + pmod(xxhash64(item_id), {n_strips}) AS bucket"
        labels = (
            bucket_labels(spark, n_buckets)
            .withColumnRenamed("label", "tile")
            .hint("broadcast")
        )
        tiled = (
            materialize(pairs, spark)
            .selectExpr("*", bucket_expr)
            .join(labels, "bucket")
            .drop("bucket")
        )
        bucketed = in_buckets(tiled, "tile")
        routes = run_concurrently(
            spark,
            *(
                partial(in_buckets, bucketed.select(key, "tile").distinct(), key)
                for key in PAIR_KEYS
            ),
        )
        return cls(bucketed, dict(zip(PAIR_KEYS, routes)))

    def beside(self, values: DataFrame, key: str) -> DataFrame:
        """Join the pairs to `values`, which must have one row per `key`."""
        return self.pairs.join(
            self.routes[key].join(values, key).hint("shuffle_hash"), ["tile", key]
        )
