"""Residual layout for alternating least squares (ALS): each step shuffles factor vectors, not ratings.

The residuals are stored twice, in user blocks and in item blocks (Zhou et al., 2008), with one table bucket per
block. To solve one side, each vector of the other side is sent once to every block with a rating for its id.
Each block then aggregates its normal equations locally.

Hot keys, such as popular items or guest accounts, are salted across blocks and their sums merged before solving.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.matrices import solve_linear_systems
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize
from kindred.session import clone_session
from kindred.sources.buckets import bucket_labels, in_buckets

OPPOSITE_KEY = {"user_id": "item_id", "item_id": "user_id"}

# Approximate maximum fraction of a block that one id's ratings may fill.
PART_FRACTION = 1 / 16


@dataclass(frozen=True)
class ResidualBlocks:
    """Each side's residuals with their `block`, and routing tables mapping ids to the blocks that need their vectors."""

    spark: SparkSession
    residuals: dict[str, DataFrame]
    routes: dict[str, DataFrame]

    @classmethod
    def store(
        cls, residuals: DataFrame, n_ratings: int, ratings_per_block: int
    ) -> "ResidualBlocks":
        """Bucket one `residual` per pair by block. Expects per-id pair counts in `user_id_ratings` and `item_id_ratings`."""
        n_blocks = max(
            residuals.sparkSession.sparkContext.defaultParallelism,
            ceil(n_ratings / ratings_per_block),
        )
        spark = clone_session(residuals.sparkSession, bucketed_join_conf(n_blocks))
        labels = bucket_labels(residuals.sparkSession, n_blocks)
        ratings_per_salt = ceil(PART_FRACTION * n_ratings / n_blocks)
        for key, other_key in OPPOSITE_KEY.items():
            salt = f"pmod(xxhash64({other_key}), ceil({key}_ratings / {max(1, ratings_per_salt)}))"
            salted = residuals.selectExpr(
                "*", f"pmod(hash({key}) + {salt}, {n_blocks}) AS bucket"
            )
            residuals = skew_join(
                salted, labels.withColumnRenamed("label", f"{key}_block"), "bucket"
            ).drop("bucket")
        assigned = materialize(
            residuals.select(
                *PAIR_KEYS, "residual", *(f"{key}_block" for key in PAIR_KEYS)
            ),
            spark,
        )

        blocks = [
            (
                assigned.selectExpr(*PAIR_KEYS, "residual", f"{key}_block AS block"),
                "block",
            )
            for key in PAIR_KEYS
        ]
        routes = [
            (
                assigned.selectExpr(
                    key, f"{OPPOSITE_KEY[key]}_block AS block"
                ).distinct(),
                key,
            )
            for key in PAIR_KEYS
        ]
        bucketed = run_concurrently(
            spark, *(partial(in_buckets, *table) for table in blocks + routes)
        )
        return cls(
            spark,
            dict(zip(PAIR_KEYS, bucketed[:2])),
            dict(zip(PAIR_KEYS, bucketed[2:])),
        )

    def best_vectors(
        self, key: str, fixed_vectors: DataFrame, rank: int, regularization: float
    ) -> DataFrame:
        """Solve the ridge regression per `key`, given the other side's `fixed_vectors` in the blocks' session."""
        other_key = OPPOSITE_KEY[key]
        # A block receives at most one vector per rating, which bounds the size of its hash table.
        routed_vectors = fixed_vectors.join(self.routes[other_key], other_key).hint(
            "shuffle_hash"
        )
        terms = [*(f"vector[{axis}]" for axis in range(rank)), "residual"]
        ridge_penalty = f" + {regularization}D * count(*)"
        sums = (
            F.expr(
                f"sum({terms[i]} * {terms[j]}){ridge_penalty if i == j else ''} AS cell_{i}_{j}"
            )
            for i in range(rank)
            for j in range(i, rank + 1)
        )
        equations = (
            self.residuals[key]
            .join(routed_vectors, ["block", other_key])
            .groupBy(key)
            .agg(*sums)
        )
        return solve_linear_systems(equations, rank).selectExpr(
            key, "solution AS vector"
        )


def bucketed_join_conf(n_buckets: int) -> dict[str, str]:
    """Return the session config for joining tables with `n_buckets` buckets without shuffling them."""
    return {
        "spark.sql.shuffle.partitions": str(n_buckets),
        "spark.sql.sources.bucketing.maxBuckets": str(n_buckets),
        # Allow a join on (block, id) to use tables bucketed by block only.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # Blocks are balanced by construction, so AQE has nothing to re-optimize between steps.
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
    }
