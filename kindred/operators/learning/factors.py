"""A latent factor model that learns a bias and a low-rank vector per user and item instead of neighbour lists."""

from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.learning.factor_search import appeal, best_unseen
from kindred.operators.learning.packed_residuals import PackedResiduals
from kindred.operators.learning.residual_blocks import ResidualBlocks
from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.recommend import (
    DEFAULT_TOP_N,
    format_recommendations,
    titled_items,
)
from kindred.operators.similarity.limits import Limits
from kindred.plans.joins import skew_join, union_all
from kindred.plans.scratch import (
    iterate,
    materialize,
    measured,
    materialize_with_cleanup,
)

# Checkpoint interval for the factors. Losing an executor costs at most this many iterations.
ITERATIONS_PER_JOB = 2


@dataclass(frozen=True)
class FactorSettings:
    rank: int = 4
    iterations: int = 8
    regularization: float = 0.15
    # Shrinks each bias as if there were this many extra ratings with a zero residual.
    bias_damping: float = 3.0
    seed: int = 0
    # Approximate maximum number of ratings per task. Affects only the query plan, not the model.
    block_ratings: int = 1_000_000


@dataclass(frozen=True)
class FactorModel:
    """Predicts a rating as `user_base + item_bias` plus the dot product of the user and item vectors.

    `users` has `user_id`, `n_items`, `user_base` and `user_vector`; `items` has `item_id`, `item_bias`
    and `item_vector`.
    """

    users: DataFrame
    items: DataFrame
    rank: int
    scale: Scale = FIVE_STARS

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: FactorSettings = FactorSettings(),
        scale: Scale = FIVE_STARS,
    ) -> "FactorModel":
        """Fit damped biases, then fit factors to the residuals with alternating least squares (ALS).

        Duplicate user-item pairs are averaged. ALS steps shuffle only factors and partial sums, never ratings;
        see `ResidualBlocks` and, for large inputs, `PackedResiduals`. The model does not depend on the partitioning.
        """
        pairs = ratings.groupBy(PAIR_KEYS).agg(F.expr("avg(rating) AS rating"))
        pairs, stats = measured(
            pairs, "nvl(avg(rating), 0D) AS mean", "count(*) AS n_ratings"
        )
        mean = stats["mean"]
        residuals = pairs.selectExpr(*PAIR_KEYS, f"rating - {mean}D AS residual")
        is_large = (
            stats["n_ratings"] > Limits.of(ratings.sparkSession).broadcast_ratings
        )
        fit_factors = (
            _fit_with_paged_factors if is_large else _fit_with_replicated_factors
        )
        user_biases, item_biases, vectors = fit_factors(
            residuals, stats["n_ratings"], settings
        )
        user_vectors, item_vectors = (
            vectors.select(key, "vector").dropna(subset=key) for key in PAIR_KEYS
        )
        users = user_biases.join(user_vectors, "user_id").selectExpr(
            "user_id",
            "n AS n_items",
            f"{mean}D + bias AS user_base",
            "vector AS user_vector",
        )
        items = item_biases.join(item_vectors, "item_id").selectExpr(
            "item_id", "bias AS item_bias", "vector AS item_vector"
        )
        return cls(users, items, settings.rank, scale)

    def predict(self, targets: DataFrame) -> DataFrame:
        """Add a `prediction` column, clipped to the rating scale and null for unseen users."""
        with_factors = self._describe_items(
            skew_join(targets, self.users, "user_id", "left")
        )
        prediction = self._on_scale(F.col("user_base") + appeal(self.rank))
        return with_factors.select(*targets.columns, prediction.alias("prediction"))

    def recommend(
        self, ratings: DataFrame, titles: DataFrame, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return each user's top `n` unrated titles by `score`; `prediction` is the score clipped to the scale.

        The search is exact, although it scores only a few items per user.
        """
        items = self._describe_items(titled_items(titles).select("item_id"))
        top_items = (
            best_unseen(self.users, items, ratings, self.rank, n)
            .join(self.users.select("user_id", "user_base"), "user_id")
            .withColumn("score", F.expr("user_base + score"))
            .withColumn("prediction", self._on_scale(F.col("score")))
        )
        return format_recommendations(top_items, titles, ["prediction", "score"])

    def _describe_items(self, df: DataFrame) -> DataFrame:
        """Join each item's bias and vector, defaulting to zero for unseen items."""
        return skew_join(df, self.items, "item_id", "left").withColumns(
            {
                "item_bias": F.expr("nvl(item_bias, 0D)"),
                "item_vector": F.expr(
                    f"nvl(item_vector, array_repeat(0D, {self.rank}))"
                ),
            }
        )

    def _on_scale(self, rating: Column) -> Column:
        low, high = self.scale.low, self.scale.high
        return F.when(rating < low, low).when(rating > high, high).otherwise(rating)


def _fit_with_replicated_factors(
    residuals: DataFrame, n_ratings: int, settings: FactorSettings
) -> list[DataFrame]:
    """Return user biases, item biases and all factors. Each step replicates a vector to every block that needs it."""
    item_biases, residuals = _remove_bias(residuals, "item_id", settings)
    user_biases, residuals = _remove_bias(residuals, "user_id", settings)

    def fit_factors() -> DataFrame:
        blocks = ResidualBlocks.store(residuals, n_ratings, settings.block_ratings)
        return _run_als(
            blocks, blocks.routes["item_id"].select("item_id").distinct(), settings
        )

    return [
        user_biases,
        item_biases,
        materialize_with_cleanup(residuals.sparkSession, fit_factors),
    ]


def _fit_with_paged_factors(
    residuals: DataFrame, n_ratings: int, settings: FactorSettings
) -> list[DataFrame]:
    """Like `_fit_with_replicated_factors`, but read factors from pages when there are too many blocks to copy to."""

    def fit_biases_and_factors() -> DataFrame:
        blocks = PackedResiduals.store(residuals, n_ratings, settings.block_ratings)
        biases = {}
        for key in ("item_id", "user_id"):
            biases[key] = _fit_biases(blocks.rows(key), key, settings)
            blocks = blocks.without(biases[key], key)
        return union_all(
            [_run_als(blocks, biases["item_id"], settings), *biases.values()]
        )

    fitted = materialize_with_cleanup(residuals.sparkSession, fit_biases_and_factors)
    return [
        *(fitted.select(key, "n", "bias").dropna() for key in PAIR_KEYS),
        fitted.filter("vector IS NOT NULL"),
    ]


def _fit_biases(residuals: DataFrame, key: str, settings: FactorSettings) -> DataFrame:
    bias = F.expr(f"sum(residual) / (count(*) + {settings.bias_damping}D) AS bias")
    return materialize(residuals.groupBy(key).agg(F.expr("count(*) AS n"), bias))


def _remove_bias(
    residuals: DataFrame, key: str, settings: FactorSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each id's rating count `n` and `bias`, and the debiased residuals with `n` as `<key>_ratings`."""
    biases = _fit_biases(residuals, key, settings)
    debiased = skew_join(residuals, biases, key).withColumn(
        "residual", F.expr("residual - bias")
    )
    return biases, debiased.withColumnRenamed("n", f"{key}_ratings").drop("bias")


def _run_als(
    blocks: ResidualBlocks | PackedResiduals,
    item_ids: DataFrame,
    settings: FactorSettings,
) -> DataFrame:
    """Fit a `vector` for every `user_id` and `item_id`, starting from random vectors for `item_ids`."""
    solve = partial(
        blocks.best_vectors, rank=settings.rank, regularization=settings.regularization
    )
    iteration_batches = batched(range(settings.iterations), ITERATIONS_PER_JOB)

    def run_next_batch(items: DataFrame) -> DataFrame | None:
        batch = next(iteration_batches, ())
        for _ in batch:
            items = solve("item_id", solve("user_id", items))
        return items if batch else None

    init_exprs = (
        f"xxhash64({settings.seed}, {axis}, item_id) / pow(2, 63)"
        for axis in range(settings.rank)
    )
    items = iterate(
        item_ids.selectExpr("item_id", f"array({', '.join(init_exprs)}) AS vector"),
        run_next_batch,
    )
    return union_all([solve("user_id", items), items])
