"""Rating predictors.

Each takes a `TrainingSet` and rows with a `user_id` and an `item_id`, and returns the same rows with a
`prediction`. Personalized models predict null for users without training ratings, and fall back to the
user's mean when they have no data for the item.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.scale import (
    FIVE_STARS,
    POPULARITY_THRESHOLD,
    Scale,
    denormalize_rating,
)
from kindred.operators.baseline import BaselineModel
from kindred.operators.ratings import PAIR_KEYS, filter_valid_ratings
from kindred.operators.similarity.hits import Hits
from kindred.operators.similarity.vectors import ItemSets, UserVectors
from kindred.operators.similarity.votes import NeighborVoting
from kindred.plans.joins import skew_join
from kindred.plans.ranking import top_n
from kindred.plans.scratch import materialize

# Default neighbourhood sizes: excluding the user, and counting the user as the first neighbour.
DEFAULT_K = 200
DEFAULT_K_WITH_SELF = 30


class TrainingSet:
    """The valid rows of a ratings table. Models are fitted on them lazily and cached."""

    def __init__(self, ratings: DataFrame, scale: Scale = FIVE_STARS):
        self.ratings = filter_valid_ratings(ratings, scale).select(*PAIR_KEYS, "rating")
        self.scale = scale
        self._polls: dict[DataFrame, NeighborVoting] = {}

    @cached_property
    def baseline(self) -> BaselineModel:
        return BaselineModel.fit(self.ratings, self.scale)

    @cached_property
    def vectors(self) -> UserVectors:
        return UserVectors.fit(self.ratings, self.scale)

    @cached_property
    def item_sets(self) -> ItemSets:
        return ItemSets.of(self.ratings)

    def poll(self, targets: DataFrame) -> NeighborVoting:
        if targets not in self._polls:
            self._polls[targets] = NeighborVoting(self.vectors, targets)
        return self._polls[targets]


def predict_global(training: TrainingSet, targets: DataFrame) -> DataFrame:
    """Predict the global mean rating."""
    return _predict_simple(training, targets, training.baseline.global_prediction())


def predict_user(training: TrainingSet, targets: DataFrame) -> DataFrame:
    """Predict the user's mean rating."""
    return _predict_simple(training, targets, training.baseline.user_prediction())


def predict_item(training: TrainingSet, targets: DataFrame) -> DataFrame:
    """Predict the item's mean rating, falling back to the global mean for unseen items."""
    return _predict_simple(training, targets, training.baseline.item_prediction())


def predict_baseline(training: TrainingSet, targets: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by the item's mean deviation."""
    return _predict_simple(training, targets, training.baseline.baseline_prediction())


def predict_popularity(
    training: TrainingSet, targets: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Predict the baseline, shrunk towards the lowest rating for items with fewer than `threshold` ratings."""
    return _predict_simple(
        training, targets, training.baseline.popularity_prediction(threshold)
    )


def predict_cosine(training: TrainingSet, targets: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by all other raters' deviations, weighted by adjusted cosine similarity."""
    return predict_many(training, targets, ["cosine"]).withColumnRenamed(
        "cosine_prediction", "prediction"
    )


def predict_jaccard(training: TrainingSet, targets: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by all other raters' deviations, weighted by Jaccard similarity."""
    return predict_many(training, targets, ["jaccard"]).withColumnRenamed(
        "jaccard_prediction", "prediction"
    )


def predict_knn(
    training: TrainingSet,
    targets: DataFrame,
    k: int = DEFAULT_K,
    metric: str = "cosine",
    include_self: bool = False,
    population: int | None = None,
) -> DataFrame:
    """Predict the user's mean, adjusted by the deviations of those `k` nearest neighbours who rated the item."""
    predicted = predict_by_k(training, targets, [k], metric, include_self, population)
    return predicted.select(
        *targets.columns, F.col(f"prediction_{k}").alias("prediction")
    )


def predict_knn_with_self(
    training: TrainingSet,
    targets: DataFrame,
    k: int = DEFAULT_K_WITH_SELF,
    metric: str = "cosine",
) -> DataFrame:
    """Run `predict_knn`, counting the user as the first of their `k` neighbours."""
    return predict_knn(training, targets, k, metric, include_self=True)


SIMPLE_PREDICTIONS: dict[str, Callable[[BaselineModel], Column]] = {
    "global": BaselineModel.global_prediction,
    "user": BaselineModel.user_prediction,
    "item": BaselineModel.item_prediction,
    "baseline": BaselineModel.baseline_prediction,
    "popularity": BaselineModel.popularity_prediction,
}

PREDICTORS: dict[str, Callable[..., DataFrame]] = {
    "global": predict_global,
    "user": predict_user,
    "item": predict_item,
    "baseline": predict_baseline,
    "popularity": predict_popularity,
    "cosine": predict_cosine,
    "jaccard": predict_jaccard,
    "knn_with_self": predict_knn_with_self,
    "knn": predict_knn,
}


def normalize_model_names(models: Iterable[str]) -> list[str]:
    """Lowercase and deduplicate model names. Raise `ValueError` for a name not in `PREDICTORS`."""
    names = list(dict.fromkeys(model.lower() for model in models))
    unknown = [name for name in names if name not in PREDICTORS]
    if unknown:
        raise ValueError(
            f"Unknown model {unknown[0]!r}; choose from {', '.join(PREDICTORS)}"
        )
    return names


def predict(
    training: TrainingSet, targets: DataFrame, model: str, **options
) -> DataFrame:
    """Predict with the named model (case-insensitive)."""
    return PREDICTORS[normalize_model_names([model])[0]](training, targets, **options)


def predict_many(
    training: TrainingSet, targets: DataFrame, models: Iterable[str]
) -> DataFrame:
    """Add a `<model>_prediction` column for each named model, using its default options.

    The simple models share one pair of joins, and the cosine and Jaccard models share one pass over the pairs.
    """
    names, df = normalize_model_names(models), targets
    if neighbor_models := [name for name in names if name not in SIMPLE_PREDICTIONS]:
        df = _with_deviations(
            training.vectors.users,
            df,
            *_default_deviations(training.poll(targets), neighbor_models),
        )
        prediction_columns = (
            _prediction_from_deviation(f"deviation_{name}", training.scale).alias(
                f"{name}_prediction"
            )
            for name in neighbor_models
        )
        df = df.select(*targets.columns, *prediction_columns)
    if simple_models := [name for name in names if name in SIMPLE_PREDICTIONS]:
        predictions = {
            f"{name}_prediction": SIMPLE_PREDICTIONS[name](training.baseline)
            for name in simple_models
        }
        df = training.baseline.describe(df).withColumns(predictions)
    return df.select(*targets.columns, *(f"{name}_prediction" for name in names))


def predict_by_k(
    training: TrainingSet,
    targets: DataFrame,
    k_values: Sequence[int],
    metric: str = "cosine",
    include_self: bool = False,
    population: int | None = None,
) -> DataFrame:
    """Add `prediction_<k>` and the contributing neighbour count `n_neighbors_<k>` for each k, using a single search."""
    deviations = training.poll(targets).deviations_by_k(
        k_values, metric, include_self, population
    )
    return _with_deviations(training.vectors.users, targets, deviations).select(
        *targets.columns,
        *(
            _prediction_from_deviation(f"deviation_{k}", training.scale).alias(
                f"prediction_{k}"
            )
            for k in k_values
        ),
        *(f"n_neighbors_{k}" for k in k_values),
    )


def predict_hot_items(training: TrainingSet, n_hot_items: int) -> DataFrame:
    """Return `cosine_prediction` and `jaccard_prediction` of the most-rated items for users who have not rated them."""
    vectors = training.vectors
    metrics = ("cosine", "jaccard")
    rating_counts = (
        vectors.entries.groupBy("item_id").count().orderBy(F.desc("count"), "item_id")
    )
    hot_items = Hits(
        [row.item_id for row in rating_counts.take(n_hot_items)], are_dense=False
    )
    all_pairs = vectors.users.select(
        "user_id",
        F.explode(F.lit(hot_items.items).cast("array<long>")).alias("item_id"),
    )
    targets = materialize(
        all_pairs.join(vectors.entries.filter(hot_items.is_hit), PAIR_KEYS, "left_anti")
    )
    df = _with_deviations(
        vectors.users,
        targets,
        NeighborVoting(vectors, targets).deviations_of_all(metrics, hot_items),
    )
    prediction_columns = (
        _prediction_from_deviation(f"deviation_{name}", training.scale).alias(
            f"{name}_prediction"
        )
        for name in metrics
    )
    return df.select(*PAIR_KEYS, *prediction_columns)


def apply_deviations(
    users: DataFrame, targets: DataFrame, deviations: DataFrame, scale: Scale
) -> DataFrame:
    """Convert the output of `neighbor_deviations` into a `prediction` relative to the `user_avg` in `users`."""
    df = _with_deviations(users, targets, deviations.select(*PAIR_KEYS, "deviation"))
    return df.select(
        *targets.columns,
        _prediction_from_deviation("deviation", scale).alias("prediction"),
    )


def explain_knn_predictions(
    training: TrainingSet, targets: DataFrame, k: int = DEFAULT_K, n: int = 3
) -> DataFrame:
    """Return the `n` highest-weighted neighbours for each distinct target, with their share of the total weight."""
    weight = F.abs("similarity")
    votes = training.poll(targets).votes(k)
    # A target has at most k votes, so the window partitions are small.
    shares = votes.withColumn(
        "weight_share", weight / F.sum(weight).over(Window.partitionBy(PAIR_KEYS))
    )
    top_neighbors = top_n(shares, PAIR_KEYS, [weight.desc(), "neighbor_id"], n)
    ratings = training.vectors.entries.selectExpr(
        "user_id AS neighbor_id", "item_id", "rating AS neighbor_rating"
    )
    return skew_join(top_neighbors, ratings, ["neighbor_id", "item_id"], "left").select(
        *PAIR_KEYS,
        "rank",
        "neighbor_id",
        "similarity",
        "neighbor_rating",
        "weight_share",
    )


def _predict_simple(
    training: TrainingSet, targets: DataFrame, prediction: Column
) -> DataFrame:
    return training.baseline.describe(targets).select(
        *targets.columns, prediction.alias("prediction")
    )


def _default_deviations(
    voting: NeighborVoting, models: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield DataFrames that together provide a `deviation_<model>` column for each neighbour model."""
    if metrics := [model for model in models if model in ("cosine", "jaccard")]:
        yield voting.deviations_of_all(metrics)
    for model, k in (("knn", DEFAULT_K), ("knn_with_self", DEFAULT_K_WITH_SELF)):
        if model in models:
            deviations = voting.deviations_by_k(
                [k], include_self=model == "knn_with_self"
            )
            yield deviations.selectExpr(
                *PAIR_KEYS, f"deviation_{k} AS deviation_{model}"
            )


def _with_deviations(
    users: DataFrame, targets: DataFrame, *deviation_dfs: DataFrame
) -> DataFrame:
    for deviations in deviation_dfs:
        targets = skew_join(targets, deviations, PAIR_KEYS, "left").fillna(
            0, deviations.drop(*PAIR_KEYS).columns
        )
    return skew_join(targets, users.select("user_id", "user_avg"), "user_id", "left")


def _prediction_from_deviation(deviation_column: str, scale: Scale) -> Column:
    return denormalize_rating(F.col("user_avg"), F.col(deviation_column), scale)
