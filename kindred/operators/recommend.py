"""Top-n recommendation lists: `user_id`, `rank`, `item_id`, `title` and the rounded `prediction`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import SCORE_DECIMALS, round_score
from kindred.functions.scale import (
    POPULARITY_THRESHOLD,
    damp_prediction,
    denormalize_rating,
    popularity_sigmoid,
)
from kindred.operators.baseline import BaselineModel
from kindred.operators.catalogue import RankedCatalogue
from kindred.operators.predictors import TrainingSet, predict_by_k
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.joins import skew_join, union_all
from kindred.plans.ranking import running_totals, top_n

DEFAULT_TOP_N = 5

# The two neighbourhood sizes used for sheet owners' recommendations.
SHEET_KS = (30, 300)


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each item's `title`, dropping rows whose item has none."""
    return skew_join(df, titled_items(titles), "item_id").select(*df.columns, "title")


def titled_items(titles: DataFrame) -> DataFrame:
    """Return the items eligible for recommendation: those with a non-null title, even an empty one."""
    return titles.filter("title IS NOT NULL").select("item_id", "title")


def top_n_items(
    predictions: DataFrame, n: int = DEFAULT_TOP_N, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the top `n` titled items by prediction for each `keys` group, breaking ties by the smaller id."""
    scored = predictions.filter("prediction IS NOT NULL").withColumn(
        "prediction", round_score(F.col("prediction"))
    )
    ranked = top_n(scored, keys, [F.desc("prediction"), "item_id"], n)
    return ranked.select(*keys, "rank", "item_id", "title", "prediction")


def recommend_baseline_popular(
    training: TrainingSet,
    candidates: DataFrame,
    n: int = DEFAULT_TOP_N,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return each user's top `n` titled candidates for each `model`, 'baseline' and 'popular'."""
    model = training.baseline
    scores = {
        "baseline": model.baseline_prediction(),
        "popular": model.popularity_prediction(threshold),
    }
    predictions = model.describe(candidates).withColumns(scores)
    by_model = predictions.unpivot(
        [*PAIR_KEYS, "title"], list(scores), "model", "prediction"
    )
    return top_n_items(by_model, n, ["user_id", "model"])


def recommend_knn(
    training: TrainingSet,
    candidates: DataFrame,
    ks: Sequence[int] = SHEET_KS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each user's top `n` titled candidates for each `k`, counting the user as their own first neighbour."""
    ks = sorted(set(ks))
    stack_sql = f"stack({len(ks)}, {', '.join(f'{k}L, prediction_{k}' for k in ks)}) AS (k, prediction)"
    predictions = predict_by_k(training, candidates, ks, include_self=True).selectExpr(
        *PAIR_KEYS, "title", stack_sql
    )
    return top_n_items(predictions, n, ["user_id", "k"])


class BaselineRecommender:
    """Recommends from the full catalogue using the baseline model, or the popularity model if `threshold` is set."""

    def __init__(
        self, model: BaselineModel, titles: DataFrame, threshold: int | None = None
    ):
        self.scale, self.titles = model.scale, titles
        low, high = self.scale.low, self.scale.high
        weight = F.lit(1.0)
        if threshold is not None:
            # Zero out weights too small to affect a rounded prediction, so that those items tie exactly.
            weight = popularity_sigmoid(F.col("n_item_ratings"), threshold)
            weight = F.when(
                weight * (high - low) < 0.4 * 10.0**-SCORE_DECIMALS, 0.0
            ).otherwise(weight)
        items = model.describe_items(titled_items(titles)).select(
            "item_id", "item_deviation", weight.alias("weight")
        )
        self.catalogue = RankedCatalogue.build(
            items, self._prediction, (low, (low + high) / 2, high)
        )

    def recommend(
        self, users: DataFrame, ratings: DataFrame, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return the top `n` items each user has not rated in `ratings`. `users` holds rows from `user_means`."""
        users = users.selectExpr(
            "user_id", "user_avg AS trait", "n_user_ratings AS n_seen"
        )
        ranked = self.catalogue.best_unseen(
            users, ratings, self._prediction(F.col("trait")), n
        )
        return format_recommendations(
            ranked.withColumnRenamed("score", "prediction"), self.titles
        )

    def _prediction(self, user_mean: Column) -> Column:
        baseline = denormalize_rating(user_mean, F.col("item_deviation"), self.scale)
        return damp_prediction(baseline, F.col("weight"), self.scale)


def recommend_all(
    model: BaselineModel,
    ratings: DataFrame,
    titles: DataFrame,
    threshold: int | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Run a `BaselineRecommender` for every user in the `ratings` that `model` was fitted on."""
    return BaselineRecommender(model, titles, threshold).recommend(
        model.users, ratings, n
    )


def format_recommendations(
    ranked: DataFrame, titles: DataFrame, scores: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Add titles to ranked items and select the recommendation output columns."""
    return attach_titles(ranked, titles).select(
        "user_id", "rank", "item_id", "title", *scores
    )


def recommendation_exposure(
    recs_by_model: Mapping[str, DataFrame], model: BaselineModel
) -> DataFrame:
    """Count the lists containing each item per model, with the cumulative share of that model's recommendations."""
    all_recs = union_all(
        recs.withColumn("model", F.lit(name)) for name, recs in recs_by_model.items()
    )
    exposure = all_recs.groupBy("model", "item_id").agg(
        F.expr("count(*) AS n_lists"), F.expr("count_if(rank = 1) AS n_first")
    )
    exposure = model.describe_items(exposure).selectExpr(
        *exposure.columns, "n_item_ratings AS n_ratings"
    )
    totals = running_totals(
        exposure, ["model"], [F.desc("n_lists"), "item_id"], "n_lists"
    )
    return totals.selectExpr(
        *exposure.columns, "running_total / group_total AS cumulative_share"
    )


def recommendation_agreement(
    recs: DataFrame, ks: tuple[int, int] = SHEET_KS
) -> DataFrame:
    """Measure the overlap between each user's `recommend_knn` lists for two neighbourhood sizes."""
    first_k, second_k = ks
    items = recs.groupBy(PAIR_KEYS).agg(
        *(F.expr(f"max(rank) FILTER (WHERE k = {k}) AS rank_{k}") for k in ks),
        *(
            F.expr(f"max(prediction) FILTER (WHERE k = {k}) AS prediction_{k}")
            for k in ks
        ),
    )
    return items.groupBy("user_id").agg(
        F.expr(f"count(rank_{first_k}) AS n_items"),
        F.expr(
            f"count_if(rank_{first_k} IS NOT NULL AND rank_{second_k} IS NOT NULL) AS n_common"
        ),
        F.expr(f"count_if(rank_{first_k} = rank_{second_k}) AS n_same_rank"),
        *(F.expr(f"avg(prediction_{k}) AS avg_prediction_{k}") for k in ks),
    )
