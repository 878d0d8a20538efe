"""Item-to-item associations: "users who rated this also liked that".

Rating predictors estimate how much a user would like a movie if they watched it. This model learns
which movies they are likely to choose.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.catalogue import top_n_by_score, top_n_unseen
from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.recommend import (
    DEFAULT_TOP_N,
    format_recommendations,
    titled_items,
)
from kindred.operators.similarity import kernels
from kindred.operators.similarity.neighbors import top_k_matches
from kindred.operators.similarity.tiles import (
    EXCLUSION_WEIGHT,
    Tiles,
    build_two_hop_tiles,
)
from kindred.plans.joins import skew_join, union_all
from kindred.plans.scratch import materialize

# L1-style penalty subtracted from every transition probability. An item's probabilities sum to less
# than 1, so fewer than 1 / PENALTY stay positive, regardless of the dataset size.
PENALTY = 0.001

# An item's associations are shrunk as if it had this many more raters who rated nothing else.
SHRINKAGE = 10.0


@dataclass(frozen=True)
class AssociationModel:
    """Item-to-item recommender based on a two-hop random walk (item -> rater -> item).

    `associations` has `item_id`, `next_item_id` and `strength`; `items` has `item_id` and `n_raters`.
    The strength is the transition probability to the next item minus a penalty, with ratings min-max
    scaled to weights in [0, 1]. All positive strengths are kept. Both `fit` and `recommend` expect one
    row per user-item pair.
    """

    associations: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        titles: DataFrame,
        penalty: float = PENALTY,
        scale: Scale = FIVE_STARS,
    ) -> "AssociationModel":
        """Compute each item's associations with items that have a title."""
        items = materialize(
            pairs.groupBy("item_id").agg(F.expr("count(*) AS n_raters"))
        )
        ratings_with_counts = skew_join(pairs, items, "item_id")

        # Reuse the neighbour search on the transposed matrix by swapping item and user ids.
        def transpose(df: DataFrame, weight_expr: str) -> DataFrame:
            return df.selectExpr("item_id", "user_id", weight_expr, "n_raters").toDF(
                *PAIR_KEYS, "weight", "n_items"
            )

        sources = transpose(ratings_with_counts, f"1 / (n_raters + {SHRINKAGE}D)")
        titled_ratings = skew_join(
            ratings_with_counts, titled_items(titles), "item_id", "left_semi"
        )
        destinations = transpose(
            skew_join(titled_ratings, pairs.groupBy("user_id").count(), "user_id"),
            f"(rating - {scale.low}D) / {scale.high - scale.low}D / count",
        )
        transition_probs = top_k_matches(
            Tiles(materialize(sources), materialize(destinations)),
            int(1 / penalty),
            "dot",
        )
        columns = (
            "user_id AS item_id",
            "neighbor_id AS next_item_id",
            f"similarity - {penalty}D AS strength",
        )
        return cls(transition_probs.selectExpr(*columns).filter("strength > 0"), items)

    def recommend(
        self, pairs: DataFrame, titles: DataFrame, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return each user's top `n` unrated titles by `score`, the sum of strengths from their rated items.

        Short lists are padded with unassociated items, which get negative scores and are ordered by popularity.
        """
        user_item_counts = pairs.groupBy("user_id").agg(F.expr("count(*) AS n_items"))
        first_hop = skew_join(pairs, user_item_counts, "user_id").selectExpr(
            "user_id", "item_id AS via", "1D AS weight", "n_items"
        )
        second_hop = self.associations.selectExpr(
            "item_id AS via", "next_item_id AS item_id", "strength AS weight"
        )
        tiles = build_two_hop_tiles(
            first_hop,
            second_hop.union(
                self.items.selectExpr("item_id", "item_id", EXCLUSION_WEIGHT)
            ),
            size="n_items",
        )
        scores = tiles.run(kernels.best_weighted_sums, kernels.SCORED_ITEM_SCHEMA, n=n)
        if tiles.has_wide_users:
            wide_user_scores = (
                skew_join(tiles.wide, self.associations, "item_id")
                .groupBy("user_id", F.expr("next_item_id AS item_id"))
                .agg(round_score(F.sum("strength")).alias("score"))
            )
            scores = scores.unionByName(
                wide_user_scores.join(tiles.wide, PAIR_KEYS, "left_anti")
            )
        top_items = materialize(top_n_by_score(scores, n))

        fallback_exclusions = skew_join(
            pairs.select(PAIR_KEYS).union(top_items.select(PAIR_KEYS)),
            top_items.filter(f"rank = {n}"),
            "user_id",
            "left_anti",
        )
        if fallback_exclusions.isEmpty():
            return format_recommendations(top_items, titles, ["score"])
        popularity_scores = self.items.join(titled_items(titles), "item_id").selectExpr(
            "item_id", "-1 / n_raters AS score"
        )
        fallback_users = fallback_exclusions.groupBy("user_id").agg(
            F.expr("count(*) AS n_seen")
        )
        fallback_items = top_n_unseen(
            fallback_users,
            popularity_scores,
            [F.desc("score"), "item_id"],
            fallback_exclusions,
            n,
        )
        return format_recommendations(
            top_n_by_score(union_all([top_items, fallback_items]), n), titles, ["score"]
        )
