"""Top-N recommendations over the whole catalogue using the k-nearest-neighbours model.

Only items rated by one of a user's neighbours are scored. All other items tie at the user's mean, so only
those with the smallest ids are needed as fallbacks.

`links` are edges from a `user_id` to a neighbour, `via`, weighted by similarity. `item_links` are edges
from that neighbour to a titled `item_id`, weighted by the neighbour's deviation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.functions.scale import denormalize_rating
from kindred.operators.catalogue import top_n_by_score, top_n_unseen, get_top_n_cutoffs
from kindred.operators.predictors import DEFAULT_K_WITH_SELF
from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.recommend import (
    DEFAULT_TOP_N,
    format_recommendations,
    titled_items,
)
from kindred.operators.similarity import kernels
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.neighbors import other_neighbors_with_self
from kindred.operators.similarity.tiles import EXCLUSION_WEIGHT, build_two_hop_tiles
from kindred.operators.similarity.vectors import UserVectors
from kindred.operators.similarity.votes import neighbor_deviations
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join, union_all
from kindred.plans.ranking import CAN_ENTER_TOP_N, top_n
from kindred.plans.scratch import materialize

# Number of a heavy neighbour's top items to score before pruning the rest with an upper bound.
FAVORITES = 100

# Multiplier for the search depth when the upper bound cannot rule out the remaining items.
DEPTH_GROWTH_FACTOR = 16


def recommend_all_knn(
    vectors: UserVectors,
    titles: DataFrame,
    k: int = DEFAULT_K_WITH_SELF,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each user's top `n` unrated titles, counting the user as the first of their `k` neighbours."""
    spark = titles.sparkSession
    catalogue = titled_items(titles).select("item_id")
    heavy_users = vectors.users.filter(
        f"n_items > {Limits.of(spark).prolific_items}"
    ).selectExpr("user_id AS via")
    item_links = skew_join(vectors.entries, catalogue, "item_id", "left_semi")
    links, item_links, no_heavy_users = run_concurrently(
        spark,
        lambda: materialize(_build_neighbor_links(vectors, k)),
        lambda: materialize(
            item_links.selectExpr("user_id AS via", "item_id", "deviation AS weight")
        ),
        heavy_users.isEmpty,
    )
    if no_heavy_users:
        scored = _top_items_in_tiles(vectors, links, item_links, n)
    else:
        users_with_heavy = (
            skew_join(links, heavy_users, "via", "left_semi")
            .select("user_id")
            .distinct()
        )
        light_links = links.join(users_with_heavy, "user_id", "left_anti")
        scored = _top_items_in_tiles(
            vectors,
            light_links,
            skew_join(item_links, heavy_users, "via", "left_anti"),
            n,
        ).unionByName(
            _top_items_with_heavy_neighbors(
                vectors,
                links.join(users_with_heavy, "user_id"),
                item_links,
                heavy_users,
                n,
                FAVORITES,
            )
        )
    scored = materialize(scored)
    underfilled_links = links.join(
        _find_underfilled_users(vectors, scored, n), "user_id"
    )
    if no_heavy_users:
        fallback_items = _get_fallback_items(
            underfilled_links, item_links, catalogue, n
        )
    else:
        fallback_items = _get_fallback_items_with_heavy_neighbors(
            heavy_users, underfilled_links, item_links, catalogue, n
        )
    top_items = top_n_by_score(union_all([scored, fallback_items]), n)
    return format_recommendations(
        top_items.withColumnRenamed("score", "prediction"), titles
    )


def _build_neighbor_links(vectors: UserVectors, k: int) -> DataFrame:
    """Build the user-to-neighbour links with `user_avg`. A self-link excludes the items the user already rated."""
    neighbors = other_neighbors_with_self(vectors, k).join(vectors.users, "user_id")
    links = neighbors.selectExpr(
        "user_id", "neighbor_id AS via", "similarity AS weight", "user_avg"
    )
    return links.union(
        vectors.users.selectExpr("user_id", "user_id", EXCLUSION_WEIGHT, "user_avg")
    )


def _top_items_in_tiles(
    vectors: UserVectors, links: DataFrame, item_links: DataFrame, n: int
) -> DataFrame:
    tiles = build_two_hop_tiles(links, item_links, size="1")
    scale = vectors.scale
    return tiles.run(
        kernels.best_predictions,
        kernels.SCORED_ITEM_SCHEMA,
        n=n,
        low=scale.low,
        high=scale.high,
    )


def _top_items_with_heavy_neighbors(
    vectors: UserVectors,
    links: DataFrame,
    item_links: DataFrame,
    heavy_users: DataFrame,
    n: int,
    depth: int,
) -> DataFrame:
    """Return the top items for users with a heavy neighbour: one who rated much of the catalogue, e.g. a guest account.

    A heavy neighbour contributes only their top `depth` items as candidates, but votes on all candidates. Any other
    item's score is bounded by its best vote. The search deepens only for users whose top `n` could still change.
    """
    neighbors = materialize(
        links.filter("user_id != via").withColumnRenamed("weight", "similarity")
    )
    deviations = item_links.withColumnRenamed("weight", "deviation")
    # A neighbour with negative similarity boosts the items they dislike, so rank items for both signs.
    signed_deviations = skew_join(
        deviations, heavy_users, "via", "left_semi"
    ).selectExpr(
        "via", "item_id", "stack(2, 1D, deviation, -1D, -deviation) AS (sign, appeal)"
    )
    heavy_top_items = materialize(
        top_n(signed_deviations, ["via", "sign"], [F.desc("appeal"), "item_id"], depth)
    )
    heavy_links = skew_join(neighbors, heavy_users, "via", "left_semi").selectExpr(
        "*", "signum(similarity) AS sign"
    )

    light_votes = skew_join(
        skew_join(neighbors, heavy_users, "via", "left_anti"), deviations, "via"
    )
    candidates = (
        light_votes.select(PAIR_KEYS)
        .union(
            skew_join(heavy_links, heavy_top_items, ["via", "sign"]).select(PAIR_KEYS)
        )
        .distinct()
    )
    heavy_votes = skew_join(
        skew_join(candidates, heavy_links, "user_id"), deviations, ["via", "item_id"]
    )
    top_items = materialize(
        _top_items_by_votes(vectors, union_all([light_votes, heavy_votes]), n)
    )

    pending_users = (
        skew_join(
            heavy_links,
            _remaining_item_bounds(
                signed_deviations, heavy_top_items.filter(f"rank = {depth}")
            ),
            ["via", "sign"],
        )
        .join(get_top_n_cutoffs(top_items, n), "user_id", "left")
        .withColumn("ceiling", _score_from_deviation(vectors, "appeal"))
        .filter(CAN_ENTER_TOP_N)
    )
    pending_users = materialize(pending_users.select("user_id").distinct())
    if pending_users.isEmpty():
        return top_items.drop("rank")
    links = links.join(pending_users, "user_id")
    rescored = _top_items_with_heavy_neighbors(
        vectors, links, item_links, heavy_users, n, depth * DEPTH_GROWTH_FACTOR
    )
    return (
        top_items.join(pending_users, "user_id", "left_anti")
        .drop("rank")
        .unionByName(rescored)
    )


def _remaining_item_bounds(
    signed_deviations: DataFrame, cutoff_items: DataFrame
) -> DataFrame:
    """Return the maximum `appeal` and the `first_id` of items past the cutoff, separately for ties and lower values."""
    cutoffs = cutoff_items.selectExpr(
        "via", "sign", "appeal AS cut", "item_id AS cut_id"
    )
    return (
        skew_join(signed_deviations, cutoffs, ["via", "sign"])
        .filter("appeal < cut OR (appeal = cut AND item_id > cut_id)")
        .groupBy("via", "sign", F.expr("appeal = cut AS ties_with_cut"))
        .agg(F.expr("max(appeal) AS appeal"), F.expr("min(item_id) AS first_id"))
    )


def _top_items_by_votes(vectors: UserVectors, votes: DataFrame, n: int) -> DataFrame:
    unrated = neighbor_deviations(votes).join(vectors.entries, PAIR_KEYS, "left_anti")
    scored = skew_join(unrated, vectors.users, "user_id").select(
        *PAIR_KEYS, _score_from_deviation(vectors, "deviation").alias("score")
    )
    return top_n_by_score(scored, n)


def _find_underfilled_users(
    vectors: UserVectors, scored: DataFrame, n: int
) -> DataFrame:
    """Return the users with fewer than `n` items scoring above their `mean`."""
    return (
        vectors.users.select("user_id", round_score(F.col("user_avg")).alias("mean"))
        .join(scored, "user_id", "left")
        .groupBy("user_id", "mean")
        .agg(F.expr("count_if(score > mean) AS n_above"))
        .filter(F.col("n_above") < n)
    )


def _get_fallback_items(
    links: DataFrame, item_links: DataFrame, catalogue: DataFrame, n: int
) -> DataFrame:
    """Return the first `n` items by id that are unreachable from each user's links, scored at the user's mean."""
    reachable, users = _get_reachable_items(links, item_links)
    return top_n_unseen(users, catalogue, ["item_id"], reachable, n)


def _get_fallback_items_with_heavy_neighbors(
    heavy_users: DataFrame,
    links: DataFrame,
    item_links: DataFrame,
    catalogue: DataFrame,
    n: int,
) -> DataFrame:
    """Like `_get_fallback_items`, but avoid scanning a heavy user's items for every user linked to them.

    The items that the heavy neighbours have not rated are computed once per distinct set of heavy neighbours.
    """
    reachable, users = _get_reachable_items(
        links, skew_join(item_links, heavy_users, "via", "left_anti")
    )
    neighbor_ids = F.expr("sort_array(collect_list(via)) AS vias")
    heavy_neighbors = (
        skew_join(links, heavy_users, "via", "left_semi")
        .groupBy("user_id")
        .agg(neighbor_ids)
    )
    users = materialize(
        users.join(heavy_neighbors, "user_id", "left").withColumn(
            "vias", F.expr("nvl(vias, array())")
        )
    )
    max_rank = users.selectExpr(f"nvl(max(n_seen), 0) + {n}").first()[0]

    # Use the smallest user id in each group as its representative.
    groups = materialize(users.groupBy("vias").agg(F.expr("min(user_id) AS user_id")))
    heavy_items, representatives = _get_reachable_items(
        groups.selectExpr("user_id", "0D AS mean", "explode_outer(vias) AS via"),
        item_links,
    )
    unrated = top_n_unseen(
        representatives, catalogue, ["item_id"], heavy_items, max_rank
    ).join(groups, "user_id")
    required_ranks = users.selectExpr(
        "user_id", "score", "vias", f"explode(sequence(1L, n_seen + {n})) AS rank"
    )
    candidates = skew_join(
        required_ranks, unrated.select("vias", "rank", "item_id"), ["vias", "rank"]
    )
    return candidates.join(reachable, PAIR_KEYS, "left_anti").select(
        *PAIR_KEYS, "score"
    )


def _get_reachable_items(
    links: DataFrame, item_links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the items reachable from each user's links, and the users with their count `n_seen` and mean as `score`."""
    # The left join keeps users who have no reachable titled items.
    reachable = materialize(
        skew_join(links, item_links, "via", "left").selectExpr(
            *PAIR_KEYS, "mean AS score"
        )
    )
    return reachable, reachable.groupBy("user_id", "score").agg(
        F.expr("count(*) AS n_seen")
    )


def _score_from_deviation(vectors: UserVectors, deviation: str) -> Column:
    return round_score(
        denormalize_rating(F.col("user_avg"), F.col(deviation), vectors.scale)
    )
