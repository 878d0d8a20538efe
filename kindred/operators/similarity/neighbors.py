"""Exact k-nearest-neighbour search.

For each user, the whole population is ranked by signed similarity, then by id. Users with no common items score 0,
so they rank between the positive and the negative neighbours: they count towards `k`, but are not returned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.similarity.grid import Grid, choose_block_count
from kindred.operators.similarity.hits import (
    search_with_hot_items,
    drop_excess_duplicate_vectors,
)
from kindred.operators.similarity.kernels import NEIGHBOR_SCHEMA
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.norm_index import NormIndex
from kindred.operators.similarity.norm_kernel import pruned_contenders
from kindred.operators.similarity.norm_search import NormSearch
from kindred.operators.similarity.tiles import (
    SearchSpec,
    Tiles,
    all_pairs_by_join,
    metric_name,
    pair_similarity,
)
from kindred.operators.similarity.vectors import ItemSets, UserVectors
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize, materialize_with_cleanup

NEIGHBOR_COLUMNS = ["user_id", "neighbor_id", "similarity", "overlap", "rank"]

# The value of k at which verifying candidates costs as much as the rest of a pruned search.
NEIGHBORS_PER_INDEX = 50

# Above this mean overlap, user pairs would co-occur in too many posting lists of the pruned index.
SPARSE_OVERLAP = 3


def nearest_neighbors(
    vectors: ItemSets, k: int, metric: str = "cosine", population: int | None = None
) -> DataFrame:
    """Return each user's top `k` neighbours, excluding the user. Self-similarity is treated as 0.

    `population` is the total number of users to rank, if that exceeds the number of users with ratings.
    """
    tiles = Tiles(vectors.weights, vectors.weights)
    return top_k_matches(tiles, k, metric, population or vectors.n_users)


def nearest_neighbors_with_self(
    vectors: UserVectors, k: int, metric: str = "cosine"
) -> DataFrame:
    """Return each user's top `k` neighbours, including the user at rank 1."""
    is_nonzero_sql = (
        "true" if metric_name(metric) == "jaccard" else "bool_or(weight != 0)"
    )
    self_pairs = vectors.weights.groupBy("user_id").agg(
        F.expr("user_id AS neighbor_id"),
        F.expr(f"if({is_nonzero_sql}, 1D, 0D) AS similarity"),
        F.expr("count(*) AS overlap"),
        F.expr("1L AS rank"),
    )
    return other_neighbors_with_self(vectors, k, metric).unionByName(self_pairs)


def other_neighbors_with_self(
    vectors: UserVectors, k: int, metric: str = "cosine"
) -> DataFrame:
    """Return ranks 2 to `k` of `nearest_neighbors_with_self`."""
    others = top_k_matches(
        Tiles(vectors.weights, vectors.weights), k - 1, metric, vectors.n_users - 1
    )
    return others.withColumn("rank", F.col("rank") + 1)


def positive_neighbors(
    vectors: UserVectors, k: int, metric: str = "cosine"
) -> DataFrame:
    """Return the rows of `nearest_neighbors` that have a positive similarity."""
    return top_k_matches(Tiles(vectors.weights, vectors.weights), k, metric)


def pruned_neighbors(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """Return each left user's top `k` positive cosine neighbours, using a norm-pruned index of the right users.

    A global index scores candidates with joins, which replicate every left rating at least `k` times.
    Above `copied_ratings`, each block of right users is indexed separately, so candidates are never emitted as rows.
    The bounds prune nothing for the few users above `prolific_items`, so they are joined with all right users instead.
    """
    limits = Limits.of(left.sparkSession)
    search = SearchSpec("cosine", k)
    is_prolific = F.col("n_items") > limits.prolific_items

    def build_neighbors() -> DataFrame:
        n_left, n_prolific = left.agg(
            F.count_if(~is_prolific), F.count_if(is_prolific)
        ).first()
        if k * n_left > limits.copied_ratings:
            matches = _pruned_neighbors_by_block(
                left.filter(~is_prolific), right, search, n_left
            )
        else:
            index = NormIndex.build(drop_excess_duplicate_vectors(right, k), k)
            matches = NormSearch(index, left.filter(~is_prolific), k).neighbors()
        return (
            matches.unionByName(
                top_k_matches_by_join(left.filter(is_prolific), right, search, None)
            )
            if n_prolific
            else matches
        )

    return materialize_with_cleanup(left.sparkSession, build_neighbors)


def new_user_neighbors(
    new_users: UserVectors, existing_users: UserVectors, k: int, metric: str = "cosine"
) -> DataFrame:
    """Return each new user's `k` most similar existing users, keeping only positive similarities."""
    return top_k_matches(Tiles(new_users.weights, existing_users.weights), k, metric)


def update_neighbors(
    previous_neighbors: DataFrame,
    vectors: UserVectors,
    changed_users: DataFrame,
    k: int,
) -> DataFrame:
    """Incrementally update the cosine `nearest_neighbors` after `changed_users` added ratings or were deleted.

    An unchanged user with `k` positive, unchanged neighbours can only gain a changed user as a neighbour,
    so they are compared with the changed users only. All other users are recomputed from scratch.
    """
    changed = changed_users.selectExpr("user_id AS neighbor_id", "true AS has_changed")
    stable_users = materialize(
        skew_join(previous_neighbors, changed, "neighbor_id", "left")
        .groupBy("user_id")
        .agg(F.expr("count_if(similarity > 0 AND has_changed IS NULL) AS n_kept"))
        .filter(F.col("n_kept") == k)
        .join(changed_users, "user_id", "left_anti")
        .select("user_id")
    )

    def filter_weights(users: DataFrame, how: str) -> DataFrame:
        return skew_join(vectors.weights, users, "user_id", how)

    def recompute_neighbors() -> DataFrame:
        return top_k_matches(
            Tiles(filter_weights(stable_users, "left_anti"), vectors.weights),
            k,
            population=vectors.n_users,
        )

    retained_neighbors = previous_neighbors.select(NEIGHBOR_COLUMNS).join(
        stable_users, "user_id", "left_semi"
    )
    # If all changed users were deleted, stable users have no new candidates.
    if vectors.users.join(changed_users, "user_id", "left_semi").isEmpty():
        return retained_neighbors.unionByName(recompute_neighbors())
    new_candidates, recomputed = run_concurrently(
        previous_neighbors.sparkSession,
        lambda: top_k_matches(
            Tiles(
                filter_weights(stable_users, "left_semi"),
                filter_weights(changed_users, "left_semi"),
            ),
            k,
        ),
        recompute_neighbors,
    )
    return (
        SearchSpec("cosine", k)
        .ranked(retained_neighbors.unionByName(new_candidates))
        .unionByName(recomputed)
    )


def top_k_matches(
    tiles: Tiles,
    k: int,
    metric: str = "cosine",
    population: int | None = None,
    min_overlap: int = 1,
) -> DataFrame:
    """Return each left user's top `k` matches among the right users, or only positive ones without a `population`.

    Pairs with fewer than `min_overlap` common items are treated as having zero similarity.
    """
    search = SearchSpec(metric_name(metric), k, min_overlap)
    if k < 0:
        raise ValueError("A neighbourhood cannot have fewer than no places")
    use_tile_ranking = can_rank_in_tile(tiles, search)
    matches = (
        search.in_tiles(tiles, population)
        if use_tile_ranking
        else _top_k_matches_across_tiles(tiles, search, population)
    )
    if tiles.has_wide_users:
        matches = matches.unionByName(
            top_k_matches_by_join(tiles.wide, tiles.right, search, population)
        )
    return matches


def can_rank_in_tile(tiles: Tiles, search: SearchSpec) -> bool:
    """Return whether a tile or grid merge covers all candidates of its users, and scoring them all is cheap enough."""
    has_all_candidates = tiles.shards == 1 or tiles.grid_shape is not None
    return (
        has_all_candidates
        and not tiles.is_ruled_by_hits
        and not should_prune(tiles, search)
    )


def should_prune(tiles: Tiles, search: SearchSpec) -> bool:
    """Return whether `pruned_neighbors` supports this search and is expected to be faster than exhaustive scoring."""
    pruning_cost = (
        tiles.limits.pruning_products
        * (1 + search.k / NEIGHBORS_PER_INDEX)
        * (tiles.n_left + tiles.n_right)
        / 2
    )
    is_supported = search.metric == "cosine" and search.min_overlap == 1
    return (
        is_supported
        and tiles.products > pruning_cost
        and tiles.mean_overlap <= SPARSE_OVERLAP
    )


def top_k_matches_by_join(
    left: DataFrame, right: DataFrame, search: SearchSpec, population: int | None
) -> DataFrame:
    """Compute `top_k_matches` with a join instead of tiles. Intended for a left side with few users."""
    pairs = all_pairs_by_join(left, right).filter(
        F.col("overlap") >= search.min_overlap
    )
    pairs = pairs.withColumn("similarity", pair_similarity(search.metric))
    if population is None:
        return search.ranked(pairs.filter("similarity > 0")).select(NEIGHBOR_COLUMNS)
    pairs = materialize(pairs.filter("similarity != 0"))
    zero_score_counts = pairs.groupBy("user_id").agg(
        (population - F.count("*")).alias("n_strangers")
    )
    ranked = search.ranked(pairs).join(zero_score_counts, "user_id")
    reranked = ranked.withColumn(
        "rank", F.expr("if(similarity > 0, rank, rank + n_strangers)")
    )
    return reranked.filter(F.col("rank") <= search.k).select(NEIGHBOR_COLUMNS)


def _pruned_neighbors_by_block(
    left: DataFrame, right: DataFrame, search: SearchSpec, n_left: int
) -> DataFrame:
    """Compute `pruned_neighbors` with one index per block. Right users too wide for a block fall back to a join."""
    is_wide = F.col("n_items") > Limits.of(left.sparkSession).block_ratings
    n_right, n_wide = right.agg(F.count_if(~is_wide), F.count_if(is_wide)).first()
    left_weights, right_weights = (
        side.select("user_id", "item_id", "weight")
        for side in (left, right.filter(~is_wide))
    )
    grid = Grid.store(
        left_weights,
        right_weights,
        [
            choose_block_count(left_weights, n_left),
            choose_block_count(right_weights, n_right),
        ],
    )
    matches = grid.ranked(pruned_contenders, NEIGHBOR_SCHEMA, search.k)
    if not n_wide:
        return matches
    wide_pairs = all_pairs_by_join(left, right.filter(is_wide)).withColumn(
        "similarity", pair_similarity(search.metric)
    )
    return search.ranked(
        matches.drop("rank").unionByName(
            wide_pairs.filter("similarity > 0").select(NEIGHBOR_COLUMNS[:-1])
        )
    )


def _top_k_matches_across_tiles(
    tiles: Tiles, search: SearchSpec, population: int | None
) -> DataFrame:
    """Compute `top_k_matches` for users whose candidates span multiple tiles."""
    if should_prune(tiles, search):
        positive = pruned_neighbors(tiles.left, tiles.right, search.k)
    elif tiles.is_ruled_by_hits:
        positive = search_with_hot_items(tiles.left, tiles.right, search)
    else:
        positive = search.ranked(search.in_tiles(tiles))
    if population is None or search.metric == "jaccard":
        return positive

    # Negative neighbours require opposite-sign weights with nearly all users and fewer than k positive neighbours.
    left_sign_sql = "weight > 0 AS is_for"
    opposite_sign_counts = (
        tiles.right.filter("weight != 0")
        .groupBy("item_id", F.expr("weight < 0 AS is_for"))
        .count()
    )
    eligible_users = (
        skew_join(
            tiles.left.filter("weight != 0").selectExpr("*", left_sign_sql),
            opposite_sign_counts,
            ["item_id", "is_for"],
        )
        .groupBy("user_id")
        .agg(F.expr("sum(count) AS n_disagreements"))
        .filter(F.col("n_disagreements") > population - search.k)
    )
    if eligible_users.isEmpty():
        return positive
    positive = materialize(positive)
    users_below_k = eligible_users.join(
        positive.filter(f"rank = {search.k}"), "user_id", "left_anti"
    )
    query_weights = skew_join(tiles.left, users_below_k, "user_id", "left_semi")
    negative = top_k_matches_by_join(
        query_weights, tiles.right, search, population
    ).filter("similarity < 0")
    return positive.unionByName(negative)
