"""Exact top-N search for unseen items by bias plus dot product, without a full user-item cross join.

1. A cheap heuristic gives each user an initial top-N list. Its lowest score is the cutoff for other items.
2. Users are sorted along a Z-order curve over their vectors, then split into a tree of progressively
   smaller groups of increasingly similar users.
3. Candidate items traverse the tree with one join per level, and are pruned from a group if they cannot
   reach any member's cutoff. Only the few candidates that remain for a user are scored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import SCORE_DECIMALS, round_score
from kindred.operators.catalogue import top_n_by_score, top_n_unseen, exclude_seen
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.joins import skew_join, materialize_join_side
from kindred.plans.ranking import number_rows, top_n
from kindred.plans.scratch import materialize

# Users are bucketed into sectors by the signs of their first coordinates. Each sector shares its initial candidates.
SECTOR_AXES, GUESSED_ITEMS = 4, 32

# Number of children (subgroups or users) per group.
GROUP_FAN_OUT = 4

# Number of bits in a Z-order index.
CURVE_BITS = 48

# After rounding, a score beats the cutoff from half a rounding unit above it, and ties from half a unit below.
# Both thresholds allow for floating-point error.
COULD_BEAT = 0.4 * 10.0**-SCORE_DECIMALS
COULD_TIE = -0.6 * 10.0**-SCORE_DECIMALS


def appeal(rank: int) -> Column:
    """Return the predicted rating relative to `user_base`: the item bias plus the dot product of the factors."""
    return F.expr(f"item_bias + {_dot_product_sql('user_vector', 'item_vector', rank)}")


def best_unseen(
    users: DataFrame, items: DataFrame, seen: DataFrame, rank: int, n: int
) -> DataFrame:
    """Return `user_id`, `item_id`, rounded `score` and `rank` for each user's top `n` items not in `seen`.

    `users` has `user_id` and `user_vector`; `items` has `item_id`, `item_bias` and `item_vector`. Vectors
    have length `rank`. Ties are broken by ascending item id.
    """
    users = users.select("user_id", "user_vector")
    items = materialize(items)
    seen = seen.select(PAIR_KEYS)
    users_with_cutoffs = materialize(
        users.join(
            _estimate_top_n_cutoffs(users, items, seen, rank, n), "user_id", "left"
        )
    )
    indexed_users, n_users = number_rows(
        users_with_cutoffs.orderBy(
            _space_filling_curve_index(users, rank), "last_score", "user_id"
        )
    )
    # Users without a cutoff have fewer than `n` unseen items, so all of those items qualify.
    indexed_users = indexed_users.fillna(float("-inf"), "last_score")

    sizes = [GROUP_FAN_OUT]
    while sizes[0] * GROUP_FAN_OUT < n_users:
        sizes.insert(0, sizes[0] * GROUP_FAN_OUT)
    groups = materialize(_build_user_groups(indexed_users, sizes, rank))
    candidates = items.withColumn("parent", F.lit(0).cast("long"))
    for size in sizes:
        child_candidates = _offer(
            candidates, groups.filter(f"size = {size}")
        ).withColumn("lead", _max_margin_over_cutoff(rank))
        viable_candidates = child_candidates.filter(
            f"lead >= if(item_id <= last_id, {COULD_TIE}D, {COULD_BEAT}D)"
        )
        candidates = viable_candidates.selectExpr(*items.columns, "position AS parent")

    scored = _offer(candidates, indexed_users).withColumn(
        "score", round_score(appeal(rank))
    )
    qualifying_pairs = scored.filter(
        "score > last_score OR (score = last_score AND item_id <= last_id)"
    )
    qualifying_pairs = materialize(qualifying_pairs.select(*PAIR_KEYS, "score"))
    return top_n_by_score(
        exclude_seen(
            qualifying_pairs, _filter_seen_pairs(seen, qualifying_pairs, "item_id")
        ),
        n,
    )


def _filter_seen_pairs(seen: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return the distinct seen pairs whose `key` occurs in `df`. For small key sets, only matching pairs are shuffled."""
    return (
        skew_join(
            seen, materialize_join_side(df.select(key).distinct()), key, "left_semi"
        )
        .select(PAIR_KEYS)
        .distinct()
    )


def _estimate_top_n_cutoffs(
    users: DataFrame, items: DataFrame, seen: DataFrame, rank: int, n: int
) -> DataFrame:
    """Estimate a cutoff (`last_id`, `last_score`, `last_vector`) for each user with at least `n` unseen items."""

    def get_cutoffs(unseen: DataFrame) -> DataFrame:
        top_items = top_n_by_score(
            unseen.select(
                *PAIR_KEYS, "item_vector", round_score(appeal(rank)).alias("score")
            ),
            n,
        )
        nth_items = top_items.filter(f"rank = {n}")
        return nth_items.selectExpr(
            "user_id",
            "item_id AS last_id",
            "score AS last_score",
            "item_vector AS last_vector",
        )

    n_axes = min(rank, SECTOR_AXES)
    sector_expr = " + ".join(
        f"if(user_vector[{axis}] > 0, {1 << axis}, 0)" for axis in range(n_axes)
    )
    sector_users = users.selectExpr("*", f"{sector_expr} AS sector")
    centroids = sector_users.groupBy("sector").agg(
        _aggregate_by_axis(F.avg, "user_vector", rank).alias("user_vector")
    )
    sector_items = items.selectExpr(
        "*", f"explode(sequence(0, {(1 << n_axes) - 1})) AS sector"
    )
    sector_items = sector_items.join(F.broadcast(centroids), "sector")
    sector_top_items = top_n(
        sector_items,
        ["sector"],
        [appeal(rank).desc(), "item_id"],
        max(GUESSED_ITEMS, 2 * n),
    )
    sector_top_items = materialize(sector_top_items.select("sector", *items.columns))
    # Collect each user's few seen candidates into an array, so candidates can be pruned before any shuffle.
    seen_candidates = (
        _filter_seen_pairs(seen, sector_top_items, "item_id")
        .groupBy("user_id")
        .agg(F.expr("collect_list(item_id) AS known"))
    )
    candidates = sector_users.join(seen_candidates, "user_id", "left").join(
        F.broadcast(sector_top_items), "sector"
    )
    cutoffs = materialize(
        get_cutoffs(
            candidates.filter("known IS NULL OR NOT array_contains(known, item_id)")
        )
    )

    # Fall back to the highest-bias items for users with too few unseen candidates in their sector.
    fallback_users = users.join(cutoffs, "user_id", "left_anti")
    if fallback_users.isEmpty():
        return cutoffs
    seen = materialize(_filter_seen_pairs(seen, fallback_users, "user_id"))
    users_with_counts = fallback_users.join(
        seen.groupBy("user_id").agg(F.expr("count(*) AS n_seen")), "user_id"
    )
    return cutoffs.union(
        get_cutoffs(
            top_n_unseen(
                users_with_counts, items, [F.desc("item_bias"), "item_id"], seen, n
            )
        )
    )


def _space_filling_curve_index(users: DataFrame, rank: int) -> Column:
    """Interleave the bits of a user's coordinates, after mapping each roughly uniformly onto [0, 1].

    The bits are decoded as a Gray code, so that a step along the curve changes only one coordinate.
    """
    rms = (
        users.selectExpr(
            f"sqrt(avg({_dot_product_sql('user_vector', 'user_vector', rank)}) / {rank})"
        ).first()[0]
        or 1.0
    )
    scaled_coordinate = f"0.5D + atan(user_vector[bit % {rank}] / {rms}D) / pi()"
    digit = f"floor(({scaled_coordinate}) * pow(2, bit DIV {rank} + 1))"
    return F.expr(
        f"aggregate(sequence(0, {CURVE_BITS - 1}), 0L, (code, bit) -> 2 * code + (code + {digit}) % 2)"
    )


def _build_user_groups(
    indexed_users: DataFrame, sizes: list[int], rank: int
) -> DataFrame:
    """Group every `size` consecutive users by `position`, with the bounding box (`low`, `high`) of their vectors.

    Cutoffs vary with the user vector roughly as the score of the group's mean cutoff item (`slope`) does. The
    linear lower bound `floor + dot(user_vector, slope)` is therefore much tighter than the minimum cutoff.
    """
    members = indexed_users.withColumn("size", F.explode(F.lit(sizes))).withColumn(
        "position", F.expr("position DIV size")
    )
    keys = ["size", "position"]
    slopes = members.groupBy(keys).agg(
        _aggregate_by_axis(F.avg, "last_vector", rank).alias("slope")
    )
    return (
        skew_join(members, slopes, keys)
        .groupBy(*keys, "slope")
        .agg(
            _aggregate_by_axis(F.min, "user_vector", rank).alias("low"),
            _aggregate_by_axis(F.max, "user_vector", rank).alias("high"),
            F.expr(
                f"min(last_score - {_dot_product_sql('user_vector', 'slope', rank)}) AS floor"
            ),
            F.expr("max(last_id) AS last_id"),
        )
    )


def _max_margin_over_cutoff(rank: int) -> Column:
    """Return an upper bound on how far an item's score can exceed the cutoff of any user in a group."""
    deltas = (f"(item_vector[{axis}] - slope[{axis}])" for axis in range(rank))
    axis_bounds = (
        f"greatest(low[{axis}] * {delta}, high[{axis}] * {delta})"
        for axis, delta in enumerate(deltas)
    )
    return F.expr(f"item_bias - floor + {' + '.join(axis_bounds)}")


def _offer(reached: DataFrame, children: DataFrame) -> DataFrame:
    """Join each candidate item to the `GROUP_FAN_OUT` children of its current group."""
    return skew_join(
        reached,
        children.selectExpr("*", f"position DIV {GROUP_FAN_OUT} AS parent"),
        "parent",
    )


def _aggregate_by_axis(
    agg_func: Callable[[Column], Column], vector_col: str, rank: int
) -> Column:
    return F.array(
        *(
            F.coalesce(agg_func(F.col(vector_col)[axis]), F.lit(0.0))
            for axis in range(rank)
        )
    )


def _dot_product_sql(left: str, right: str, rank: int) -> str:
    return (
        f"({' + '.join(f'{left}[{axis}] * {right}[{axis}]' for axis in range(rank))})"
    )
