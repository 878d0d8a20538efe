"""Exact overlap statistics for all ordered user pairs, without materializing a row per pair.

The moments are computed from the item side. The sum of overlaps equals the sum of squared rater counts per item,
and the sum of squared overlaps equals the sum of squared co-rater counts per ordered item pair.

Counting overlapping pairs takes a union of posting lists. Long lists use bitmaps, 64 users at a time. Hot items are
handled separately: users with the same hot items form a class, and between two classes either all pairs share a
hot item or none do.

User pairs and item pairs are both aggregated inside the tiles of a `Grid`, each of which returns a single value.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.similarity.grid import Grid, choose_block_count
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.overlap_kernels import (
    partner_counts,
    squared_overlaps,
)
from kindred.operators.similarity.tiles import all_pairs_by_join
from kindred.operators.similarity.vectors import ItemSets
from kindred.plans.joins import skew_join, spread_join, materialize_join_side, union_all
from kindred.plans.scratch import materialize

# Maximum number of hot items in a class bitmask. Any further ones use bitmaps like regular items.
CLASS_BITS = 63


def overlap_moments(item_sets: ItemSets) -> DataFrame:
    """Return one row with `overlap_sum` and `square_sum`, including self-pairs."""
    spark = item_sets.entries.sparkSession
    # Above this item count, joining a user against all ratings is cheaper than enumerating their item pairs.
    max_items = min(isqrt(2 * item_sets.n_entries), Limits.of(spark).prolific_items)
    is_narrow = f"n_items <= {max_items}"
    count_exprs = F.expr("count(*) AS n_raters"), F.expr(
        f"count_if({is_narrow}) AS n_narrow"
    )
    item_counts = materialize(item_sets.entries.groupBy("item_id").agg(*count_exprs))
    partials = [
        item_counts.selectExpr(
            "pow(n_raters, 2) AS overlaps", "pow(n_narrow, 2) AS squares"
        )
    ]
    partials.append(
        _item_pair_squared_overlaps(
            item_sets.entries.filter(is_narrow), item_counts, item_sets.n_entries
        )
    )
    if item_sets.most_items > max_items:
        wide_pairs = all_pairs_by_join(
            item_sets.weights.filter(f"NOT {is_narrow}"), item_sets.weights
        )
        partials.append(
            wide_pairs.selectExpr(
                f"if(neighbor_{is_narrow}, 2, 1) * pow(overlap, 2) AS squares"
            )
        )
        partials.append(
            item_sets.users.filter(f"NOT {is_narrow}").selectExpr(
                "pow(n_items, 2) AS squares"
            )
        )
    return union_all(partials).selectExpr(
        "sum(overlaps) AS overlap_sum", "sum(squares) AS square_sum"
    )


def overlapping_pairs(item_sets: ItemSets) -> DataFrame:
    """Return one row with the number of `overlapping_pairs`, including self-pairs."""
    limits = Limits.of(item_sets.entries.sparkSession)
    hot_items = _find_hot_items(item_sets, limits.hit_raters)
    is_narrow = f"n_items <= {limits.block_ratings}"
    narrow_entries = item_sets.entries.filter(is_narrow).select(PAIR_KEYS)
    partials = [
        Grid.triangle(
            narrow_entries, choose_block_count(narrow_entries, item_sets.n_entries)
        ).run(partner_counts, "n_pairs long", hits=hot_items)
    ]
    if hot_items:
        item_bits_sql = ", ".join(
            f"{item}L, {1 << bit}L" for bit, item in enumerate(hot_items)
        )
        hot_item_users = narrow_entries.filter(
            F.col("item_id").isin(hot_items)
        ).groupBy("user_id")
        hot_item_users = materialize(
            hot_item_users.agg(
                F.expr(f"bit_or(map({item_bits_sql})[item_id]) AS class")
            ).select("class")
        )
        partials.append(_overlaps_on_hot_items(hot_item_users, limits.part_raters))
    if item_sets.most_items > limits.block_ratings:
        wide_pairs = all_pairs_by_join(
            item_sets.weights.filter(f"NOT {is_narrow}"), item_sets.weights
        )
        partials.append(
            wide_pairs.selectExpr(f"sum(if(neighbor_{is_narrow}, 2, 1)) AS n_pairs")
        )
        partials.append(
            item_sets.users.selectExpr(f"count_if(NOT {is_narrow}) AS n_pairs")
        )
    return union_all(partials).selectExpr("nvl(sum(n_pairs), 0) AS overlapping_pairs")


def _find_hot_items(item_sets: ItemSets, hit_raters: int) -> list[int]:
    if item_sets.n_users <= hit_raters:
        return []
    hot_items = (
        item_sets.entries.groupBy("item_id").count().filter(f"count > {hit_raters}")
    )
    return [
        row.item_id
        for row in hot_items.orderBy(F.desc("count"), "item_id").take(CLASS_BITS)
    ]


def _overlaps_on_hot_items(users: DataFrame, part_rows: int) -> DataFrame:
    """Count user pairs that share a hot item. Class pairs are deduplicated by keeping only their lowest common bit."""
    bits_sql = ", ".join(f"{1 << bit}L" for bit in range(CLASS_BITS))
    classes = (
        users.groupBy("class")
        .count()
        .selectExpr("*", f"explode(array({bits_sql})) AS bit")
        .filter("class & bit != 0")
    )
    class_pairs = spread_join(
        classes, classes.toDF("their_class", "their_count", "bit"), ["bit"], part_rows
    )
    return class_pairs.filter("class & their_class & (bit - 1) = 0").selectExpr(
        "sum(count * their_count) AS n_pairs"
    )


def _item_pair_squared_overlaps(
    entries: DataFrame, items: DataFrame, n_entries: int
) -> DataFrame:
    """Return partial sums of squared co-rater counts for distinct items. Items too wide for a block use a join."""
    transposed = entries.selectExpr("item_id AS user_id", "user_id AS item_id")
    is_wide = F.col("n_narrow") > Limits.of(entries.sparkSession).block_ratings
    wide_items = materialize_join_side(
        items.filter(is_wide).selectExpr("item_id AS user_id", "true AS is_wide")
    )
    partials = []
    if not wide_items.isEmpty():
        flagged = skew_join(transposed, wide_items, "user_id", "left").selectExpr(
            "*", "1D AS weight"
        )
        wide_pairs = all_pairs_by_join(flagged.filter("is_wide"), flagged, ["is_wide"])
        partials.append(
            wide_pairs.selectExpr(
                "if(neighbor_is_wide, 1, 2) * pow(overlap, 2) AS squares"
            )
        )
        transposed = flagged.filter("is_wide IS NULL").select(PAIR_KEYS)
    grid = Grid.triangle(transposed, choose_block_count(transposed, n_entries))
    return union_all([*partials, grid.run(squared_overlaps, "squares double")])
