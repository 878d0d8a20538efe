"""An inverted index of unit vectors, laid out so that a search can skip nearly all of a long posting list.

Items are ordered by ascending frequency. Two users only need to be matched on their first common item: any other
common items are more frequent, and contribute at most the product of the two suffix norms. This is the L2AP
bound (Anastasiu and Karypis, 2014). It needs no special handling of hot items, and prunes most on the longest lists.
Opposite-sign weights can only lower a cosine, so an item counts as common here only if the signs agree.

If the first common item has a long posting list, users are matched on the much shorter list keyed by their first two
common items instead. The long list is then only needed for pairs with no other common item, and is sorted by weight.

A posting is one user's row in the list keyed by `item_id` and `second_id`, which are equal for a single-item list:

    weight, second   the user's weights for the two items
    rest, peak       the norm and the maximum absolute weight of the suffix (the user's more frequent items)
    marks_<n>        a bit signature hashed from each suffix item and its sign; `clashes` counts hash collisions
    is_paired        whether the user also appears in the item-pair lists for this item
    cell             0 for the head of the list, else a bucket of postings with similar signs, strength and suffix norm
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.similarity.limits import Limits
from kindred.plans.joins import skew_join, materialize_join_side
from kindred.plans.ranking import top_n
from kindred.plans.scratch import materialize

POSTING_LIST_KEYS = ["item_id", "second_id"]
SIGNED_POSTING_LIST_KEYS = [*POSTING_LIST_KEYS, "sign", "second_sign"]

SIGNATURE_COLUMNS = ["marks_0", "marks_1", "marks_2", "marks_3"]

# Strengths are quantized to this many levels so that floating-point error does not decide the order of ties.
QUANTIZATION_LEVELS = 1_000_000

# Cells are finer-grained at high strengths, since that is where searches terminate.
CELL_ID_SQL = """CAST(1 + 24 * (8 * floor(-8 * ln(1 - 0.999 * strength)) + ceil(6 * rest))
               + 12 * int(is_paired) + 3 * (sign + 1) + second_sign + 1 AS INT)"""


@dataclass(frozen=True)
class NormIndex:
    """Holds the indexed `entries`, per-item rater counts (`audiences`), `postings` and per-cell bounds (`cells`)."""

    entries: DataFrame
    audiences: DataFrame
    postings: DataFrame
    cells: DataFrame

    @classmethod
    def build(cls, entries: DataFrame, k: int) -> "NormIndex":
        """Index materialized entries with `weight` and `n_items`. Supports any search; fastest up to `k` neighbours."""
        rater_counts = materialize(
            entries.filter("weight != 0")
            .groupBy("item_id")
            .agg(F.expr("count(*) AS n_raters"))
        )
        postings = build_postings(rank_entries(entries, rater_counts))
        quantized = (
            with_signs(postings)
            .selectExpr("*", "sqrt(weight * weight + second * second) AS strength")
            .selectExpr(
                "*", f"CAST(rint(strength * {QUANTIZATION_LEVELS}) AS INT) AS grade"
            )
        )

        head_size = max(2 * k + 2, Limits.of(entries.sparkSession).long_raters // 4)
        heads = top_n(
            quantized.select(*SIGNED_POSTING_LIST_KEYS, "grade", "user_id"),
            SIGNED_POSTING_LIST_KEYS,
            [F.desc("grade"), "user_id"],
            head_size,
        )
        head_cutoffs = heads.filter(f"rank = {head_size}").selectExpr(
            *SIGNED_POSTING_LIST_KEYS, "grade AS end_grade", "user_id AS end_id"
        )
        is_tail = "grade < end_grade OR (grade = end_grade AND user_id > end_id)"
        bucketed = skew_join(
            quantized,
            materialize_join_side(head_cutoffs),
            SIGNED_POSTING_LIST_KEYS,
            "left",
        )
        bucketed = bucketed.withColumn(
            "cell", F.expr(f"if({is_tail}, {CELL_ID_SQL}, 0)")
        )
        return cls(
            entries,
            rater_counts,
            bucketed.select(*postings.columns, "cell"),
            materialize(_compute_cell_bounds(bucketed)),
        )


def rank_entries(entries: DataFrame, rater_counts: DataFrame) -> DataFrame:
    """Materialize the nonzero entries for indexed items, adding each entry's suffix norm, maximum and signature."""
    limits = Limits.of(entries.sparkSession)
    is_paired = f"n_raters > {limits.long_raters} AND n_items <= {limits.paired_items} AS is_paired"
    matched_entries = skew_join(
        entries.filter("weight != 0"), rater_counts, "item_id"
    ).selectExpr("user_id", "item_id", "weight", "n_items", "n_raters", is_paired)
    suffix_window = """OVER (PARTITION BY user_id ORDER BY n_raters DESC, item_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    bit_index_sql = f"CAST(pmod(xxhash64(item_id, weight > 0), {64 * len(SIGNATURE_COLUMNS)}) AS INT)"
    signature_exprs = (
        f"nvl(bit_or(if({bit_index_sql} DIV 64 = {word}, shiftleft(1L, {bit_index_sql} % 64), 0L)) {suffix_window}, 0L) AS {name}"
        for word, name in enumerate(SIGNATURE_COLUMNS)
    )
    is_sortable = f"n_items <= {max(limits.block_ratings, limits.paired_items)}"
    ranked = matched_entries.filter(is_sortable).selectExpr(
        "*",
        f"sqrt(nvl(sum(weight * weight) {suffix_window}, 0D)) AS rest",
        f"nvl(max(abs(weight)) {suffix_window}, 0D) AS peak",
        *signature_exprs,
        f"count(*) {suffix_window} AS n_after",
    )
    # Users with too many entries to sort in one task get conservative bounds that always hold.
    fallback_bounds = [
        "1D",
        "1D",
        *("-1L" for _ in SIGNATURE_COLUMNS),
        f"n_items + {64 * len(SIGNATURE_COLUMNS)}",
    ]
    unsorted = matched_entries.filter(f"NOT {is_sortable}").selectExpr(
        "*", *fallback_bounds
    )
    collisions_sql = " - ".join(
        ["n_after", *(f"bit_count({name})" for name in SIGNATURE_COLUMNS)]
    )
    return materialize(
        ranked.union(unsorted).selectExpr(
            "* EXCEPT (n_raters)", f"{collisions_sql} AS clashes"
        )
    )


def build_postings(ranked_entries: DataFrame, *extra_user_columns: str) -> DataFrame:
    """Build a single-item posting per entry and, for paired entries, an item-pair posting per more frequent item."""
    user_columns = ["user_id", "n_items", *extra_user_columns]
    suffix_columns = ["rest", "peak", *SIGNATURE_COLUMNS, "clashes"]
    single_entries = ranked_entries.selectExpr(
        "*", "item_id AS second_id", "0D AS second"
    )
    single_postings = single_entries.select(
        *POSTING_LIST_KEYS,
        *user_columns,
        "weight",
        "second",
        *suffix_columns,
        "is_paired",
    )
    paired_entries = ranked_entries.filter("is_paired")
    second_items = paired_entries.selectExpr(
        "user_id",
        "n_after AS place",
        "item_id AS second_id",
        "weight AS second",
        *suffix_columns,
    )
    # Postings far outnumber entries, so generate them after a shuffle that distributes the work across all cores.
    pair_postings = (
        paired_entries.drop(*suffix_columns)
        .join(second_items.hint("merge"), "user_id")
        .filter("place < n_after")
    )
    return single_postings.union(
        pair_postings.withColumn("is_paired", F.lit(False)).select(
            single_postings.columns
        )
    )


def with_signs(postings: DataFrame) -> DataFrame:
    """Add the `sign` and `second_sign` columns used in `SIGNED_POSTING_LIST_KEYS`."""
    return postings.selectExpr(
        "*", "int(signum(weight)) AS sign", "int(signum(second)) AS second_sign"
    )


def _compute_cell_bounds(postings: DataFrame) -> DataFrame:
    """Return each tail cell's maximum strength, suffix norm and grade, and the lowest user id with that grade."""
    cell_keys = [*SIGNED_POSTING_LIST_KEYS, "cell", "is_paired"]
    return (
        postings.filter("cell > 0")
        .groupBy(cell_keys)
        .agg(
            F.expr("max(strength) AS strongest"),
            F.expr("max(rest) AS longest_rest"),
            F.expr("max(grade) AS top_grade"),
            # Pack grade and user id into one decimal sort key; a struct would prevent hash aggregation.
            F.expr(f"min_by(user_id, user_id - grade * {2**64}BD) AS first_id"),
        )
    )
