"""Exact cosine nearest-neighbour search over a `NormIndex`, in Spark SQL.

1. For each user, select the few seed candidates with the highest partial dot products from the posting list heads.
   Their exact similarities give a threshold, `floor`: a lower bound on the k-th neighbour's score.
2. Verify a posting only if its upper bound reaches the threshold. Beyond the heads, probe only the cells
   whose upper bounds reach it.

Thresholds rise as items gain raters, so a growing fraction of every posting list is skipped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import SCORE_DECIMALS
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.norm_index import (
    QUANTIZATION_LEVELS,
    POSTING_LIST_KEYS,
    SIGNATURE_COLUMNS,
    SIGNED_POSTING_LIST_KEYS,
    NormIndex,
    build_postings,
    rank_entries,
    with_signs,
)
from kindred.operators.similarity.tiles import SearchSpec, pair_similarity
from kindred.plans.joins import prefilter_by_keys, skew_join, spread_join, union_all
from kindred.plans.ranking import top_n
from kindred.plans.scratch import materialize, measured

# Number of seed candidates scored per requested neighbour to set the threshold.
SEEDS_PER_NEIGHBOR = 2

# The contribution of a posting list's items to the cosine of two users matched on that list.
PARTIAL_DOT_SQL = "weight * their_weight + second * their_second"

# Offsets from the threshold at which a bound can round to equal it or exceed it. Both allow for error in the bound.
TO_TIE = -0.501 * 10.0**-SCORE_DECIMALS
TO_WIN = 0.499 * 10.0**-SCORE_DECIMALS

CANDIDATE_COLUMNS = [
    "user_id",
    "their_user_id AS neighbor_id",
    "n_items <= their_n_items AS is_smaller",
]


class NormSearch:
    """Finds the top `k` positive cosine neighbours in the index for each user in the materialized `entries`.

    Self-pairs and neighbours whose `user_id` is in `without` are excluded. Set `are_few` when there are few query
    users and the index is stored in sorted tables, so that lookups are pushed down as file filters.
    """

    def __init__(
        self,
        index: NormIndex,
        entries: DataFrame,
        k: int,
        without: DataFrame | None = None,
        are_few: bool = False,
    ):
        self.index = index
        self.entries = entries
        self.search = SearchSpec("cosine", k)
        self.without, self.are_few = without, are_few
        self.ranked = rank_entries(
            entries, self._needed(index.audiences, entries, ["item_id"])
        )
        query_items = self.ranked.selectExpr("item_id", "item_id AS second_id")
        self.heads = with_signs(
            self._allowed(
                self._needed(
                    index.postings.filter("cell = 0"), query_items, POSTING_LIST_KEYS
                )
            )
        )
        self.cells = self._needed(index.cells, query_items, POSTING_LIST_KEYS)

    def neighbors(self) -> DataFrame:
        """Run the search and return `user_id`, `neighbor_id`, `similarity`, `overlap` and `rank`."""
        kth_seeds = self._best_of(self._seeds()).filter(f"rank = {self.search.k}")
        query_postings = self._visitors(
            kth_seeds.selectExpr(
                "user_id", "similarity AS floor", "neighbor_id AS last_id"
            ),
            "rest",
        )
        candidates = [
            _filter_by_upper_bound(
                meet(query_postings, self.heads, SIGNED_POSTING_LIST_KEYS)
            )
        ]
        cell_probes, metrics = measured(
            _select_cells_to_probe(query_postings, self.cells), "count(*) AS n"
        )
        if metrics["n"]:
            candidates.append(_filter_by_upper_bound(self._in_cells(cell_probes)))
        return self._best_of(union_all(candidates).distinct())

    def _seeds(self) -> DataFrame:
        """Return each user's top candidates by `PARTIAL_DOT_SQL`. Single-item lists give a lower bound on the cutoff."""
        n_seeds = SEEDS_PER_NEIGHBOR * self.search.k
        sign_sql = "weight > 0 AS is_for"
        single_postings = self.heads.filter("item_id = second_id").selectExpr(
            "item_id", sign_sql, "weight AS pace"
        )
        # Take one extra posting, since a list head may contain the query user.
        cutoff_weights = top_n(
            single_postings, ["item_id", "is_for"], [F.abs("pace").desc()], n_seeds + 1
        ).filter(f"rank > {n_seeds}")
        with_cutoffs = skew_join(
            self.ranked.selectExpr("*", sign_sql), cutoff_weights, ["item_id", "is_for"]
        )
        query_postings = self._visitors(
            with_cutoffs.groupBy("user_id").agg(F.expr("max(weight * pace) AS floor")),
            "0",
        )
        matches = meet(query_postings, self.heads, SIGNED_POSTING_LIST_KEYS).filter(
            f"{PARTIAL_DOT_SQL} >= floor AND user_id != their_user_id"
        )
        scored = matches.groupBy(*map(F.expr, CANDIDATE_COLUMNS)).agg(
            F.expr(f"max({PARTIAL_DOT_SQL}) AS on_list")
        )
        return top_n(
            scored, ["user_id"], [F.desc("on_list"), "neighbor_id"], n_seeds
        ).drop("on_list", "rank")

    def _visitors(self, floors: DataFrame, suffix_norm_sql: str) -> DataFrame:
        """Return the query postings whose norm, including the suffix, can reach the user's threshold (default 0)."""
        query_entries = skew_join(
            self.ranked, materialize(floors), "user_id", "left"
        ).fillna(0.0, "floor")
        postings = with_signs(build_postings(query_entries, *floors.columns[1:]))
        return postings.filter(
            f"sqrt(weight * weight + second * second + {suffix_norm_sql} * {suffix_norm_sql}) > floor + {TO_TIE}"
        )

    def _in_cells(self, cell_probes: DataFrame) -> DataFrame:
        keys = [*POSTING_LIST_KEYS, "cell"]
        postings = self._allowed(
            self._needed(self.index.postings.filter("cell > 0"), cell_probes, keys)
        )
        postings = materialize(
            skew_join(postings, cell_probes.select(keys).distinct(), keys, "left_semi")
        )
        return meet(
            cell_probes,
            postings,
            keys,
            partial(
                spread_join, part_rows=Limits.of(cell_probes.sparkSession).part_raters
            ),
        )

    def _best_of(self, candidates: DataFrame) -> DataFrame:
        pairs = materialize(candidates)
        neighbor_entries = self._needed(
            self.index.entries, pairs.selectExpr("neighbor_id AS user_id"), ["user_id"]
        )
        return self.search.ranked(
            exact_scores(pairs, self.entries, neighbor_entries).filter("similarity > 0")
        )

    def _allowed(self, postings: DataFrame) -> DataFrame:
        if self.without is None:
            return postings
        return skew_join(
            postings, self.without.select("user_id"), "user_id", "left_anti"
        )

    def _needed(
        self, table: DataFrame, lookup_rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        for key in keys if self.are_few else ():
            table = prefilter_by_keys(table, lookup_rows, key)
        return table


def meet(
    own: DataFrame, theirs: DataFrame, keys: Sequence[str], join: Callable = skew_join
) -> DataFrame:
    """Join query postings to index postings or cells, renaming the index's non-key columns to `their_<name>`.

    A filter on the result is evaluated inside the join. Keep it short, or the JVM will not JIT-compile the loop.
    """
    prefixed_columns = (
        name if name in keys else f"their_{name}" for name in theirs.columns
    )
    return join(own, theirs.toDF(*prefixed_columns).hint("merge"), keys)


def exact_scores(pairs: DataFrame, own: DataFrame, theirs: DataFrame) -> DataFrame:
    """Compute `similarity` and `overlap` for materialized pairs, looking up the smaller vector's items in the other."""
    own = own.select("user_id", "item_id", "weight")
    theirs = theirs.selectExpr(
        "user_id AS neighbor_id", "item_id", "weight AS their_weight"
    )
    by_user_items = skew_join(
        skew_join(pairs.filter("is_smaller"), own, "user_id"),
        theirs,
        ["neighbor_id", "item_id"],
    )
    by_neighbor_items = skew_join(
        skew_join(pairs.filter("NOT is_smaller"), theirs, "neighbor_id"),
        own,
        ["user_id", "item_id"],
    )
    return (
        union_all([by_user_items, by_neighbor_items])
        .groupBy("user_id", "neighbor_id")
        .agg(F.expr("sum(weight * their_weight) AS dot"), F.expr("count(*) AS overlap"))
        .select(
            "user_id",
            "neighbor_id",
            pair_similarity("cosine").alias("similarity"),
            "overlap",
        )
    )


def _filter_by_upper_bound(matches: DataFrame) -> DataFrame:
    """Keep pairs whose upper bound reaches the threshold. Common signature bits plus collisions cap suffix overlap."""
    n_common_bits = " + ".join(
        f"bit_count({name} & their_{name})" for name in SIGNATURE_COLUMNS
    )
    suffix_bound = f"least(rest * their_rest, ({n_common_bits} + least(clashes, their_clashes)) * peak * their_peak)"
    upper_bound = (
        f"{PARTIAL_DOT_SQL} + if(is_paired AND their_is_paired, 0, {suffix_bound})"
    )
    return matches.filter(
        f"{upper_bound} > {_entry_threshold_sql('their_user_id')} AND user_id != their_user_id"
    ).selectExpr(*CANDIDATE_COLUMNS)


def _select_cells_to_probe(query_postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Select cells whose bound reaches the threshold. Cells that can only tie are pruned by id, whatever their size."""
    bound = "if(is_paired AND their_is_paired, 0, rest * their_longest_rest) + sqrt(weight * weight + second * second)"
    top_grade_qualifies = (
        f"{bound} * their_strongest > {_entry_threshold_sql('their_first_id')}"
    )
    lower_grade_qualifies = f"{bound} * (their_top_grade - 0.5D) * {1 / QUANTIZATION_LEVELS} > greatest(floor + {TO_TIE}, 0)"
    cell_probes = meet(query_postings, cells, SIGNED_POSTING_LIST_KEYS).filter(
        f"{top_grade_qualifies} OR {lower_grade_qualifies}"
    )
    return cell_probes.selectExpr(*query_postings.columns, "their_cell AS cell")


def _entry_threshold_sql(candidate_id: str) -> str:
    return f"floor + if({candidate_id} <= last_id, {TO_TIE}, {TO_WIN})"
