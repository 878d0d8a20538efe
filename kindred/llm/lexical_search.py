"""Exact top-k search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

All queries scan their posting lists together, one tier per round, in descending impact order. Each document
seen so far has two score bounds. `lower` is the score accumulated from the postings already read. `upper` adds
the maximum remaining contribution of every list in which the document has not yet appeared.

A query is open while an unseen document could still enter its top k. Once it is closed, further postings only
tighten the bounds of existing candidates, so the long lists of frequent terms add no new ones. A candidate is
pruned when its upper bound ranks below the k-th result after tie-breaking. The search ends when every query is
closed and the bounds of every remaining candidate have converged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.documents import text_column
from kindred.llm.lexical_index import Bm25, LexicalIndex, count_terms
from kindred.plans.joins import skew_join, materialize_join_side, union_all
from kindred.plans.ranking import top_n
from kindred.plans.scratch import iterate, materialize_with_cleanup, write_scratch

CANDIDATE_COLUMNS = ["item_id", "doc", "doc_id"]

LIST_BYTES = "8 * size(ceilings)"


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index over all `docs`, restricted to the query terms, and run `search_index` on it.

    Null or empty documents have no terms, never match and are excluded from corpus statistics. Texts are never
    truncated. Each row is a separate document, so duplicate rows produce separate results. Only the `doc_id`
    and `text` columns are read. An empty corpus returns no rows.
    """
    spark = docs.sparkSession

    def build_and_search() -> DataFrame:
        index_path = write_scratch(
            spark,
            lambda path: LexicalIndex.build(
                docs, path, bm25, _count_query_terms(queries)
            ),
        )
        return search_index(LexicalIndex.load(spark, index_path), queries, k)

    return materialize_with_cleanup(spark, build_and_search)


def search_index(index: LexicalIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` documents with a positive `score` for each query `item_id`, with a 1-based `rank`.

    Terms are weighted by their frequency in the query `text`. Ties are broken by ascending `doc_id`, nulls first.
    Queries with a null ID or no terms return no rows. Identical queries are deduplicated, and different texts
    with the same ID are combined into one query.
    """
    if k < 1:
        raise ValueError("A search needs at least one place")
    search = TieredSearch(index, queries, k)
    top_k = _top_k_candidates(iterate(search.first_round(), search.next_round), k)
    return top_k.selectExpr(
        "item_id", "CAST(rank AS INT) AS rank", "doc_id", "lower AS score"
    )


class TieredSearch:
    """An iterative search that reads one tier per round. Candidates are materialized between rounds.

    Besides `lower`, a candidate has a `seen_<t>` column for every unread tier: the weighted sum of that tier's
    ceilings over the lists in which it has appeared. This is enough to compute its upper bound, regardless of
    query length. `floor` is the query's k-th score from the previous round, a threshold that never decreases.
    """

    def __init__(self, index: LexicalIndex, queries: DataFrame, k: int):
        self.index, self.k = index, k
        query_terms = skew_join(
            _count_query_terms(queries), index.terms.filter("idf > 0"), "term"
        )
        self.lists = materialize_join_side(
            query_terms.selectExpr(
                "item_id", "term_id", "tf * idf AS weight", "ceilings"
            ),
            LIST_BYTES,
        )
        self.n_tiers = len((index.terms.select("ceilings").first() or [[0]])[0])
        self.n_read = 0

    def first_round(self) -> DataFrame:
        return self._advanced(
            [
                skew_join(self._next_tier(), self.lists, "term_id").withColumn(
                    "floor", F.lit(0)
                )
            ]
        )

    def next_round(self, candidates: DataFrame) -> DataFrame | None:
        """Read the next tier and return the updated candidates, or None if the search has converged."""
        if self.n_read == self.n_tiers:
            return None
        thresholds = materialize_join_side(self._standings(candidates))
        remaining = (
            skew_join(candidates.drop("floor"), thresholds, "item_id")
            .withColumn("upper", F.expr(f"lower + unseen - seen_{self.n_read}"))
            .filter(
                "upper > floor OR (upper = floor AND struct(doc_id, doc) <= last_doc)"
            )
        )
        open_queries = thresholds.filter("is_open").select("item_id", "floor")
        postings = self._next_tier()
        match_dfs = []
        if not open_queries.isEmpty():
            open_query_terms = materialize_join_side(
                self.lists.join(open_queries, "item_id"), LIST_BYTES
            )
            match_dfs.append(skew_join(postings, open_query_terms, "term_id"))
        unresolved = materialize_join_side(
            remaining.filter("NOT is_open AND upper > lower").select(
                "item_id", "doc", "floor"
            )
        )
        if not unresolved.isEmpty():
            match_dfs.append(
                skew_join(
                    skew_join(postings, unresolved, "doc"),
                    self.lists,
                    ["item_id", "term_id"],
                )
            )
        return self._advanced(match_dfs, remaining) if match_dfs else None

    def _next_tier(self) -> DataFrame:
        return self.index.postings.filter(f"tier = {self.n_read}")

    def _advanced(
        self, match_dfs: list[DataFrame], *candidate_dfs: DataFrame
    ) -> DataFrame:
        """Merge the next tier's postings, already joined to their query terms, into the existing candidates."""
        self.n_read += 1
        score_cols = {
            "lower": "impact",
            **{
                f"seen_{tier}": f"ceilings[{tier}]"
                for tier in range(self.n_read, self.n_tiers)
            },
        }
        weighted_exprs = [
            f"weight * {expr} AS {name}" for name, expr in score_cols.items()
        ]
        dfs = [
            df.selectExpr(*CANDIDATE_COLUMNS, "floor", *weighted_exprs)
            for df in match_dfs
        ]
        dfs += [
            df.select(*CANDIDATE_COLUMNS, "floor", *score_cols) for df in candidate_dfs
        ]
        return (
            union_all(dfs)
            .groupBy(*CANDIDATE_COLUMNS, "floor")
            .agg(*(F.sum(name).alias(name) for name in score_cols))
        )

    def _standings(self, candidates: DataFrame) -> DataFrame:
        """Return each query's k-th result, the upper bound on the score of `unseen` documents, and `is_open`."""
        kth_results = _top_k_candidates(candidates, self.k).filter(f"rank = {self.k}")
        unseen_bounds = self.lists.groupBy("item_id").agg(
            F.expr(f"sum(weight * ceilings[{self.n_read}]) AS unseen")
        )
        return (
            unseen_bounds.join(kth_results, "item_id", "left")
            .selectExpr(
                "item_id",
                "unseen",
                "nvl(lower, 0) AS floor",
                "struct(doc_id, doc) AS last_doc",
            )
            .selectExpr("*", "unseen > 0 AND unseen >= floor AS is_open")
        )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    eligible = candidates.filter("lower > 0 AND lower >= floor").select(
        *CANDIDATE_COLUMNS, "lower"
    )
    return top_n(eligible, ["item_id"], [F.desc("lower"), "doc_id", "doc"], k)


def _count_query_terms(queries: DataFrame) -> DataFrame:
    distinct_queries = (
        queries.select("item_id", text_column())
        .filter("item_id IS NOT NULL")
        .distinct()
    )
    return count_terms(distinct_queries)
