import math
import random
import re
from collections import Counter

import pytest

from kindred.llm import queries, queries_sql
from kindred.llm.lexical_index import Bm25, LexicalIndex
from kindred.llm.lexical_search import TieredSearch, ranked_search, search_index
from kindred.plans.scratch import iterate
from tests.compare import assert_rows, assert_same_table, run_duckdb_query
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_clashing_columns,
)
from tests.sample_data import create_df


def items(spark, rows):
    return add_clashing_columns(create_df(spark, rows, "item_id long, text string"))


def terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force_bm25(
    rows: list[tuple], query_rows: list[tuple], k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    """Score every document against every query with BM25 and return the top k matches per query."""
    doc_term_freqs = [(row[0], doc_tf) for row in rows if (doc_tf := terms(row[1]))]
    n_docs = len(doc_term_freqs)
    total_terms = sum(doc_tf.total() for _, doc_tf in doc_term_freqs)
    doc_freqs = Counter(term for _, doc_tf in doc_term_freqs for term in doc_tf)

    def score(query_tf: Counter, doc_tf: Counter) -> int:
        norm = 100 - b + b * doc_tf.total() * n_docs // total_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_tf & doc_tf
        }
        return sum(
            query_tf[t] * idf * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + k1 * norm))
            for t, idf in idfs.items()
        )

    results = []
    for item_id, text in query_rows:
        query_tf = terms(text)
        scored = sorted(
            (-score(query_tf, doc_tf), doc_id is not None, doc_id)
            for doc_id, doc_tf in doc_term_freqs
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return results


def generate_zipf_text(seed: int, n_words: int) -> str:
    ranks = range(1, 200)
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [1 / rank for rank in ranks], k=n_words
        )
    )


def test_edge_case_documents_and_queries_match_brute_force(spark):
    rows = make_edge_case_rows() + [(None, generate_text(4, 60))]
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(4, 60)),
        (51, generate_text(9, 5000)),
        (52, "unheard-of"),
    ]
    queries_df = items(
        spark, [*query_rows, query_rows[-2], (None, "one"), (53, "one"), (53, "two")]
    )
    results_df = ranked_search(
        create_documents_df(spark, rows), queries_df, 2, Bm25(first_depth=1)
    )
    assert_rows(results_df, brute_force_bm25(rows, [*query_rows, (53, "one two")], 2))


def test_saved_index_breaks_ties_between_duplicates_across_tiers(spark, tmp_path):
    rows = [
        (
            7919 * n % 1000,
            generate_zipf_text(n if n % 3 else 0, 1 + n % 3 * (n % 40) + 5),
        )
        for n in range(600)
    ]
    query_rows = [(n, generate_zipf_text(-n, 1 + n % 9)) for n in range(40)] + [
        (40, rows[0][1])
    ]
    LexicalIndex.build(
        create_documents_df(spark, rows),
        str(tmp_path),
        Bm25(k1_tenths=9, b_percent=75, first_depth=8),
    )
    index = LexicalIndex.load(spark, str(tmp_path))
    assert index.postings.select("tier").distinct().count() == 4
    for k in (1, 30):
        assert_rows(
            search_index(index, items(spark, query_rows), k),
            brute_force_bm25(rows, query_rows, k, 9, 75),
        )


def test_search_terminates_early_once_ranks_and_scores_are_final(spark, tmp_path):
    rows = [(n, f"common filler{n} " + "padding " * (n % 7)) for n in range(500)]
    rows += [(500 + n, "other") for n in range(500)] + [
        (1000 + n, "rare common common common") for n in range(3)
    ]
    index = LexicalIndex.build(
        create_documents_df(spark, rows), str(tmp_path), Bm25(first_depth=4)
    )
    search = TieredSearch(index, items(spark, [(0, "rare common")]), k=3)
    candidates_df = iterate(search.first_round(), search.next_round)
    assert (search.n_read, search.n_tiers, candidates_df.count()) == (1, 4, 3)


def test_search_scans_remaining_tiers_for_exact_scores_without_adding_candidates(
    spark, tmp_path
):
    rows = [(n, "common " * (1 + n % 5) + "padding " * (n % 7)) for n in range(500)]
    rows += [(500 + n, "other") for n in range(500)] + [
        (1000, "rare"),
        (1001, "rare common " + "padding " * 30),
    ]
    index = LexicalIndex.build(
        create_documents_df(spark, rows), str(tmp_path), Bm25(first_depth=4)
    )
    search = TieredSearch(index, items(spark, [(0, "rare common")]), k=2)
    candidates_df = iterate(search.first_round(), search.next_round)
    assert search.n_read == search.n_tiers
    assert_rows(
        candidates_df.select("doc_id", "lower"),
        [row[2:] for row in brute_force_bm25(rows, [(0, "rare common")], 2)],
    )


def test_empty_documents_or_queries_return_no_results(spark):
    assert ranked_search(
        create_documents_df(spark, []), items(spark, [(1, "one")]), 5
    ).isEmpty()
    assert ranked_search(
        create_documents_df(spark, [(1, "one")]), items(spark, []), 5
    ).isEmpty()


def test_rejects_invalid_bm25_parameters():
    with pytest.raises(ValueError, match="percent"):
        Bm25(b_percent=101)


def test_corpus_search_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries_sql.BENCHMARK_MATCHES)
    assert_same_table(queries.benchmark_matches(spark, sample_dir).toArrow(), expected)
