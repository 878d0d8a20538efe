"""Tests for spelling variant detection. All misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from kindred.llm import queries, spelling
from kindred.llm.spelling import (
    SpellingRules,
    find_one_edit_pairs,
    find_spelling_variants,
    extract_word_occurrences,
)
from kindred.plans.scratch import materialize
from tests.compare import assert_rows
from tests.llm.samples import create_documents_df, make_edge_case_rows
from tests.sample_data import create_df


def brute_force_variants(
    texts: list[str | None], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    """Find spelling variants by enumerating every single-character edit of every word."""
    tokens = (
        token.encode().lower().decode()
        for text in texts
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        edits = (
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for char in letters
            for skip in (0, 1)
        )
        neighbors[word] = {edit for edit in edits if edit in counts} - {word}
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=word,
        )
        corrections[word] = best if counts[best] >= 5 * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def find_variants(spark, texts, rules=SpellingRules()):
    return find_spelling_variants(
        extract_word_occurrences(create_documents_df(spark, list(enumerate(texts)))),
        rules,
    )


def test_resolves_correction_chain_with_tied_counts(spark, without_python):
    counts = {
        "Receive": 625,
        "receivé": 625,
        "receve": 125,
        "recave": 25,
        "recaves": 5,
        "recove": 26,
        "reciive": 5,
    }
    texts = [f"{word}, " * n for word, n in counts.items()] + [
        "receiv " * 4,
        "recev " * 900,
    ]
    expected = [
        ("receive", None, "receive", 625, 3, None),
        ("receivé", None, "receivé", 625, 1, None),
        ("receve", "receive", "receive", 125, 3, 625),
        ("reciive", "receive", "receive", 5, 1, 625),
        ("recave", "receve", "receive", 25, 3, 125),
        ("recaves", "recave", "receive", 5, 1, 25),
        ("recove", None, "recove", 26, 2, None),
    ]
    assert_rows(find_variants(spark, texts), expected)
    assert_rows(
        find_variants(spark, texts + ["receiv"]).filter("word = 'receiv'"),
        [("receiv", *["receive"] * 2, 5, 2, 625)],
    )


@pytest.mark.parametrize("bucket_size", [1, 32])
def test_dense_mixed_length_vocabulary_matches_brute_force(spark, bucket_size):
    rng = random.Random(0)
    words = {"".join(rng.choices("abÉ×", k=rng.randint(1, 7))) for _ in range(1500)}
    texts = [
        f"{word} un{word}ing " * rng.choice([1, 1, 5, 25, 125])
        for word in sorted(words)
    ]
    rules = SpellingRules(min_length=1, min_count=1, bucket_size=bucket_size)
    assert_rows(find_variants(spark, texts, rules), brute_force_variants(texts, 1, 1))


def test_shared_prefix_does_not_cause_quadratic_candidate_count(spark, monkeypatch):
    candidate_counts = []
    original_verify = spelling._verified

    def count_and_verify(members):
        bucket_counts_df = (
            members.groupBy("bucket")
            .pivot("is_chunked", [True, False])
            .count()
            .toDF("bucket", "chunks", "grams")
        )
        candidate_counts.append(
            bucket_counts_df.selectExpr("nvl(sum(chunks * grams), 0)").first()[0]
        )
        return original_verify(members)

    monkeypatch.setattr(spelling, "_verified", count_and_verify)
    rng = random.Random(0)
    words = sorted(
        {"prefixed" + "".join(rng.choices("abcdefgh", k=7)) for _ in range(5000)}
    )
    pairs_df = find_one_edit_pairs(
        materialize(
            create_df(spark, [(word, 1) for word in words], "word string, n long")
        ),
        32,
    )
    assert (
        0
        < 2 * pairs_df.count()
        == sum(row[4] for row in brute_force_variants(words, 1, 1))
    )
    assert sum(candidate_counts) < 60 * len(words)


def test_edge_case_rows_match_brute_force(spark):
    rows = (
        make_edge_case_rows()
        + [(None, "ab" * 2000 + "a " + "ÜNÏCÖDÉ Ünïcödé Ünïcöde " * 5)] * 5
    )
    result_df = find_spelling_variants(
        extract_word_occurrences(create_documents_df(spark, rows)),
        SpellingRules(min_length=7, min_count=1),
    )
    assert_rows(result_df, brute_force_variants([row[1] for row in rows], 7, 1))


def test_empty_input_returns_no_rows(spark):
    assert find_variants(spark, []).isEmpty()


def test_corpus_variants_match_brute_force(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    assert_rows(
        find_spelling_variants(extract_word_occurrences(docs)),
        brute_force_variants([row.text for row in docs.collect()]),
    )
