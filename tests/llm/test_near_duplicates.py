import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm import near_duplicates as operator
from kindred.llm import queries, queries_sql
from kindred.llm.near_duplicates import drop_near_duplicates, near_duplicates
from kindred.llm.parities import parity, find_candidate_groups
from kindred.llm.sketches import SketchIndex, Resemblance, build_shingle_sets
from tests.compare import assert_rows, assert_same_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    run_sql,
)

TRIGRAM_CONFIG = Resemblance(shingle_words=3, threshold=0.85)


def shingles(text: str | None, size: int) -> set[tuple]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return (
        {tuple(words[pos : pos + size]) for pos in range(max(1, len(words) - size + 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows: list[tuple], config: Resemblance) -> list[tuple]:
    shingle_sets = [shingles(row[1], config.shingle_words) for row in rows]
    groups, threshold = list(range(len(rows))), Fraction(str(config.threshold))
    for i, j in combinations(range(len(rows)), 2):
        n_common = (
            len(shingle_sets[i] & shingle_sets[j]) if groups[i] != groups[j] else 0
        )
        if n_common and n_common >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_common
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_ids = [
        min(
            (
                row[0]
                for row, group in zip(rows, groups)
                if group == row_group and row[0] is not None
            ),
            default=None,
        )
        for row_group in groups
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def generate_templated_documents(n_docs: int) -> tuple[np.ndarray, list[tuple]]:
    """Generate documents from a 300-word template with 20 slots of 10 possible values each.

    Every tenth document copies some slot values from the previous one.
    """
    rng = np.random.default_rng(0)
    slot_values = rng.integers(10, size=(n_docs, 20))
    slot_values[1::10] = np.where(
        rng.random(slot_values[1::10].shape) < 0.55,
        slot_values[::10],
        slot_values[1::10],
    )
    texts = (
        [
            f"s{pos}c{slots[pos // 15]}" if pos % 15 == 7 else f"w{pos}"
            for pos in range(300)
        ]
        for slots in slot_values.tolist()
    )
    return slot_values, [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ]


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts sent to each round of exact comparisons."""
    counts = []
    original_link_tiles = operator._link_tiles

    def spy_link_tiles(members_df, *args):
        counts.append(members_df.count())
        return original_link_tiles(members_df, *args)

    monkeypatch.setattr(operator, "_link_tiles", spy_link_tiles)
    return counts


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashed_shingle_set_sizes_match_reference(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a b A B",
        "a b c d e f g",
    ]
    assert [len(hashes) for hashes in build_shingle_sets(pa.array(texts), size)] == [
        len(shingles(text, size)) for text in texts
    ]
    assert [
        len(hashes) for hashes in build_shingle_sets(pa.array(["", " "]), size)
    ] == [0, 0]


def test_sketches_have_no_false_negatives_at_threshold():
    rng = np.random.default_rng(0)
    for n_exclusive, n_common in [(3, 34), (6, 68), (30, 340), (300, 3400)] * 150:
        hashes = rng.integers(-(2**63), 2**63, 2 * n_exclusive + n_common)
        index = SketchIndex(
            [np.sort(hashes[n_exclusive:]), np.sort(hashes[:-n_exclusive])],
            TRIGRAM_CONFIG,
        )
        assert list(index.links(np.array([7, 9]), np.arange(2), np.ones(2, bool))) == [
            (7, 9)
        ]


def test_parity_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(0)
    for n_left_only, n_right_only, n_common in [
        (3, 3, 34),
        (0, 45, 255),
        (30, 30, 340),
        (0, 720, 4080),
        (90, 90, 300),
    ] * 50:
        hashes = rng.integers(-(2**63), 2**63, n_left_only + n_common + n_right_only)
        shingle_sets = [hashes[: n_left_only + n_common], hashes[n_left_only:]]
        distinct_ids = np.arange(2)
        groups = find_candidate_groups(
            list(map(parity, shingle_sets)),
            np.array(list(map(len, shingle_sets))),
            distinct_ids,
            distinct_ids,
            TRIGRAM_CONFIG,
        )
        assert (groups[0] == groups[1]) == (100 * n_common >= 85 * len(hashes))


def test_sketch_index_prunes_most_templated_pairs_before_exact_comparison(monkeypatch):
    (slot_values, rows), compared, original_are_near = (
        generate_templated_documents(2000),
        [],
        SketchIndex._are_near,
    )

    def spy_are_near(index, probe, candidates):
        compared.extend(candidates)
        return original_are_near(index, probe, candidates)

    monkeypatch.setattr(SketchIndex, "_are_near", spy_are_near)
    index = SketchIndex(
        build_shingle_sets(pa.array([text for _, text in rows]), 3), TRIGRAM_CONFIG
    )
    edges = set(index.links(np.arange(2000), np.arange(2000), np.ones(2000, bool)))
    assert edges == set(
        zip(
            *np.nonzero(
                np.triu((slot_values[:, None] != slot_values).sum(axis=2) <= 8, 1)
            )
        )
    )
    assert len(edges) <= len(compared) < 2 * len(edges)


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    rows = make_edge_case_rows() + [
        (50, None),
        (51, ""),
        (52, "ONE"),
        (53, " one\ntwo "),
        (55, "ÜNÏ"),
        (56, "ünï"),
    ]
    rows += [
        (60, make_numbered_words(0, 22)),
        (61, make_numbered_words(0, 19)),
        (62, make_numbered_words(100, 202)),
        (63, make_numbered_words(100, 186)),
    ]
    rows += [
        (500 - step, make_numbered_words(1000 + 6 * step, 1100 + 6 * step))
        for step in range(25)
    ]
    rows += [
        (70, replace_random_words(generate_text(1, 30_000), 1, 400)),
        (71, generate_text(3, 70).upper()),
        (None, generate_text(9, 30)),
    ]
    expected = brute_force_duplicate_groups(rows, TRIGRAM_CONFIG)
    assert {
        (61, 17, 60, False),
        (63, 84, 63, True),
        (500, 98, 476, False),
        (51, 0, 51, True),
    } <= set(expected)
    assert_rows(
        near_duplicates(create_documents_df(spark, rows), TRIGRAM_CONFIG), expected
    )


def test_large_clusters_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(operator, "PART_NODES", 4)
    monkeypatch.setattr(operator, "BLOCK_SHINGLES", 12_000)
    # Variants of one document on both sides of the similarity threshold, each with its own near-duplicate.
    base_text = generate_text(0, 200)
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 9) for seed in range(120)
    ]
    texts = [
        base_text,
        *variants,
        *(
            replace_random_words(text, 1000 + seed, 3)
            for seed, text in enumerate(variants)
        ),
    ]
    texts += [
        f"{base_text} {generate_text(2000 + seed, 15 + seed)}" for seed in range(60)
    ]
    rows = [(997 * i % 1009, text) for i, text in enumerate(texts + [base_text] * 150)]
    expected = brute_force_duplicate_groups(rows, TRIGRAM_CONFIG)
    assert 30 < sum(row[3] for row in expected) < 150
    assert_rows(
        near_duplicates(create_documents_df(spark, rows), TRIGRAM_CONFIG), expected
    )


def test_large_clusters_and_shared_templates_avoid_all_pairs_comparison(spark, shipped):
    cluster_rows = [
        (seed, replace_random_words(generate_text(0, 150), seed, 1))
        for seed in range(1500)
    ]
    templated_rows = [
        (
            seed,
            f"{generate_text(1, 120)} {make_numbered_words(30 * seed, 30 * seed + 16)}",
        )
        for seed in range(1500, 3000)
    ]
    deduplicated_df = (
        near_duplicates(
            create_documents_df(spark, cluster_rows + templated_rows), TRIGRAM_CONFIG
        )
        .filter("kept")
        .select("doc_id")
    )
    assert_rows(deduplicated_df, [(0,), *((seed,) for seed, _ in templated_rows)])
    assert shipped[0] < 10 * 3000 and sum(shipped[1:]) == 0


def test_only_similar_templated_documents_reach_full_text_comparison(spark, shipped):
    slot_values, rows = generate_templated_documents(2000)
    # Each slot appears in three of the 298 shingles, so near-duplicates differ in at most eight slots.
    min_ids = (
        ((slot_values[:, None] != slot_values).sum(axis=2) <= 8).argmax(axis=1).tolist()
    )
    expected = [
        (doc_id, 298, min_id, doc_id == min_id) for doc_id, min_id in enumerate(min_ids)
    ]
    assert 50 < sum(not row[3] for row in expected) < 200
    assert_rows(
        near_duplicates(create_documents_df(spark, rows), TRIGRAM_CONFIG), expected
    )
    assert shipped[0] < 28 * 2000 and 0 < shipped[1] < 2000 / 4


def test_keeps_one_row_per_group_with_all_columns(spark):
    base_text = generate_text(0, 300)
    rows = [
        (5, replace_random_words(base_text, 1, 2)),
        (3, base_text),
        (3, base_text),
        (9, base_text),
        (8, None),
    ]
    rows += [(None, generate_text(1, 50)), (7, generate_text(2, 50))]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_corpus_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_GROUPS,
        documents=queries.table(spark, sample_dir, "documents"),
    )
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )
