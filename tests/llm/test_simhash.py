import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from kindred.llm import queries, simhash
from kindred.llm.simhash import (
    SimHash,
    drop_simhash_duplicates,
    find_hamming_edges,
    find_simhash_groups,
)
from kindred.plans.scratch import materialize, measured
from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text: str | None, shingle_words: int) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in bit_columns
        ),
        2,
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    adjacency, labels = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def reference_components(
    ids: list[int], fingerprints: list[int], radius: int
) -> dict[int, int]:
    bits = np.array(fingerprints, np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    return connected_components(ids, [(ids[i], ids[j]) for i, j in near_pairs])


def reference_duplicate_groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1], shingle_words) for row in rows]
    labels = reference_components(list(range(len(rows))), fingerprints, 3)
    ids_by_label = defaultdict(list)
    for i, row in enumerate(rows):
        ids_by_label[labels[i]] += [] if row[0] is None else [row[0]]
    min_ids = [min(ids_by_label[labels[i]], default=None) for i in range(len(rows))]
    return [
        (row[0], f"{fp:016x}", min_id, row[0] == min_id)
        for row, fp, min_id in zip(rows, fingerprints, min_ids)
    ]


def generate_clustered_fingerprints(radius: int) -> list[int]:
    """Generate small clusters with Hamming distances around the radius, plus one dense cluster.

    The dense cluster varies in only twelve bits, nine of which are adjacent.
    """
    rng = np.random.default_rng(radius)
    centers = [0, 2**64 - 1, *rng.integers(0, 2**64, 150, np.uint64).tolist()]

    def flip_bits(center: int, bits: list[int], n: int) -> int:
        return center ^ sum(
            1 << bit for bit in rng.choice(bits, n, replace=False).tolist()
        )

    clusters = [
        flip_bits(center, list(range(64)), n)
        for center in centers
        for n in (0, radius, radius + 1)
    ]
    varying_bits = [*range(9), 31, 32, 63]
    return list(
        {
            *clusters,
            *(flip_bits(centers[2], varying_bits, rng.integers(13)) for _ in range(40)),
        }
    )


@pytest.mark.parametrize(
    ("radius", "cell_size"), [(0, 256), (1, 1), (3, 256), (3, 3), (4, 12)]
)
def test_connected_components_match_brute_force(spark, radius, cell_size):
    fingerprints = generate_clustered_fingerprints(radius)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = materialize(spark.createDataFrame(pa.table({"fingerprint": signed})))
    edges = find_hamming_edges(
        nodes_df, SimHash(radius=radius, cell_size=cell_size)
    ).collect()
    assert connected_components(signed, edges) == reference_components(
        signed, fingerprints, radius
    )


def test_shared_prefix_does_not_cause_quadratic_edge_count(spark):
    fingerprints = [
        0x1234ABCD << 32 | low
        for low in np.random.default_rng(0).choice(2**22, 4000, replace=False).tolist()
    ]
    nodes_df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    edges = find_hamming_edges(nodes_df, SimHash()).collect()
    assert connected_components(fingerprints, edges) == reference_components(
        fingerprints, fingerprints, 3
    )
    assert len(edges) < 10 * len(fingerprints)


def test_segments_and_variants_are_not_broadcast(spark, monkeypatch, capsys):
    def explain_and_measure(df, *aggregates):
        df.explain()
        return measured(df, *aggregates)

    monkeypatch.setattr(simhash, "measured", explain_and_measure)
    find_hamming_edges(
        materialize(spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")),
        SimHash(),
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_edge_case_rows_and_edit_chains_match_brute_force(spark):
    chain = [generate_text(7, 900)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    rows = [
        *make_edge_case_rows(),
        *enumerate(chain, 1000),
        (None, chain[0].upper()),
        (2000, "b a " * 60_001),
        (2001, "x y z x"),
    ]
    expected = reference_duplicate_groups(rows, 3)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_rows(
        find_simhash_groups(create_documents_df(spark, rows), SimHash(shingle_words=3)),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (5, generate_text(0, 400)),
        (3, generate_text(0, 400).upper()),
        (3, generate_text(0, 400).upper()),
        (9, "solo"),
        (7, ""),
        (8, None),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:5])


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(create_documents_df(spark, [])).isEmpty()


def test_corpus_groups_match_brute_force(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        queries.fingerprint_groups(spark, sample_dir),
        reference_duplicate_groups(rows, 3),
    )
