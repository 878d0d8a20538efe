"""End-to-end tests for the corpus pipeline. The toxic words are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from tests.sample_data import create_df


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    create_documents_df(spark, rows).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, toxic long").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_drops_toxic_low_quality_and_duplicate_documents_before_packing(
    spark, tmp_path
):
    clean = [
        (seed, generate_text(seed, 100 + seed)) for seed in range(100, 300)
    ] + make_edge_case_rows()[len(EDGE_CASE_TEXTS) : -1]
    toxic = [
        (
            seed,
            f"{generate_text(seed, 50)} grumpkin {generate_text(-seed, 50)} snollygob",
        )
        for seed in range(300, 340)
    ]
    low_quality = [
        (400, generate_text(400, 200).upper()),
        (401, generate_text(401, 30) * 5),
        (402, "$$$ ".join(generate_text(402, 99).split())),
    ]
    duplicates = [
        (500, clean[0][1]),
        (501, replace_random_words(clean[150][1], 0, 2)),
        make_edge_case_rows()[-1],
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 340, 2)]
    rows = (
        clean
        + toxic
        + low_quality
        + duplicates
        + make_edge_case_rows()[: len(EDGE_CASE_TEXTS)]
    )

    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels)
    ).collect()
    packed_tokens = Counter(
        (p.doc_id, p.start + pos, token)
        for p in pieces
        for pos, token in enumerate(unpack_token_ids(p.ids))
    )
    assert {piece.doc_id for piece in pieces} == {row[0] for row in clean}
    assert packed_tokens == Counter(
        (row[0], pos, token)
        for row in clean
        for pos, token in enumerate([*reference_token_ids(row[1]), 2])
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
