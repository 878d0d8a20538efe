"""End-to-end CLI test. The toxic words are synthetic."""

from kindred.llm.__main__ import main
from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    reference_token_ids,
    generate_text,
    vocabulary_path,
)


def test_trains_toxicity_model_then_filters_and_packs_documents(spark, tmp_path):
    rows = [
        (seed, generate_text(seed, 40) + " grumpkin" * (seed % 3 == 0))
        for seed in range(90)
    ]
    raw_dir, model_dir, clean_dir, packed_dir = (
        str(tmp_path / name) for name in ("raw", "model", "clean", "packed")
    )
    create_documents_df(spark, rows).selectExpr(
        "*", "int(doc_id % 3 = 0) AS toxic"
    ).coalesce(1).write.parquet(raw_dir)

    main(
        [
            "learn-toxicity",
            "--input",
            raw_dir,
            "--labels",
            raw_dir,
            "--output",
            model_dir,
        ]
    )
    main(
        [
            "filter-toxic",
            "--input",
            raw_dir,
            "--model",
            model_dir,
            "--output",
            clean_dir,
        ]
    )
    main(
        [
            "pack",
            "--input",
            clean_dir,
            "--tokenizer",
            vocabulary_path(),
            "--end-id",
            "2",
            "--output",
            packed_dir,
        ]
    )
    expected = [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text in rows
        if doc_id % 3
    ]
    assert_rows(
        spark.read.parquet(packed_dir).groupBy("doc_id").sum("length"), expected
    )
