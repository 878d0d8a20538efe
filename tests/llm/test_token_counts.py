from collections import Counter

import pytest

from kindred.llm import queries
from kindred.llm.token_counts import (
    length_histogram,
    length_quantiles,
    suffix_sums,
    truncated_totals,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    vocabulary_path,
)

ROWS = make_edge_case_rows() + [
    (100 + seed, generate_text(seed, seed % 9)) for seed in range(84)
]


@pytest.fixture(scope="module")
def lengths():
    return sorted(len(reference_token_ids(row[1])) for row in ROWS)


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        create_documents_df(spark, ROWS).coalesce(3), vocabulary_path()
    )


def test_computes_suffix_sums_for_each_length(histogram, lengths, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = []
    for n in set(lengths):
        suffix = [length for length in lengths if length >= n]
        quantile = sum(length <= n for length in lengths) / len(lengths)
        truncated_total = sum(min(length, n) for length in lengths)
        expected.append(
            (
                n,
                lengths.count(n),
                len(suffix),
                sum(suffix),
                quantile,
                truncated_total,
                100,
                sum(lengths),
            )
        )
    assert_rows(suffix_sums(histogram), expected)


def test_truncated_totals_and_quantiles_are_exact(histogram, lengths):
    sums_df = suffix_sums(histogram)
    limits = [0, 1, 7, 500, 4096, 10**9]
    retained = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained[limit],
            sum(lengths) - retained[limit],
        )
        for limit in limits
    ]
    assert_rows(truncated_totals(sums_df, limits), expected)
    percentiles = [1, 7, 50, 55, 99, 100]
    expected = [
        (percentile / 100, lengths[percentile - 1]) for percentile in percentiles
    ]
    assert_rows(
        length_quantiles(sums_df, [percentile / 100 for percentile in percentiles]),
        expected,
    )


def test_empty_input_returns_zero_totals_and_null_quantiles(spark):
    sums_df = suffix_sums(
        length_histogram(create_documents_df(spark, []), vocabulary_path())
    )
    assert sums_df.isEmpty()
    assert_rows(truncated_totals(sums_df, [8]), [(8, 0, 0, 0)])
    assert_rows(length_quantiles(sums_df, [0.5]), [(0.5, None)])


def test_corpus_token_lengths_match_tokenizers_library(spark, sample_dir):
    counts = Counter(
        len(reference_token_ids(row.text))
        for row in queries.table(spark, sample_dir, "documents").collect()
    )
    total_tokens = sum(length * n_docs for length, n_docs in counts.items())
    result_df = queries.token_lengths(spark, sample_dir).select(
        "n_tokens", "n_docs", "total_tokens"
    )
    assert_rows(result_df, [(*row, total_tokens) for row in counts.items()])
