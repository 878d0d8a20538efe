"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once. All other statistics are derived from the histogram, which has fewer rows
than the square root of twice the number of tokens.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.arrays import slice_batches
from kindred.llm.documents import text_column, use_small_batches
from kindred.llm.tokenizer import Encoder, Vocabulary
from kindred.plans.aggregation import summarize
from kindred.plans.ranking import running_totals
from kindred.plans.scratch import materialize


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the document count `n_docs` for each distinct tokenized length `n_tokens`.

    Every row is counted, including duplicates, and texts are never truncated. A null text has length 0. Empty
    input returns no rows. Histograms are additive across partitions of a corpus.
    """
    use_small_batches(docs.sparkSession)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, offsets = vocabulary.load(Encoder).encode(batch["text"])
            yield pa.record_batch({"n_tokens": np.diff(offsets)})

    lengths = docs.select(text_column()).mapInArrow(count_tokens, "n_tokens long")
    return materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics for each length in the histogram.

    `docs_from` and `tokens_from` are totals over documents of at least that length, and `quantile` is the
    fraction of documents of at most that length. `truncated_tokens` is how many of the `total_tokens` remain
    after truncating to that length. Down to the next shorter length, lowering the context limit by one token
    drops another `docs_from` tokens.
    """
    rows = histogram.selectExpr("n_tokens", "n_docs", "n_tokens * n_docs AS tokens")
    for value_col, name in (("n_docs", "docs"), ("tokens", "tokens")):
        cumulative = running_totals(rows, [], [F.desc("n_tokens")], value_col)
        rows = cumulative.withColumnsRenamed(
            {"running_total": f"{name}_from", "group_total": f"total_{name}"}
        )
    return rows.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_from",
        "tokens_from",
        "(total_docs - docs_from + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_from + n_tokens * docs_from AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def truncated_totals(cumulative: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents and kept and lost tokens for each `context_limit`, given `suffix_sums` output."""

    def totals_expr(limit: int) -> str:
        over_limit_filter = f"FILTER (WHERE n_tokens > {limit:d})"
        n_docs = f"nvl(max(docs_from) {over_limit_filter}, 0)"
        n_tokens = f"nvl(max(tokens_from) {over_limit_filter}, 0)"
        lost_tokens = f"({n_tokens} - {limit:d} * {n_docs})"
        return f"""{limit:d}L AS context_limit, {n_docs} AS cut_docs,
                   nvl(max(total_tokens), 0) - {lost_tokens} AS kept_tokens, {lost_tokens} AS lost_tokens"""

    return summarize(cumulative, map(totals_expr, limits))


def length_quantiles(cumulative: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` covering each `share` of documents, given `suffix_sums` output (null if empty)."""

    def quantile_expr(quantile: float) -> str:
        numerator, denominator = (
            Fraction(quantile).limit_denominator().as_integer_ratio()
        )
        reaches_quantile = f"(total_docs - docs_from + n_docs) * {denominator} >= total_docs * {numerator}"
        return f"{float(quantile)}D AS share, min(n_tokens) FILTER (WHERE {reaches_quantile}) AS n_tokens"

    return summarize(cumulative, map(quantile_expr, quantiles))
