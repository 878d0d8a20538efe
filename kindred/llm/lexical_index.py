"""An impact-ordered inverted index for BM25, where a posting's impact is its contribution to a score.

Scoring uses integer arithmetic, so results do not depend on summation order. Each task inverts a few megabytes
of text into one sorted run of postings per term. Every posting list is then split into tiers, each four times
as deep as the previous one, and the output is partitioned by tier. Tier boundaries come from per-term
histograms, so no task ever has to collect a full posting list, however frequent its term.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.arrays import as_binary, from_binary, slice_batches, split_words
from kindred.llm.documents import select_texts, use_small_batches
from kindred.plans.joins import skew_join, materialize_join_side
from kindred.plans.scratch import materialize, scratch_scope

# Terms are sequences of ASCII alphanumeric and non-ASCII bytes. All other bytes map to spaces.
SPACE = ord(" ")
TERM_BYTES = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalnum() else SPACE for byte in range(128)],
    np.uint8,
)
TERM_BYTES = np.append(TERM_BYTES, np.arange(128, 256, dtype=np.uint8))

# The maximum impact and the histogram bin width. Tier boundaries fall between bins.
FULL_IMPACT, IMPACT_BIN = 1_000_000, 4096

TIER_GROWTH_FACTOR = 4

# Approximate bytes of text per batch when building sorted runs.
RUN_BYTES = 6_000_000

TERM_SCHEMA = "term string, term_id long, idf long, ceilings array<long>"
RUN_FIELDS = {"doc": "array<long>", "doc_id": "array<long>", "impact": "array<int>"}
RUN_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RUN_FIELDS.items())


@dataclass(frozen=True)
class CorpusSize:
    """The number of documents with at least one term, and the total number of term occurrences."""

    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusSize":
        def count_docs_and_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                text_bytes, byte_offsets = from_binary(batch["text"], np.uint8)
                is_term_byte = TERM_BYTES.take(text_bytes) != SPACE
                follows_boundary = np.append(True, ~is_term_byte)
                follows_boundary[byte_offsets] = True
                n_terms = np.diff(
                    np.searchsorted(
                        np.flatnonzero(is_term_byte & follows_boundary[:-1]),
                        byte_offsets,
                    )
                )
                yield pa.record_batch(
                    {"n_docs": [np.count_nonzero(n_terms)], "n_terms": [n_terms.sum()]}
                )

        counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(count_docs_and_terms, "n_docs long, n_terms long")
        )
        return cls(
            *counts.selectExpr("nvl(sum(n_docs), 0)", "nvl(sum(n_terms), 0)").first()
        )


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters, with k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25
    # Minimum depth of the first tier. Affects the execution plan, but never the results.
    first_depth: int = 240

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100 or self.first_depth < 1:
            raise ValueError(
                "k1 is not negative, b is from 0 to 100 percent, and the first tier is not empty"
            )

    def damping(self, doc_lengths: np.ndarray, corpus: CorpusSize) -> np.ndarray:
        """Return each document's length normalization factor. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            self.b_percent
            * corpus.n_docs
            * doc_lengths.astype(object)
            // max(corpus.n_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def depths(self, n_docs: int) -> list[int]:
        """Return the maximum cumulative number of postings per list at each tier."""
        depths = [n_docs]
        while depths[0] // TIER_GROWTH_FACTOR >= self.first_depth:
            depths.insert(0, depths[0] // TIER_GROWTH_FACTOR)
        return depths


@dataclass(frozen=True)
class LexicalIndex:
    """Persisted term and posting tables. A term's `ceilings[t]` is its maximum impact from tier `t` onward, or 0.

    Postings have `term_id`, `doc`, `doc_id`, `impact` and `tier` columns. `doc` is a surrogate key that identifies
    each document even when `doc_id` is null or duplicated.
    """

    terms: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bm25: Bm25 = Bm25(),
        vocabulary: DataFrame | None = None,
    ) -> "LexicalIndex":
        """Index all `docs` into a new directory at `path`, restricted to the `term` values in `vocabulary` if given."""
        use_small_batches(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            corpus = CorpusSize.of(docs)
            runs = _build_sorted_runs(docs, bm25, corpus)
            if vocabulary is not None:
                vocab_terms = materialize_join_side(
                    vocabulary.select("term").distinct(), "octet_length(term)"
                )
                runs = skew_join(runs, vocab_terms, "term", "left_semi")
            runs = materialize(runs)
            terms = materialize_join_side(
                _compute_term_stats(runs, bm25, corpus),
                "octet_length(term) + 8 * size(ceilings)",
            )
            tiered_runs = _split_into_tiers(
                skew_join(runs, terms, "term")
            ).sortWithinPartitions("tier", "term_id")
            tiered_runs.write.partitionBy("tier").parquet(f"{path}/postings")
            terms.write.parquet(f"{path}/terms")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        terms = spark.read.schema(TERM_SCHEMA).parquet(f"{path}/terms")
        runs = spark.read.schema(f"term_id long, {RUN_SCHEMA}, tier int").parquet(
            f"{path}/postings"
        )
        return cls(
            terms,
            runs.selectExpr(
                "term_id", f"inline(arrays_zip({', '.join(RUN_FIELDS)}))", "tier"
            ),
        )


def count_terms(df: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with one row per distinct ASCII-lowercased `term` and its frequency `tf`."""

    def compute_term_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms, term_idx, row_idx, tf = _build_postings(batch["text"])
            passthrough = batch.drop_columns("text").take(row_idx)
            yield passthrough.append_column("term", terms.take(term_idx)).append_column(
                "tf", pa.array(tf)
            )

    use_small_batches(df.sparkSession)
    return df.mapInArrow(
        compute_term_frequencies,
        f"{df.drop('text').schema.toDDL()}, term string, tf long",
    )


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and each posting's term index, row index and frequency, ordered by term index."""
    text_bytes, byte_offsets = from_binary(texts, np.uint8)
    words, word_offsets = split_words(
        as_binary(TERM_BYTES.take(text_bytes), byte_offsets).view(pa.string())
    )
    row_idx = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    keys, tf = np.unique(
        words.indices.to_numpy().astype(np.int64) * len(texts) + row_idx,
        return_counts=True,
    )
    return words.dictionary, *np.divmod(keys, len(texts)), tf


def _build_sorted_runs(docs: DataFrame, bm25: Bm25, corpus: CorpusSize) -> DataFrame:
    """Build partial posting lists for each `term`, sorted by descending impact.

    Each run includes a histogram, `bins`, with the posting count `n` and the `highest` impact in each bin.
    """

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(slice_batches(batches)):
            terms, term_idx, row_idx, tf = _build_postings(batch["text"])
            length_norms = bm25.damping(
                np.bincount(row_idx, tf, len(batch)).astype(np.int64), corpus
            )
            impact = 1000 * FULL_IMPACT * tf // (1000 * tf + length_norms[row_idx])
            order = np.argsort(term_idx * (FULL_IMPACT + 1) - impact)
            row_idx = row_idx[order]
            impact = impact[order].astype(np.int32)

            run_offsets, bin_offsets = _find_group_offsets(
                term_idx
            ), _find_group_offsets(term_idx * FULL_IMPACT + impact // IMPACT_BIN)
            fields = {
                "doc": batch["doc"].take(row_idx),
                "doc_id": batch["doc_id"].take(row_idx),
                "impact": pa.array(impact),
            }
            histogram = pa.StructArray.from_arrays(
                [np.diff(bin_offsets), impact[bin_offsets[:-1]]], ["n", "highest"]
            )
            yield pa.record_batch(
                {
                    "term": terms.take(term_idx[run_offsets[:-1]]),
                    **{
                        name: pa.ListArray.from_arrays(run_offsets, values)
                        for name, values in fields.items()
                    },
                    "bins": pa.ListArray.from_arrays(
                        np.searchsorted(bin_offsets, run_offsets), histogram
                    ),
                }
            )

    keyed_docs = select_texts(docs, F.monotonically_increasing_id().alias("doc"))
    return keyed_docs.mapInArrow(
        invert_batches,
        f"term string, {RUN_SCHEMA}, bins array<struct<n int, highest int>>",
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches into batches of about `RUN_BYTES`."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= RUN_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _find_group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, plus the final end offset. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1, append=-2)).astype(np.int32)


def _compute_term_stats(runs: DataFrame, bm25: Bm25, corpus: CorpusSize) -> DataFrame:
    bins = (
        runs.selectExpr("term", "inline(bins)")
        .groupBy("term", F.expr(f"highest DIV {IMPACT_BIN}"))
        .agg(F.expr("sum(n) AS n"), F.expr("CAST(max(highest) AS BIGINT) AS highest"))
    )
    # Assign each bin to the first tier deep enough to hold all of its postings.
    ceilings_expr = ", ".join(
        f"max(if(depth > {start_depth}, highest, 0L))"
        for start_depth in [0, *bm25.depths(corpus.n_docs)[:-1]]
    )
    idf_expr = f"floor(1000 * ln({2 * corpus.n_docs + 2}D / (2 * sum(n) + 1))) AS idf"
    return (
        bins.selectExpr(
            "*", "sum(n) OVER (PARTITION BY term ORDER BY highest DESC) AS depth"
        )
        .groupBy("term")
        .agg(F.expr(idf_expr), F.expr(f"array({ceilings_expr}) AS ceilings"))
        .select(
            "term", F.monotonically_increasing_id().alias("term_id"), "idf", "ceilings"
        )
    )


def _split_into_tiers(runs: DataFrame) -> DataFrame:
    """Split each run into one slice per non-empty `tier`, using its term's `ceilings` as boundaries."""
    n_above_expr = (
        "aggregate(bins, 0, (n, bin) -> n + if(bin.highest > ceiling, bin.n, 0))"
    )
    offsets_expr = f"array_append(transform(ceilings, ceiling -> {n_above_expr}), size(impact)) AS cuts"
    fields_expr = ", ".join(
        f"slice({name}, cuts[tier] + 1, cuts[tier + 1] - cuts[tier]) AS {name}"
        for name in RUN_FIELDS
    )
    nonempty_tiers_expr = (
        "filter(sequence(0, size(cuts) - 2), tier -> cuts[tier + 1] > cuts[tier])"
    )
    slices_expr = f"inline(transform({nonempty_tiers_expr}, tier -> struct({fields_expr}, tier AS tier)))"
    return runs.selectExpr("term_id", *RUN_FIELDS, offsets_expr).selectExpr(
        "term_id", slices_expr
    )
