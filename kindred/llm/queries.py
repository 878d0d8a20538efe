"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `pages`, `embeddings` and `benchmark`. The
TOKENIZER_DIR environment variable points to the vocabulary directory. Queries return checksums in place of
large outputs, so that results can be compared across runs or systems.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import bpe
from kindred.llm.lexical_search import ranked_search
from kindred.llm.near_duplicates import near_duplicates
from kindred.llm.packing import pack_documents
from kindred.llm.quality import evaluate_quality
from kindred.llm.sharding import shard_documents
from kindred.llm.simhash import SimHash, find_simhash_groups
from kindred.llm.sketches import Resemblance
from kindred.llm.token_counts import length_histogram, suffix_sums
from kindred.llm.token_files import read_token_files, write_token_files
from kindred.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kindred.llm.url_filter import apply_url_rules, build_rule_table, site_rule
from kindred.llm.vector_search import find_nearest_vectors
from kindred.plans.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# End-of-document token ID.
END_ID = 2

SITE_RULES = [
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
]

# Gambling, pharmacy spam, adult sites, ads and executables. Blocked unless a site rule applies.
BLOCKED_PATTERNS = [
    "^casino^",
    "^bets^",
    "^cheap^*pills^",
    "||adult^",
    "^xxx^",
    "||ads^",
    "||spam^",
    ".exe|",
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training for evaluation."""
    return F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on `docs`, excluding held-out labels."""
    return fit_toxicity(docs, table(spark, data_dir, "labels").filter(~is_held_out()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 over three-word shingles."""
    return near_duplicates(
        table(spark, data_dir, "documents"),
        Resemblance(shingle_words=3, threshold=0.85),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in training sequences of up to 4,096 tokens."""
    pieces = pack_documents(
        table(spark, data_dir, "documents"), tokenizer_path(), END_ID
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode(
        table(spark, data_dir, "documents"), tokenizer_path(), with_decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 shards of similar byte size, ordered by language, source and length."""
    shards = shard_documents(
        table(spark, data_dir, "documents"), ["lang", "source", "n_chars"], n_shards=24
    )
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each length in tokens, return its document count, its quantile and what that context limit would retain."""
    return suffix_sums(
        length_histogram(table(spark, data_dir, "documents"), tokenizer_path())
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files to a new shared directory, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"), tokenizer_path(), END_ID, output_dir
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked. `rule` is the site rule that applied, if any."""
    rules = build_rule_table(
        spark,
        [*SITE_RULES, *((None, pattern, "block", -1) for pattern in BLOCKED_PATTERNS)],
    )
    return apply_url_rules(table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the outlier test."""
    return evaluate_quality(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("CAST(score >= 0.5 AS INT) AS predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of each one whose ID is divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    return find_nearest_vectors(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint over three-word shingles and its group within Hamming distance 3."""
    return find_simhash_groups(
        table(spark, data_dir, "documents"), SimHash(shingle_words=3, radius=3)
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item, as candidates for contamination checks."""
    return ranked_search(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=20
    )
