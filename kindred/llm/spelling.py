"""Spelling variant detection: find rare words that are one edit away from a far more frequent word.

Candidate pairs are generated with asymmetric q-chunks (Qin et al., 2011), in Spark SQL. In each pair, the shorter
or equal-length word contributes two disjoint chunks, its first and last q letters, where q is half its length. The
other contributes its positional q-grams. A single edit changes at most one chunk and shifts the other by at most
one position, so chunks are joined with the q-grams within that shift and the resulting pairs are verified.

A common prefix or suffix can put thousands of words in one bucket, so oversized buckets skip pairwise comparison.
Two words one edit apart remain so after removing their shared chunk, so the remainders are chunked recursively.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.documents import select_texts
from kindred.plans.joins import skew_join, union_all
from kindred.plans.scratch import materialize, measured, materialize_with_cleanup

# A word is a run of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingRules:
    # Words below the minimum length (in code points) or occurrence count are ignored.
    min_length: int = 6
    min_count: int = 5
    # A word is a variant of a word one edit away that is at least this many times as frequent.
    dominance: int = 5
    # Buckets with more words than this on both join sides are re-chunked. Affects only the query plan, never the result.
    bucket_size: int = 32

    def __post_init__(self) -> None:
        if (
            self.dominance < 2
            or min(self.min_length, self.min_count, self.bucket_size) < 1
        ):
            raise ValueError(
                "A form is at least twice as common as its variants, and all sizes are positive"
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern` in the full text, with ASCII letters lowercased.

    Null and empty texts yield no words, duplicate rows are all counted, and ids are passed through unchanged.
    Only `doc_id` and `text` are read.
    """
    matches = select_texts(docs).select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    # For ASCII-only words, `lower` is equivalent to `translate` and several times faster.
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return matches.selectExpr(
        "doc_id",
        f"if(octet_length(run) = length(run), lower(run), {translate_expr}) AS word",
    )


def find_spelling_variants(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return one row per distinct `word` that meets the length and count thresholds, with its occurrence count `n`.

    `n_near` counts the words that differ from it by one inserted, deleted or substituted code point. The most
    frequent of them is its canonical `form`, with `form_n` occurrences, if it meets `rules.dominance`; otherwise
    both are null. Ties are broken by code-point order. `root` is the last word in the chain of forms.

    Null words are dropped, words are never truncated, and only `word` is read. Empty input returns
    no rows.
    """

    def build() -> DataFrame:
        # A length filter would be pushed down below the expression that computes the words, evaluating it twice.
        word_counts = occurrences.groupBy("word").agg(
            F.expr(f"count_if(length(word) >= {rules.min_length}) AS n")
        )
        words = materialize(word_counts.filter(f"n >= {rules.min_count}"))
        symmetric_pairs = find_one_edit_pairs(words, rules.bucket_size).selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        )
        best_form_expr = f"min(struct(-other_n AS rarity, other)) FILTER (WHERE other_n >= {rules.dominance} * n) AS best"
        forms = (
            union_all([words, symmetric_pairs])
            .groupBy("word", "n")
            .agg(F.expr("count(other) AS n_near"), F.expr(best_form_expr))
            .selectExpr(
                "word", "best.other AS form", "n", "n_near", "-best.rarity AS form_n"
            )
        )
        forms = materialize(forms)
        with_roots = forms.join(_resolve_roots(forms), "word", "left")
        return with_roots.selectExpr(
            "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
        )

    return materialize_with_cleanup(occurrences.sparkSession, build)


def find_one_edit_pairs(words: DataFrame, bucket_size: int) -> DataFrame:
    """Return each (`word`, `other`) pair at edit distance 1 exactly once, with the counts of both words.

    `words` must be materialized and distinct.
    """
    # Words are compared only within their `bucket`, and are distinguished by their remainder, `rest`.
    members = words.selectExpr(
        "0L AS bucket",
        "word",
        "n",
        "word AS rest",
        "explode(array(true, false)) AS is_chunked",
    )
    pairs = []
    while True:
        signatures = _explode_chunks(members.filter("is_chunked")).unionByName(
            _explode_qgrams(members.filter("NOT is_chunked"))
        )
        # A one-letter remainder cannot be split, but in that case the alphabet bounds the bucket size.
        oversized_expr = f"least(n_chunks, n_grams) > {bucket_size} AND rest_length > 1 AS is_crowded"
        buckets = (
            signatures.groupBy("bucket")
            .agg(
                F.expr("count_if(is_chunked) AS n_chunks"),
                F.expr("count_if(NOT is_chunked) AS n_grams"),
                F.expr("min(length(rest)) AS rest_length"),
            )
            .filter("n_chunks > 0 AND n_grams > 0")
            .selectExpr("bucket", oversized_expr)
        )
        members, metrics = measured(
            skew_join(signatures, buckets, "bucket"),
            "count_if(is_crowded) AS n_crowded",
        )
        pairs.append(_verified(members.filter("NOT is_crowded")))
        if not metrics["n_crowded"]:
            return union_all(pairs).distinct()
        members = members.filter("is_crowded")


def _explode_chunks(members: DataFrame) -> DataFrame:
    """Emit the prefix and suffix chunks of each remainder."""
    return _extend_bucket_key(
        _add_chunk_positions(members, "array(length(rest))").withColumn(
            "place", F.col("chunk_place")
        )
    )


def _explode_qgrams(members: DataFrame) -> DataFrame:
    """Emit the positional q-grams of each remainder, keyed by the chunk they are within one position of.

    The matching chunk comes from a remainder of the same length (no shift) or one that is a letter shorter.
    """
    with_positions = _add_chunk_positions(
        members, "array(length(rest), length(rest) - 1)"
    )
    qgrams = with_positions.selectExpr(
        "*", "explode(sequence(0, rest_length - q)) AS place"
    )
    return _extend_bucket_key(
        qgrams.filter("place - chunk_place BETWEEN 0 AND rest_length - chunked_length")
    )


def _add_chunk_positions(members: DataFrame, lengths_expr: str) -> DataFrame:
    """Add the chunk size `q` and each chunk offset `chunk_place` for every remainder length in `lengths_expr`."""
    with_lengths = members.selectExpr(
        "*", "length(rest) AS rest_length", f"explode({lengths_expr}) AS chunked_length"
    )
    with_chunk_size = with_lengths.selectExpr(
        "*", "CAST(chunked_length DIV 2 AS INT) AS q"
    )
    return with_chunk_size.selectExpr(
        "*", "explode(array(0, chunked_length - q)) AS chunk_place"
    )


def _extend_bucket_key(qgrams: DataFrame) -> DataFrame:
    """Hash the `q` letters at offset `place` into the bucket key and remove them from the remainder."""
    return qgrams.selectExpr(
        "xxhash64(bucket, chunked_length, chunk_place, substring(rest, place + 1, q)) AS bucket",
        "word",
        "n",
        "overlay(rest, '', place + 1, q) AS rest",
        "is_chunked",
    )


def _verified(members: DataFrame) -> DataFrame:
    chunk_side = members.filter("is_chunked").select("bucket", "word", "n")
    qgram_side = members.filter("NOT is_chunked").selectExpr(
        "bucket", "word AS other", "n AS other_n"
    )
    is_ordered = "length(word) < length(other) OR (length(word) = length(other) AND word < other)"
    pairs = (
        skew_join(chunk_side, qgram_side, "bucket")
        .filter(is_ordered)
        .filter("levenshtein(word, other, 1) = 1")
    )
    return pairs.drop("bucket")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of every `word` with a form by pointer jumping. Each iteration doubles the distance covered."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = skew_join(
            roots, roots.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        next_hops, metrics = measured(next_hops, "count(further) AS n_moved")
        if not metrics["n_moved"]:
            return roots
        roots = next_hops.selectExpr("word", "nvl(further, root) AS root")
