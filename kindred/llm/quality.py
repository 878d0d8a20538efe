"""Quality filtering: two fixed rules, then robust multivariate outlier detection per language and source.

Text statistics vary by source, and low-quality text is often anomalous only in a combination of features.
Each document is therefore compared with an outlier-resistant estimate for its language and source.
The fewer documents a source has, the more its estimate is shrunk toward the language estimate, which in turn
is shrunk toward the corpus estimate. Everything runs in Spark SQL, and texts are read once and never shuffled.
"""

from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.documents import WORD_PATTERN, row_key, anti_join_on_keys, select_texts
from kindred.llm.robust import (
    chi_square_quantile,
    distance,
    fit_robust_estimates,
    shrink_estimates,
    with_precision,
)
from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize, materialize_with_cleanup

SYMBOL_PATTERN = "[#*$%&|<>]"

# Minimum number of words for a passage to count as repeated.
WINDOW_WORDS = 8

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Feature expressions, transformed to be roughly normal, mapped to their minimum meaningful standard deviation.
# The smoothing constants keep short texts from becoming outliers by chance.
FEATURES = {
    "ln((word_chars + 100) / (n_words + 20))": 0.06,
    "sqrt(n_symbols / (word_chars + 100))": 0.03,
    "sqrt(n_upper / (word_chars + 100))": 0.04,
    "sqrt(n_non_letters / (word_chars + 100))": 0.08,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.1,
    "sqrt(n_repeat_words / (n_words + 20))": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    # Fraction of each group used to fit the estimate. The rest can be outliers without biasing it.
    support: float = 0.7
    # False positive rate: the fraction of normally distributed documents that would be rejected.
    false_alarms: float = 1e-6
    # Group size at which the group's own estimate gets about two thirds of the weight.
    prior_documents: float = 20
    concentration_steps: int = 5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `COUNT_COLUMNS`, whether it fails a fixed rule, its `kept` flag and its `distance`.

    All documents that pass the fixed rules are used for fitting; the others have a null distance. Null or
    empty text has no words and fails. A null `lang` or `source` is treated as a regular grouping value.
    Duplicate rows all count, and IDs are only passed through. Empty input produces empty output.
    """
    return _compute_verdicts(docs, rules).drop("row_key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their original columns."""
    return anti_join_on_keys(
        docs,
        _compute_verdicts(docs, rules).filter("NOT kept"),
        row_key("lang", "source"),
    )


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with its count statistics, in near-linear time in the text length.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any n-gram of `WINDOW_WORDS` words that occurs more than once in the text.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("unusual", F.lit(pattern))

    tokenized = df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "unusual": F.regexp_replace("text", "[a-z ]+", ""),
        }
    )
    # Most texts have no repeated n-gram. Hashing a few words of each shows this faster than comparing full n-grams.
    sampled_words = ", ".join(
        f"words[at + {offset}]" for offset in range(1, WINDOW_WORDS, 2)
    )
    ngram_hashes = f"""
        transform(slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0)),
                  (word, at) -> hash(word, {sampled_words})) AS hashes"""
    # For texts with duplicate hashes, sort the n-grams so that equal ones are adjacent.
    sorted_ngrams = f"""
        sort_array(transform(if(size(array_distinct(hashes)) < size(hashes), hashes, array()), (one, at) ->
            named_struct('passage', concat_ws(' ', slice(words, at + 1, {WINDOW_WORDS})), 'at', at))) AS ordered"""
    repeat_starts = """
        sort_array(filter(ordered, (one, k) ->
            one.passage = get(ordered, k - 1).passage OR one.passage = get(ordered, k + 1).passage).at)"""
    repeat_word_count = f"""
        aggregate({repeat_starts}, named_struct('n', 0, 'end', 0),
                  (seen, at) -> named_struct('n', seen.n + at + {WINDOW_WORDS} - greatest(at, seen.end),
                                             'end', at + {WINDOW_WORDS})).n"""
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(SYMBOL_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(repeat_word_count),
        "n_lines": F.size("lines"),
        "n_upper": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
    }
    with_ngrams = tokenized.selectExpr("*", ngram_hashes).selectExpr("*", sorted_ngrams)
    count_columns = (value.cast("long").alias(name) for name, value in counts.items())
    return with_ngrams.select(*df.drop("text").columns, *count_columns)


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def build_verdicts() -> DataFrame:
        # Encode pool keys as JSON arrays so that null values also produce a valid join key.
        group_key = F.expr("to_json(array(string(lang), string(source))) AS own")
        language_key = F.expr("to_json(array(string(lang))) AS language")
        stats = compute_text_statistics(
            select_texts(docs, row_key("lang", "source"), group_key, language_key)
        )
        fails = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        features = materialize(stats).selectExpr(
            "*", f"{fails} AS base_failed", f"array({', '.join(FEATURES)}) AS x"
        )

        estimates = materialize(
            _fit_group_estimates(features.filter("NOT base_failed"), rules)
        )
        max_distance = sqrt(chi_square_quantile(1 - rules.false_alarms, len(FEATURES)))
        return (
            skew_join(features, estimates, "own", "left")
            .withColumn(
                "distance", F.when(~F.col("base_failed"), distance(len(FEATURES)))
            )
            .withColumn("kept", F.expr(f"nvl(distance <= {max_distance!r}D, false)"))
            .select(
                "doc_id", "row_key", *COUNT_COLUMNS, "base_failed", "kept", "distance"
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_verdicts)


def _fit_group_estimates(features: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit the `center` and `precision` for each language and source pair, keyed by `own`."""
    pools_sql = "stack(3, 0, '[]', '', 1, language, '[]', 2, own, language) AS (depth, pool, parent)"
    points = materialize(features.selectExpr(pools_sql, "x"))
    fits = fit_robust_estimates(
        points.select("pool", "x"),
        [*FEATURES.values()],
        rules.support,
        rules.concentration_steps,
    )
    fits = materialize(
        points.groupBy("depth", "pool", "parent")
        .agg(F.expr("count(*) AS n"))
        .join(fits, "pool")
    )
    corpus, languages, sources = (fits.filter(f"depth = {depth}") for depth in range(3))
    sources = shrink_estimates(
        sources,
        shrink_estimates(languages, corpus, rules.prior_documents),
        rules.prior_documents,
    )
    return with_precision(sources).selectExpr("pool AS own", "center", "precision")
