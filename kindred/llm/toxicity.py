"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Each feature has its own learning rate, and
L1 regularization keeps its weight at exactly 0 until the evidence is strong. Only the few nonzero weights
are stored, so the model can be broadcast and scoring needs no shuffle.

A feature's value is the square root of its length-normalized frequency in the text. Feature weights are
non-negative, so no word counts as evidence against toxicity.

Training runs in a single task, regardless of the number of labels or their partitioning. Spark counts
features over all examples and reduces each example to the features associated with toxicity. Only these
sparse rows, from a bounded sample, are streamed through the optimizer.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.arrays import (
    chain_hashes,
    hash_words,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from kindred.llm.documents import (
    id_column,
    text_column,
    select_texts,
    use_small_batches,
)
from kindred.llm.sampling import hash_sample
from kindred.plans.scratch import materialize, measured, scratch_scope

# Distances between paired words: 1 produces bigrams, and larger values produce skip-grams.
PAIR_DISTANCES = (1, 2, 3)

# Each word's prefix of this length is also a feature, so that weights generalize across inflections.
STEM_LETTERS = 5

# Frequencies are per RATE_WORDS words. PRIOR_WORDS is added to each text's length, since short texts are noisy.
RATE_WORDS, PRIOR_WORDS = 320, 64

# A feature's odds are smoothed with this many pseudo-examples at the base rate.
PRIOR_EXAMPLES = 4

# Size of the bitmap prefilter, which rejects nearly all features before the exact lookup.
BITMAP_SIZE = 1 << 20

# Maximum size, in 64-bit words, of the bitmap prefilter used when counting features.
COUNTING_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and size limits for training."""

    # Maximum number of labelled documents to train on, sampled by a hash of their id.
    max_examples: int = 200_000
    # A feature is selected if it multiplies the odds of toxicity by at least this factor.
    min_odds_ratio: float = 3.0
    # Maximum number of selected features to broadcast, at 16 bytes each. Exceeding it raises an error.
    max_features: int = 8_000_000
    epochs: int = 10
    # The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: a `bias`, sorted feature hashes in `features`, and their `weights`."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc_indices, _, terms = self.terms(texts)
        return _logistic(self.bias + np.bincount(doc_indices, terms, len(texts)))

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and weighted value of each match, sorted by text, then feature."""
        doc_indices, features, n_words = extract_hashed_features(texts)
        is_candidate = self._screen[features & (BITMAP_SIZE - 1)]
        feature_indices, is_known = _lookup_sorted(
            self.features, features[is_candidate]
        )
        pair_keys, counts = np.unique(
            (doc_indices[is_candidate] * len(self.features) + feature_indices)[
                is_known
            ],
            return_counts=True,
        )
        doc_indices, feature_indices = np.divmod(pair_keys, max(1, len(self.features)))
        return (
            doc_indices,
            feature_indices,
            self.weights[feature_indices]
            * _normalize_counts(counts, n_words[doc_indices]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table, storing the bias in a row with a null feature."""
        features = pa.array([None, *self.features.tolist()], pa.int64())
        spark.createDataFrame(
            pa.table({"feature": features, "weight": [self.bias, *self.weights]})
        ).write.parquet(path)

    @classmethod
    def from_table(cls, weights: DataFrame) -> "ToxicityModel":
        """Load a model from a table in the format written by `save`."""
        table = weights.toArrow().sort_by("feature")
        bias = table.filter(table["feature"].is_null())
        table = table.drop_null()
        return cls(
            float(bias["weight"].to_numpy().sum()),
            table["feature"].to_numpy(),
            table["weight"].to_numpy(),
        )

    @cached_property
    def _screen(self) -> np.ndarray:
        return np.bincount(self.features % BITMAP_SIZE, minlength=BITMAP_SIZE) > 0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 1 or 0.

    Null labels and labels with no matching document are ignored. Texts are deduplicated and count as toxic
    if any copy is labelled toxic. If several texts share an id, only one is used. Null texts are treated as
    empty, and long texts are not truncated. With no examples, the model classifies every text as non-toxic.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    with scratch_scope(spark):
        examples, base_rate = _prepare_examples(docs, labels, settings.max_examples)
        features, scales = _select_features(examples, base_rate, settings)
        if not len(features):
            return ToxicityModel(float(_logit(base_rate)), features, scales)
        training_rows = _build_training_rows(
            examples, spark.sparkContext.broadcast((0.0, features, scales))
        )
        weight_table = _fit_weights(
            training_rows, len(features), _logit(base_rate), settings
        ).toArrow()
    indices = weight_table["coordinate"].to_numpy()[:-1]
    weights = weight_table["weight"].to_numpy()
    return ToxicityModel(
        float(weights[-1]), features[indices], weights[:-1] * scales[indices]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a toxicity `score` from 0 to 1 for each row, based only on its full text.

    Null and empty texts are scored from the bias alone. Duplicate rows get equal scores, ids are passed
    through, and other columns are not read. Empty input produces no rows.
    """
    return docs.select(
        id_column(), _score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each feature occurrence, and the word count of each text.

    Words are lowercased runs of letters, marks and digits.
    """
    words, offsets = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    stems = pa.DictionaryArray.from_arrays(
        words.indices, pc.utf8_slice_codeunits(words.dictionary, 0, STEM_LETTERS)
    )
    hashes = hash_words(words)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    index_chunks = [doc_indices, doc_indices]
    feature_chunks = [hashes, hash_words(stems)]
    for distance in PAIR_DISTANCES:
        is_same_doc = doc_indices[:-distance] == doc_indices[distance:]
        index_chunks.append(doc_indices[distance:][is_same_doc])
        is_skip_gram = np.uint64(distance > 1)
        feature_chunks.append(
            chain_hashes(hashes[:-distance] + is_skip_gram, hashes[distance:])[
                is_same_doc
            ]
        )
    return (
        np.concatenate(index_chunks),
        np.concatenate(feature_chunks).view(np.int64),
        np.diff(offsets),
    )


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    use_small_batches(spark)
    broadcast_params = spark.sparkContext.broadcast(
        (model.bias, model.features, model.weights)
    )

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(*broadcast_params.value)
        for batch in batches:
            chunks = slice_batches([pa.record_batch({"text": batch})])
            yield pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *(local_model.scores(chunk["text"]) for chunk in chunks),
                    ]
                )
            )

    return score(text_column())


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Return the deduplicated labelled texts, each with its hash as `example`, and the smoothed toxic base rate."""
    valid_labels = labels.select(id_column(), F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        max_examples,
    )
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    rows = materialize(
        labelled.selectExpr(
            "*", "xxhash64(text) AS example", "monotonically_increasing_id() AS row"
        )
    )
    deduplicated, metrics = measured(
        rows.groupBy("doc_id", "toxic")
        .agg(F.expr("min(example) AS example"), F.expr("min_by(row, example) AS row"))
        .groupBy("example")
        .agg(F.expr("min(row) AS row"), F.expr("max(toxic) AS toxic")),
        "(count_if(toxic = 1) + 0.5D) / (count(*) + 1.5D) AS base_rate",
    )
    return (
        rows.select("row", "text").join(F.broadcast(deduplicated), "row"),
        metrics["base_rate"],
    )


def _select_features(
    examples: DataFrame, base_rate: float, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with toxicity across all examples, and their log odds ratios.

    Scaling features by these ratios (Wang and Manning, 2012) improves sample efficiency.
    """
    # A feature seen in only one toxic example would just memorize that example.
    candidates = _count_document_frequencies(
        examples.filter("toxic = 1"), "n_toxic"
    ).filter("n_toxic > 1")
    candidates, metrics = measured(candidates, "count(*) AS n")
    clean_counts = _count_document_frequencies(
        examples.filter("toxic = 0"),
        "n_clean",
        _broadcast_feature_bitmap(candidates, metrics["n"]),
    )
    odds_sql = f"(n_toxic + {PRIOR_EXAMPLES * base_rate!r}D) / (nvl(n_clean, 0) + {PRIOR_EXAMPLES * (1 - base_rate)!r}D)"
    scale_sql = f"ln({odds_sql} * {(1 - base_rate) / base_rate!r}D) AS scale"
    scales = candidates.join(clean_counts, "feature", "left").selectExpr(
        "feature", scale_sql
    )
    selected, metrics = measured(
        scales.filter(F.col("scale") >= log(settings.min_odds_ratio)), "count(*) AS n"
    )
    if metrics["n"] > settings.max_features:
        raise ValueError(
            f"{metrics['n']} features are too many; raise min_odds_ratio or lower max_examples"
        )
    table = selected.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["scale"].to_numpy()


def _count_document_frequencies(
    examples: DataFrame, count_column: str, bitmap: Broadcast | None = None
) -> DataFrame:
    """Count the examples containing each feature, optionally prefiltering features with `bitmap`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_indices, features, _ = extract_hashed_features(batch["text"])
            if bitmap is not None:
                is_candidate = (
                    bitmap.value[(features >> 6) & (len(bitmap.value) - 1)]
                    >> (features & 63)
                    & 1
                    == 1
                )
                doc_indices = doc_indices[is_candidate]
                features = features[is_candidate]
            encoded = pa.array(features).dictionary_encode()
            pair_keys = np.sort(
                encoded.indices.to_numpy() * np.int64(len(batch)) + doc_indices
            )
            counts = np.bincount(
                pair_keys[np.diff(pair_keys, prepend=-1) != 0] // len(batch)
            )
            yield pa.record_batch({"feature": encoded.dictionary, "n": counts})

    partial_counts = examples.select("text").mapInArrow(
        count_features, "feature long, n long"
    )
    return partial_counts.groupBy("feature").agg(F.sum("n").alias(count_column))


def _broadcast_feature_bitmap(features: DataFrame, n_features: int) -> Broadcast:
    """Broadcast a bitmap with one bit set per feature. False positives only cost extra shuffled rows."""
    bitmap = np.zeros(
        min(1 << (n_features // 4).bit_length(), COUNTING_BITMAP_WORDS), np.int64
    )
    by_word = features.groupBy(
        F.expr(f"shiftright(feature, 6) & {len(bitmap) - 1} AS word")
    )
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, CAST(feature & 63 AS INT))) AS bits")
    ).toArrow()
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return features.sparkSession.sparkContext.broadcast(bitmap)


def _build_training_rows(examples: DataFrame, scaling_params: Broadcast) -> DataFrame:
    """Convert each example to a sparse vector of feature indices (`at`) and scaled `values`.

    `scaling_params` holds the parameters of a `ToxicityModel` whose weights are the feature scales.
    """

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scaling_model = ToxicityModel(*scaling_params.value)
        for batch in slice_batches(batches):
            doc_indices, *columns = scaling_model.terms(batch["text"])
            offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
            lists = [pa.ListArray.from_arrays(offsets, column) for column in columns]
            yield pa.record_batch(
                [batch["example"], batch["toxic"], *lists],
                ["example", "toxic", "at", "values"],
            )

    return examples.mapInArrow(
        vectorize_partition,
        "example long, toxic int, at array<long>, values array<double>",
    )


def _fit_weights(
    rows: DataFrame, n_features: int, initial_bias: float, settings: TrainingSettings
) -> DataFrame:
    """Fit the model and return each nonzero `weight` with its `coordinate`, followed by the bias.

    Examples are streamed through the optimizer rather than held in memory.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = fit_ftrl(_iter_examples(batches), n_features, initial_bias, settings)
        active_indices = np.append(np.flatnonzero(weights[:-1]), n_features)
        yield pa.record_batch(
            {"coordinate": active_indices, "weight": weights[active_indices]}
        )

    epoch_rows = rows.repartition(1).selectExpr(
        "*", f"explode(sequence(1, {settings.epochs})) AS epoch"
    )
    shuffled = epoch_rows.sortWithinPartitions("epoch", F.xxhash64("example", "epoch"))
    return shuffled.select("at", "values", "toxic").mapInArrow(
        train, "coordinate long, weight double"
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for batch in batches:
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("at", "values")
        )
        spans = pairwise(
            lengths_to_offsets(pc.list_value_length(batch["at"]).to_numpy()).tolist()
        )
        yield from (
            (indices[start:end], values[start:end], label)
            for (start, end), label in zip(spans, batch["toxic"].to_pylist())
        )


def fit_ftrl(
    rows: Iterable[tuple[np.ndarray, np.ndarray, int]],
    n_features: int,
    initial_bias: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Run FTRL-proximal over (indices, values, label) rows. Return the feature weights followed by the bias."""
    z_values, grad_norms, weights = np.zeros((3, n_features))
    bias_z = bias_grad_norm = bias = 0.0

    def ftrl_step(z, grad_norm, weight, gradient):
        """Return the updated z (gradient sum less proximal terms), cumulative gradient norm and learning rate."""
        new_norm = (grad_norm * grad_norm + gradient * gradient) ** 0.5
        learning_rate = settings.alpha / (
            new_norm + (settings.beta + settings.alpha * settings.l2)
        )
        return (
            z + gradient - (new_norm - grad_norm) * weight / settings.alpha,
            new_norm,
            learning_rate,
        )

    for indices, values, label in rows:
        row_weights = weights[indices]
        error = float(_logistic(initial_bias + bias + row_weights @ values)) - label
        bias_z, bias_grad_norm, learning_rate = ftrl_step(
            bias_z, bias_grad_norm, bias, error
        )
        bias = -bias_z * learning_rate
        if len(indices):
            z, grad_norms[indices], learning_rate = ftrl_step(
                z_values[indices], grad_norms[indices], row_weights, error * values
            )
            z_values[indices], weights[indices] = (
                z,
                np.maximum(-settings.l1 - z, 0) * learning_rate,
            )
    return np.append(weights, initial_bias + bias)


def _lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in `sorted_values` and whether it is present."""
    indices = np.searchsorted(sorted_values, queries)
    return indices, indices < np.searchsorted(sorted_values, queries, "right")


def _normalize_counts(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.sqrt(counts * RATE_WORDS / (n_words + PRIOR_WORDS))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _logistic(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
