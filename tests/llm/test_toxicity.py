"""Tests for the toxicity classifier. All insults are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from kindred.llm import queries, toxicity
from kindred.llm.sampling import hash_sample
from kindred.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    fit_ftrl,
    score_toxicity,
)
from tests.compare import assert_rows
from tests.llm.samples import create_documents_df, make_edge_case_rows, generate_text
from tests.sample_data import create_df

LABEL_SCHEMA = "doc_id long, toxic long"


def example(seed: int) -> tuple[int, str]:
    """Generate a (doc_id, text) row that is toxic for every fourth seed.

    Toxic texts have "YOU" close to "grumpkin". Clean texts contain the same words further apart.
    """
    gap_text = generate_text(
        -seed, random.Random(seed).randint(0, 2) if seed % 4 == 0 else 8
    )
    return (
        seed,
        f"{generate_text(seed, 30)} YOU {gap_text} grumpkin! {generate_text(10_000 + seed, seed % 60)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 4 == 0)) for seed in range(100, 700)] + [
        (None, 1),
        (5, None),
        (100, 0),
        (99_999, 1),
    ]
    docs = create_documents_df(
        spark, [*map(example, range(100, 700)), *make_edge_case_rows()]
    )
    return fit_toxicity(docs, create_df(spark, labels, LABEL_SCHEMA))


def test_single_ftrl_update_matches_manual_calculation():
    settings = TrainingSettings(epochs=1, alpha=1, beta=1, l1=1, l2=0.5)
    weights = fit_ftrl(
        [(np.arange(3), np.array([6.0, 1.0, -6.0]), 1)], 3, 0.0, settings
    )
    assert weights == pytest.approx(
        [(3 - 1) / (1 + 3 + 0.5), 0, 0, 0.5 / (1 + 0.5 + 0.5)]
    )


def reference_ftrl_fit(
    examples: dict[str, int], settings: TrainingSettings = TrainingSettings()
) -> dict[int | None, float]:
    """Fit sequential, per-coordinate FTRL-Proximal using dictionaries. The bias is stored under the key None."""
    hashed = {
        text: toxicity.extract_hashed_features(pa.array([text])) for text in examples
    }
    counts = {
        text: Counter(features.tolist()) for text, (_, features, _) in hashed.items()
    }
    clean, toxic = (
        Counter(f for text in examples if examples[text] == y for f in counts[text])
        for y in (0, 1)
    )
    rate = (sum(examples.values()) + 0.5) / (len(examples) + 1.5)
    ratios = {
        f: (n + 4 * rate) / (clean[f] + 4 * (1 - rate)) * (1 - rate) / rate
        for f, n in toxic.items()
        if n > 1
    }
    scales = {
        f: math.log(ratio)
        for f, ratio in ratios.items()
        if ratio >= settings.min_odds_ratio
    }
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)
    prior = math.log(rate / (1 - rate))

    def get_weight(f: int | None) -> float:
        thresholded = -z[f] if f is None else max(-z[f] - settings.l1, 0)
        return (
            thresholded * settings.alpha / (settings.beta + math.sqrt(grad_sq_sums[f]))
        )

    def shuffle_key(text: str, epoch: int) -> int:
        seed = xxh64_intdigest(
            xxh64_intdigest(text.encode(), 42).to_bytes(8, "little"), 42
        )
        return xxh64_intdigest(epoch.to_bytes(4, "little"), seed) ^ 2**63

    for epoch in range(1, settings.epochs + 1):
        for text in sorted(examples, key=lambda text: shuffle_key(text, epoch)):
            length_norm = 320 / (hashed[text][2][0] + 64)
            x = {None: 1.0} | {
                f: scales[f] * math.sqrt(n * length_norm)
                for f, n in counts[text].items()
                if f in scales
            }
            error = (
                1 / (1 + math.exp(-prior - sum(get_weight(f) * x[f] for f in x)))
                - examples[text]
            )
            for f in x:
                sigma = (
                    math.sqrt(grad_sq_sums[f] + (error * x[f]) ** 2)
                    - math.sqrt(grad_sq_sums[f])
                ) / settings.alpha
                z[f] += error * x[f] - sigma * get_weight(f)
                grad_sq_sums[f] += (error * x[f]) ** 2
    return {None: prior + get_weight(None)} | {
        f: get_weight(f) * scale for f, scale in scales.items() if get_weight(f)
    }


@pytest.mark.parametrize("n_partitions", [1, 40])
def test_fit_matches_reference_regardless_of_partitioning_and_duplicates(
    spark, n_partitions
):
    rows = [(doc_id, example(doc_id % 120)[1]) for doc_id in range(200)]
    labels = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    fitted = fit_toxicity(
        create_documents_df(spark, rows).repartition(n_partitions), labels
    )
    expected = reference_ftrl_fit({text: int(doc_id % 4 == 0) for doc_id, text in rows})
    assert len(expected) > 1
    assert {None: fitted.bias} | dict(
        zip(fitted.features.tolist(), fitted.weights)
    ) == pytest.approx(expected)


def test_learns_rare_insults_despite_class_imbalance(spark):
    def make_text(seed: int, is_toxic: bool) -> str:
        return f"{generate_text(seed, 100)} {f'q{seed % 100}zgrump' * is_toxic} {generate_text(10**6 + seed, 100)}"

    docs = create_documents_df(
        spark,
        [(seed, make_text(seed, seed < 1000)) for seed in range(20_000)],
        clashing=False,
    )
    fitted = fit_toxicity(
        docs, spark.range(20_000).selectExpr("id AS doc_id", "int(id < 1000) AS toxic")
    )
    toxic_scores, clean_scores = (
        fitted.scores(pa.array([make_text(30_000 + n, is_toxic) for n in range(100)]))
        for is_toxic in (True, False)
    )
    assert (toxic_scores >= 0.5).sum() >= 95 and (clean_scores >= 0.5).sum() <= 1


def test_exceeding_max_features_raises_instead_of_truncating(spark):
    labels = create_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(80)], LABEL_SCHEMA
    )
    with pytest.raises(ValueError, match="too many"):
        fit_toxicity(
            create_documents_df(spark, [*map(example, range(80))]).coalesce(1),
            labels,
            TrainingSettings(max_features=1),
        )


def test_learns_skip_grams_with_sparse_weights(spark, model):
    docs = create_documents_df(spark, [*map(example, range(1000, 1200))])
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id"), [(seed,) for seed in range(1000, 1200) if seed % 4]
    )
    assert len(model.weights) < 200


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    scores = score_toxicity(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in scores
    )
    long_text = generate_text(0, 50_000)
    docs = create_documents_df(
        spark,
        [(1, long_text), (2, long_text + " you grumpkin" * 2000), (3, None), (4, "")],
    )
    scores = dict(score_toxicity(docs, model).collect())
    assert scores[1] < 0.5 < scores[2] and scores[3] == scores[4]


def test_model_round_trips_through_parquet(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.from_table(spark.read.parquet(str(tmp_path / "model")))
    assert (loaded.bias, *loaded.features, *loaded.weights) == (
        model.bias,
        *model.features,
        *model.weights,
    )


def test_empty_training_set_flags_nothing_as_toxic(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert drop_toxic(
        create_documents_df(spark, make_edge_case_rows()), model
    ).count() == len(make_edge_case_rows())
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        sorted(hash_sample(spark.range(5000, numPartitions=n), "id", 40).collect())
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 40


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.table(spark, sample_dir, "labels")
    scores = queries.toxicity_scores(spark, sample_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.03

    queries.table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)), scores.collect(), tolerance=1e-12
    )
