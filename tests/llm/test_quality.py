import random

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm import queries, queries_sql
from kindred.llm.quality import (
    COUNT_COLUMNS,
    FEATURES,
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from kindred.llm.robust import chi_square_quantile, fit_robust_estimates
from kindred.plans.scratch import materialize
from tests.compare import assert_rows, assert_same_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
)


def make_table_row_text(seed: int) -> str:
    return " | ".join(generate_text(seed, 150).split())


def test_text_statistics_match_worked_example(spark):
    eight_gram = "a b c d e f g h"
    rows = [
        (1, f"{eight_gram} x {eight_gram} y"),
        (2, "z " * 9),
        (3, "z " * 8),
        (4, "<é😀> #\n \n \nb\nb\nb \nb\r"),
        (5, ""),
    ]
    counts_df = compute_text_statistics(
        create_documents_df(spark, rows).select("doc_id", "text")
    ).select("doc_id", *COUNT_COLUMNS)
    expected = [
        (1, 18, 18, 0, 0, 16),
        (2, 9, 9, 0, 0, 9),
        (3, 8, 8, 0, 0, 0),
        (4, 6, 9, 3, 1, 0),
        (5, 0, 0, 0, 0, 0),
    ]
    assert_rows(counts_df, expected)


def test_text_statistics_do_not_truncate_long_texts(spark):
    unique_words = " ".join(f"w{number:06d}" for number in range(200_000))
    docs_df = create_documents_df(
        spark, [(1, "echo " * 200_000), (2, f"{unique_words} {unique_words[:79]}")]
    ).select("doc_id", "text")
    counts_df = compute_text_statistics(docs_df).select(
        "doc_id", "n_words", "n_repeat_words"
    )
    assert_rows(counts_df, [(1, 200_000, 200_000), (2, 200_010, 20)])


def test_text_statistics_match_reference_sql(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# "], [9, 5, 2, 1], k=n))
        for n in range(150)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + [
        "echo " * 400,
        generate_text(0, 300) * 2,
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", "text"
    )
    expected = run_sql(queries_sql.TEXT_STATISTICS, documents=docs_df).drop_columns(
        "base_failed"
    )
    assert_same_table(
        compute_text_statistics(docs_df).select("doc_id", *COUNT_COLUMNS).toArrow(),
        expected,
    )


def test_chi_square_quantiles_match_known_values():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 6), (0.975, 2), (0.999, 10)]
    ]
    assert actual == pytest.approx([3.841, 5.348, 7.378, 29.588], abs=1e-3)


def test_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 4]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    contaminated = np.vstack([clean[:4800], rng.normal([8, -6, 3], 0.1, (1200, 3))])
    table = pa.table(
        {"pool": ["clean"] * 6000 + ["spoiled"] * 6000, "x": [*clean, *contaminated]}
    )
    estimates_df = fit_robust_estimates(
        materialize(spark.createDataFrame(table)), [0.01] * 3, support=0.7, steps=6
    )
    estimates = {
        pool: (center, np.array(fitted_cov))
        for pool, center, fitted_cov in estimates_df.collect()
    }
    assert estimates["clean"][1] == pytest.approx(covariance, abs=0.2)
    for center, fitted_cov in estimates.values():
        assert center == pytest.approx([1, 2, 3], abs=0.1)
        assert fitted_cov / fitted_cov[0, 0] == pytest.approx(covariance, abs=0.25)


def test_detects_outliers_per_source(spark, without_python):
    rows = [
        (seed, generate_text(seed, 40 + 3 * seed), "en", "stories")
        for seed in range(100)
    ]
    rows += [(seed, make_table_row_text(seed), "en", None) for seed in range(100, 170)]
    rows += [
        (200, make_table_row_text(1), "en", "stories"),
        (201, generate_text(1, 150), "en", None),
    ]
    rows += [
        (202 + seed, generate_text(seed, 150).upper(), "en", "stories")
        for seed in range(20)
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang", "source"), rows[:170])


def reference_mahalanobis_distances(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(covariance), points - center
        )
    )


def reference_robust_estimate(
    points: np.ndarray, parent: tuple | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a minimum covariance determinant (MCD) estimate, shrunk towards `parent` if given.

    Runs five concentration steps from each of two initial estimates, using exactly the nearest 70% of points.
    """
    variance_floors = np.diag(np.square([*FEATURES.values()]))
    fits = []
    for center, covariance in (
        (points.mean(0), np.cov(points.T, bias=True) + variance_floors),
        (np.median(points, 0), variance_floors),
    ):
        for _ in range(5):
            sorted_points = points[
                np.argsort(reference_mahalanobis_distances(points, center, covariance))
            ]
            weights = np.clip(0.7 * len(points) - np.arange(len(points)), 0, 1)
            # Consistency correction: the central 70% of a six-dimensional Gaussian has 0.6973 of its variance.
            center = np.average(sorted_points, 0, weights)
            covariance = (
                np.cov(sorted_points.T, bias=True, aweights=weights) / 0.6973
                + variance_floors
            )
        fits.append((center, covariance))
    center, covariance = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    if parent is None:
        return center, covariance
    group_weight = 1 - np.exp(-((len(points) / 20) ** 2))
    delta = center - parent[0]
    return parent[0] + group_weight * delta, group_weight * covariance + (
        1 - group_weight
    ) * (parent[1] + group_weight * np.outer(delta, delta))


def test_distances_match_reference_across_source_sizes_without_discontinuity(spark):
    rows = [
        (
            seed,
            generate_text(seed, 60 + seed % 200),
            "en" if seed % 40 else "de",
            "stories",
        )
        for seed in range(600)
    ]
    for size in (1, 8, 25, 59, 60):
        rows += [
            (
                1000 * size + n,
                make_table_row_text(1000 * size + n),
                "en",
                f"tables{size}",
            )
            for n in range(size)
        ]
    docs_df = create_documents_df(spark, rows, clashing=False)
    features_df = compute_text_statistics(docs_df).selectExpr(
        "doc_id", "lang", "source", f"array({', '.join(FEATURES)}) AS x"
    )
    results_pdf = (
        features_df.join(evaluate_quality(docs_df), "doc_id").toArrow().to_pandas()
    )

    corpus_estimate = reference_robust_estimate(np.stack(results_pdf.x))
    for (language, _), group in results_pdf.groupby(["lang", "source"]):
        estimate = reference_robust_estimate(
            np.stack(group.x),
            reference_robust_estimate(
                np.stack(results_pdf.x[results_pdf.lang == language]), corpus_estimate
            ),
        )
        assert group.distance.to_numpy() == pytest.approx(
            reference_mahalanobis_distances(np.stack(group.x), *estimate), 0.03, 0.03
        )
    assert results_pdf.source[~results_pdf.kept].tolist() == ["tables1"]


def test_evaluates_every_edge_case_row(spark):
    results_df = evaluate_quality(
        create_documents_df(spark, make_edge_case_rows())
    ).selectExpr("doc_id", "base_failed", "kept", "distance >= 0")
    failed_rows = [
        (doc_id, True, False, None) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert_rows(
        results_df,
        failed_rows
        + [
            (row[0], False, True, True)
            for row in make_edge_case_rows()[len(EDGE_CASE_TEXTS) :]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_drops_low_quality_corpus_documents_and_keeps_the_rest(spark, sample_dir):
    results_df = queries.quality_verdicts(spark, sample_dir)
    expected = run_sql(
        queries_sql.TEXT_STATISTICS,
        documents=queries.table(spark, sample_dir, "documents"),
    )
    assert_same_table(results_df.drop("kept", "distance").toArrow(), expected)
    assert results_df.where("base_failed AND kept").isEmpty()
    labelled_df = results_df.where("NOT base_failed").join(
        queries.table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "double(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
