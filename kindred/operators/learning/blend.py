"""A least-squares blend of several predictors."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kindred.operators.predictors import (
    TrainingSet,
    normalize_model_names,
    predict_many,
)

BLENDED_MODELS = ("user", "item", "baseline", "knn")

# Eigenvalues below this fraction of the largest variance are numerical noise from collinear predictors.
COLLINEARITY_CUTOFF = 1e-10


def fit_blend_weights(
    training: TrainingSet, test: DataFrame, models: Sequence[str] = BLENDED_MODELS
) -> DataFrame:
    """Fit a least-squares `weight` for each `term` (the models and 'intercept') on the held-out ratings.

    Every row also has the blend's `rmse` on the `n_rows` that all models can score. Spark aggregates those
    rows into means and covariances, and the weights are solved on the driver.
    """
    models = normalize_model_names(models)
    columns = [*(f"{model}_prediction" for model in models), "rating"]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n_rows, means, covariances = (
        predict_many(training, test, models)
        .dropna(subset=columns)
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'nvl(avg({column}), 0D)' for column in columns)})",
            f"array({', '.join(f'nvl(covar_pop({columns[i]}, {columns[j]}), 0D)' for i, j in index_pairs)})",
        )
        .first()
    )
    cov_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = value

    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix[:-1, :-1])
    is_signal = eigenvalues > COLLINEARITY_CUTOFF * cov_matrix.max()
    weights = eigenvectors[:, is_signal] @ (
        cov_matrix[-1, :-1] @ eigenvectors[:, is_signal] / eigenvalues[is_signal]
    )
    intercept = means[-1] - weights @ means[:-1]
    residual_coeffs = np.append(weights, -1.0)
    rmse = (
        np.sqrt(abs(residual_coeffs @ cov_matrix @ residual_coeffs)) if n_rows else None
    )
    terms = [*models, "intercept"]
    return test.sparkSession.createDataFrame(
        pa.table(
            {
                "term": terms,
                "weight": [*weights, intercept],
                "rmse": pa.array([rmse] * len(terms), pa.float64()),
                "n_rows": [n_rows] * len(terms),
            }
        )
    )
