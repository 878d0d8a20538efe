"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

The estimate is the mean and covariance of the subset of points whose covariance has the smallest determinant.
A concentration step (Rousseeuw and Van Driessen, 1999) refits on the points nearest to the current
estimate, which never increases the determinant. Each step is one aggregation over all points: moments
are summed per distance band, and the nearest bands are combined. A skewed group with a third of all points
therefore shuffles no more data than any other, and nothing is collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.matrices import matrix_inverse_sql, matrix
from kindred.plans.joins import skew_join
from kindred.plans.scratch import iterate

# Number of bands (log-scale buckets) per doubling of the distance.
BANDS = 24


def fit_robust_estimates(
    points: DataFrame, min_stddevs: Sequence[float], support: float, steps: int
) -> DataFrame:
    """Fit a `center` and `covariance` matrix per `pool` from the materialized points `x`.

    The squares of `min_stddevs` are added to the variances, which keeps the matrix invertible when most
    points share a coordinate value. Fitting starts from both the mean and the coordinate-wise median
    (Olive and Hawkins, 2010), and keeps the fit with the smaller determinant after `steps` iterations.
    """
    n_dims = len(min_stddevs)
    # Rounding to a grid means the exact median needs only a small frequency table per group.
    bin_widths = [stddev / 8 for stddev in min_stddevs]
    medians = ", ".join(
        f"median(rint(x[{i}] / {width}D)) * {width}D"
        for i, width in enumerate(bin_widths)
    )
    moments = points.groupBy("pool").agg(
        *_moment_aggregates(n_dims), F.expr(f"array({medians}) AS median")
    )
    center, covariance = _mean_covariance_sql(min_stddevs)
    diagonal_covariance = matrix(
        n_dims, lambda i, j: f"{min_stddevs[i] ** 2 * (i == j)}D"
    )
    initial_fits = moments.selectExpr(
        "pool",
        f"""inline(array(struct(0 AS start, {center} AS center, {covariance} AS covariance),
                         struct(1 AS start, median AS center, {diagonal_covariance} AS covariance)))""",
    )

    remaining_steps = iter(range(steps, -1, -1))

    def refit(fits: DataFrame) -> DataFrame | None:
        return (
            _run_concentration_step(points, fits, min_stddevs, support)
            if next(remaining_steps)
            else None
        )

    fits = iterate(with_precision(initial_fits), refit).groupBy("pool")
    best_fits = fits.agg(
        F.expr(
            "min_by(struct(center, covariance), struct(log_determinant, start)) AS best"
        )
    )
    return best_fits.select("pool", "best.*")


def shrink_estimates(
    estimates: DataFrame, parents: DataFrame, prior_points: float
) -> DataFrame:
    """Shrink each `pool`'s estimate, fitted on `n` points, toward the estimate of its `parent` pool.

    The result has the moments of a mixture of both distributions, so its variance grows where they differ. The
    pool's weight increases smoothly with `n`: 1% at a tenth of `prior_points`, and 98% at twice `prior_points`.
    """
    priors = parents.selectExpr(
        "pool AS parent", "center AS parent_center", "covariance AS parent_covariance"
    )
    pool_weight = f"-expm1(-pow(n / {float(prior_points)!r}D, 2)) AS share"
    center_diff = (
        "zip_with(center, parent_center, (own, parent) -> own - parent) AS gap"
    )
    return (
        skew_join(estimates, priors, "parent")
        .selectExpr("*", pool_weight, center_diff)
        .selectExpr(
            "pool",
            "transform(parent_center, (place, i) -> place + share * gap[i]) AS center",
            """transform(covariance, (cells, i) -> transform(cells, (cell, j) ->
                   share * cell + (1 - share) * (parent_covariance[i][j] + share * gap[i] * gap[j]))) AS covariance""",
        )
    )


def with_precision(estimates: DataFrame) -> DataFrame:
    """Add the `precision` matrix (inverse `covariance`) used by `distance`, and the covariance's `log_determinant`."""
    inverted = estimates.selectExpr(
        "*", f"{matrix_inverse_sql('covariance')} AS solved"
    )
    return inverted.selectExpr(
        *estimates.columns, "solved.inverse AS precision", "solved.log_determinant"
    )


def distance(n_dims: int) -> Column:
    """Return the Mahalanobis distance of `x` from `center`."""
    diff = [f"(x[{i}] - center[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * {diff[i]} * {diff[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return F.expr(f"sqrt(abs({' + '.join(terms)}))")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing this fraction of normally distributed points."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(squared_distance: float, dof: int) -> float:
    x, shape = squared_distance / 2, dof / 2
    return sum(
        exp((shape + n) * log(x) - x - lgamma(shape + n + 1))
        for n in range(int(3 * x) + 60)
    )


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    n_dims = len(min_stddevs)
    band = F.floor(BANDS * F.log2(1 + distance(n_dims))).alias("band")
    band_moments = (
        skew_join(points, fits, "pool")
        .groupBy("pool", "start", band)
        .agg(*_moment_aggregates(n_dims))
    )
    # Weight the boundary band by the fraction of its points needed to reach `support`.
    window = "PARTITION BY pool, start"
    n_needed = f"{support}D * sum(n) OVER ({window}) - sum(n) OVER ({window} ORDER BY band) + n"
    nearest = (
        band_moments.selectExpr("*", f"least(greatest(({n_needed}) / n, 0), 1) AS part")
        .groupBy("pool", "start")
        .agg(
            *(
                F.expr(f"sum(part * {name}) AS {name}")
                for name in band_moments.columns[3:]
            )
        )
    )
    # The central points of a normal distribution underestimate its covariance by this factor.
    consistency_factor = (
        _chi_square_cdf(chi_square_quantile(support, n_dims), n_dims + 2) / support
    )
    center, covariance = _mean_covariance_sql(min_stddevs, consistency_factor)
    return with_precision(
        nearest.selectExpr(
            "pool", "start", f"{center} AS center", f"{covariance} AS covariance"
        )
    )


def _moment_aggregates(n_dims: int) -> list[Column]:
    sums = [f"sum(x[{i}]) AS sum_{i}" for i in range(n_dims)]
    products = [
        f"sum(x[{i}] * x[{j}]) AS sum_{i}_{j}"
        for i, j in _upper_triangle_indices(n_dims)
    ]
    return [F.expr(moment) for moment in ("count(*) AS n", *sums, *products)]


def _mean_covariance_sql(
    min_stddevs: Sequence[float], consistency_factor: float = 1.0
) -> tuple[str, str]:
    """Build SQL for the mean and regularized covariance from the `_moment_aggregates` columns."""

    def build_entry_sql(i: int, j: int) -> str:
        raw_covariance = f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
        return f"{raw_covariance} / {consistency_factor!r}D + {min_stddevs[i] ** 2 * (i == j)}D"

    n_dims = len(min_stddevs)
    return f"array({', '.join(f'sum_{i} / n' for i in range(n_dims))})", matrix(
        n_dims, build_entry_sql
    )


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))
