"""Rounding for ranking scores and reported metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9
METRIC_DECIMALS = 4


def round_score(score: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round half away from zero, so that floating-point summation order does not affect rankings.

    Uses plain arithmetic because the built-in `round` allocates a decimal for every row.
    """
    factor = 10.0**decimals
    return (score * factor + F.signum(score) * 0.5).cast("long") / factor


def round_metric(metric: Column) -> Column:
    """Round a reported metric to four decimal places, using half-up rounding."""
    return F.round(metric, METRIC_DECIMALS)
