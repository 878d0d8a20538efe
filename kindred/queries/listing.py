"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kindred.queries import (
    curation,
    evaluation,
    ingest,
    prediction,
    recommendation,
    similarity,
    statistics,
    streams,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    studies,
    ingest,
    curation,
    statistics,
    similarity,
    prediction,
    evaluation,
    recommendation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
