"""Single-pass computation of multiple summaries of a DataFrame."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(
    df: DataFrame, summaries: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per summary and group. Each summary is a SQL select list of labels and aggregates.

    Unlike unpivoting the input and grouping by a label, this does not multiply the input rows. Without `by`,
    every summary is returned even when the input is empty.
    """
    structs = ", ".join(f"struct({summary})" for summary in summaries)
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({structs}) AS summaries"))
        .selectExpr(*by, "inline(summaries)")
    )
