"""Top-n, row numbering and running totals that avoid sorting a whole table or a skewed group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.plans.scratch import materialize

# Per the Spark docs, monotonically_increasing_id() uses this many low bits for the row and the rest for the partition.
ROW_COUNTER_BITS = 33

# True if unread rows with scores up to `ceiling` and ids starting at `first_id` could displace the last top-n entry.
CAN_ENTER_TOP_N = "last_score IS NULL OR ceiling > last_score OR (ceiling = last_score AND first_id < last_id)"

Order = Sequence[Column | str]


def top_n(df: DataFrame, keys: Order, order_by: Order, n: int) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based `rank`.

    Each input partition is first limited to `n` rows per group. Spark does this automatically before the
    shuffle when `n` is at most `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _top_n_by_window(
            df.withColumn("slice", F.spark_partition_id()),
            [*keys, "slice"],
            order_by,
            n,
        ).drop("slice")
    return _top_n_by_window(df, keys, order_by, n).withColumn(
        "rank", F.expr("CAST(rank AS BIGINT)")
    )


def number_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df`, add a consecutive 0-based `position` in row order, and return it with the row count."""
    materialized = materialize(
        df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_expr = f"shiftright(position, {ROW_COUNTER_BITS})"
    sizes = dict(materialized.groupBy(F.expr(partition_expr)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    shifts = ", ".join(
        f"{offset - (index << ROW_COUNTER_BITS)}L"
        for index, offset in enumerate(offsets)
    )
    position = F.expr(f"position + array({shifts})[CAST({partition_expr} AS INT)]")
    return materialized.withColumn("position", position), offsets[-1]


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    """Add the cumulative sum (`running_total`) and the group sum (`group_total`) of `value_col`."""
    renames = {
        f"{value_col}_total": "group_total",
        f"{value_col}_so_far": "running_total",
    }
    return running_sums(df, keys, order_by, [value_col]).withColumnsRenamed(renames)


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add the group sum (`<col>_total`) and the cumulative sum (`<col>_so_far`) of each column in `value_cols`.

    Groups are range-partitioned. Each partition is summed independently and offset by the group's totals
    from the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(*(F.sum(col).alias(col) for col in value_cols))
        .select(
            *keys,
            "slice",
            *(
                (F.sum(col).over(group_window.orderBy("slice")) - F.col(col)).alias(
                    f"{col}_carried"
                )
                for col in value_cols
            ),
            *(
                F.sum(col).over(group_window).alias(f"{col}_total")
                for col in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*keys, "slice"])
        .withColumns(
            {
                f"{col}_so_far": F.col(f"{col}_carried")
                + F.sum(col).over(running_window)
                for col in value_cols
            }
        )
        .drop("slice", *(f"{col}_carried" for col in value_cols))
    )


def _top_n_by_window(df: DataFrame, keys: Order, order_by: Order, n: int) -> DataFrame:
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"rank <= {n:d}")
