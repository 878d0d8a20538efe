"""Join, key filter and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.plans.scratch import measured

# Broadcast row limit, and the estimated hash table bytes per row with a few numeric columns.
BROADCAST_ROWS, ROW_BYTES = 1_000_000, 100

# Maximum number of IN lists or ranges in a key predicate, and the number of bins used to choose the ranges.
FILTER_TERMS, FILTER_BINS = 40, 4096

# For IN lists longer than this setting, only the min and max values are pushed down to Parquet.
IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting the rows of skewed keys across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. The usual "aggregate by user,
    join back on user" meets neither condition, so a hot key such as a guest account stays in one task.
    Adding a key hash to the join keys gives the join a partitioning that no other operator shares, so the
    split always applies. One bit is enough; a full hash would add eight incompressible bytes to
    every shuffled row. A side that Spark has measured as small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = f"xxhash64({', '.join(keys)}) & 1 AS key_hash"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def spread_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], part_rows: int
) -> DataFrame:
    """Run a salted inner `skew_join` for keys that are skewed on both sides, where input size understates the cost.

    Each key's right rows are salted into buckets of about `part_rows` rows, and its left rows are replicated
    to every bucket. The right side is read twice.
    """
    keys, n_parts = list(keys), F.expr(f"ceil(count(*) / {part_rows}) AS n_parts")
    skewed_keys = materialize_join_side(
        right.groupBy(keys).agg(n_parts).filter("n_parts > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return skew_join(df, skewed_keys, keys, "left").selectExpr(
            *df.columns, f"{salt_expr} AS part"
        )

    left = add_salt(left, "explode(sequence(0L, nvl(n_parts, 1) - 1))")
    right = add_salt(
        right, f"pmod(xxhash64({', '.join(right.columns)}), nvl(n_parts, 1))"
    )
    return skew_join(left, right.hint("merge"), [*keys, "part"]).drop("part")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most `BROADCAST_ROWS` rows."""
    return df.hint("broadcast") if df.count() <= BROADCAST_ROWS else df


def materialize_join_side(df: DataFrame, extra_bytes_expr: str = "0") -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if the size observed during the write is small enough.

    `extra_bytes_expr` is a SQL expression for a row's size in bytes beyond a few numeric columns.
    """
    materialized, metrics = measured(
        df, f"nvl(sum({ROW_BYTES}L + {extra_bytes_expr}), 0) AS n_bytes"
    )
    return (
        materialized.hint("broadcast")
        if metrics["n_bytes"] <= BROADCAST_ROWS * ROW_BYTES
        else materialized
    )


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose integer `key` occurs in `keys_df`.

    The table is first filtered as in `prefilter_by_keys`. If there are too many keys to inline, a broadcast
    semi-join follows. The table is shuffled only when there are more than `BROADCAST_ROWS` keys.
    """
    keys = keys_df.select(key).dropna().distinct()
    predicate, is_exact = _build_key_predicate(keys, key)
    filtered = table.filter(predicate)
    return (
        filtered
        if is_exact
        else skew_join(filtered, broadcast_if_small(keys), key, "left_semi").select(
            table.columns
        )
    )


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of `filter_by_keys`, using predicate pushdown to skip Parquet pages of a sorted table."""
    return table.filter(
        _build_key_predicate(keys_df.select(key).dropna().distinct(), key)[0]
    )


def lookup_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a small DataFrame to a large table. Keys must be unique on both sides, and the first an integer.

    A left join cannot broadcast its left side and would shuffle the whole table, so the table is
    filtered on the first join key beforehand.
    """
    return df.join(filter_by_keys(table, df, keys[0]), list(keys), "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_all(summaries)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def _build_key_predicate(keys: DataFrame, key: str) -> tuple[str, bool]:
    """Return a SQL predicate matching all the distinct `keys`, and whether it is exact (no false positives)."""
    in_list_size = max(1, int(keys.sparkSession.conf.get(IN_FILTER_THRESHOLD_KEY)))
    key_values = sorted(row[0] for row in keys.take(FILTER_TERMS * in_list_size + 1))
    if len(key_values) <= FILTER_TERMS * in_list_size:
        in_clauses = (
            f"{key} BETWEEN {batch[0]}L AND {batch[-1]}L AND {key} IN ({', '.join(f'{value}L' for value in batch)})"
            for batch in batched(key_values, in_list_size)
        )
        return " OR ".join(["false", *in_clauses]), True

    min_key, max_key = keys.selectExpr(f"min({key})", f"max({key})").first()
    bins = keys.groupBy(
        F.expr(f"{key} DIV {(max_key - min_key) // FILTER_BINS + 1}L")
    ).agg(F.min(key), F.max(key))
    bin_ranges = sorted(row[1:] for row in bins.collect())
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(bin_ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            min_key,
            max_key,
            *(bound for gap in gaps[: FILTER_TERMS - 1] for bound in gap),
        ]
    )
    return (
        " OR ".join(
            f"{key} BETWEEN {start}L AND {end}L" for start, end in batched(bounds, 2)
        ),
        False,
    )
