"""Test helpers for comparing actual and expected results, ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

# Rounded sums can differ between engines by one in the ninth decimal place.
TOLERANCE = 1e-8


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats within `TOLERANCE`."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            equal = np.isclose(
                actual_col.fill_null(np.inf),
                expected_col.fill_null(np.inf),
                rtol=1e-12,
                atol=TOLERANCE,
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~equal)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows:\n"
            f"{actual.take(mismatches[:3]).to_pylist()}\n{expected.take(mismatches[:3]).to_pylist()}"
        )


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-6
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, comparing floats within `tolerance`."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 4) if isinstance(value, float) else value)
            for value in row
        ]

    actual_rows = sorted(map(tuple, actual.collect()), key=sort_key)
    assert actual_rows == [
        tuple(
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=sort_key)
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    columns = {}
    for field in table.schema:
        column = table[field.name]
        if pa.types.is_list(field.type):
            column = pa.chunked_array([map(str, column.to_pylist())], pa.string())
        elif pa.types.is_timestamp(field.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        columns[field.name] = column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
