from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def without_python(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if the physical plan of any Parquet write contains a Python operator or a cross join."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield
    forbidden_operators = ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    assert plans and not [
        operator for operator in forbidden_operators if operator in "".join(plans)
    ]
