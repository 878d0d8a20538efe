"""Fault injection for failing a job between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kindred.sources.tables import Table


@contextmanager
def stopped_after_writing(table_name: str) -> Iterator[None]:
    """Inject an error right after the first write to `table_name` and assert that the block raises it."""
    original_write = Table._write

    def write_then_fail(table: Table, *args) -> bool:
        written = original_write(table, *args)
        if written and table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped for the test")
        return written

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield
