"""Build an in-memory index for each bounded tile of rows and stream any number of queries against it."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kindred.plans.joins import union_all

QueryHandler = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def query_tiles(
    data: DataFrame,
    queries: DataFrame,
    n_tasks: int,
    index_fn: Callable[[pa.Table], QueryHandler],
    schema: pa.Schema,
) -> DataFrame:
    """Call `index_fn` once per `tile` of `data`, then apply the returned handler to that tile's query batches.

    Unlike a cogroup, this never buffers all of a tile's queries, so more queries do not require replicating the tile.
    """

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_key, handler = None, None
        for sort_key, chunks in groupby(
            _split_by_turn(batches), lambda chunk: chunk["turn"][0].as_py()
        ):
            if sort_key % 2 == 0:
                query_key = sort_key + 1
                handler = index_fn(pa.Table.from_batches(chunks))
            elif sort_key == query_key:
                for chunk in chunks:
                    yield from handler(chunk)

    combined = union_all(
        [
            data.selectExpr("*", "2 * tile AS turn"),
            queries.selectExpr("*", "2 * tile + 1 AS turn"),
        ]
    )
    # Assign tiles round-robin, since hash partitioning a few tiles would leave some cores with two and others idle.
    partitioned = combined.selectExpr(
        "*", f"CAST(tile % {n_tasks} AS INT) AS task"
    ).repartitionById(n_tasks, "task")
    return partitioned.sortWithinPartitions("turn").mapInArrow(
        query_partition, from_arrow_schema(schema)
    )


def _split_by_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains a single `turn` value."""
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["turn"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in pairwise(boundaries))
