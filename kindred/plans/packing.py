"""Serialization of row batches into compressed binary values to reduce shuffle size."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of rows that a task buffers before packing them by target partition.
BUFFER_BYTES = 64 << 20


def repartition_packed(df: DataFrame, n_partitions: int, *columns: str) -> DataFrame:
    """Produce the same partitions as `df.repartition(n_partitions, *columns)` by shuffling compressed batches."""
    with_partition_id = df.select(F.pmod(F.hash(*columns), F.lit(n_partitions)), "*")
    packed = with_partition_id.mapInArrow(
        _pack_by_partition, "partition int, entries binary"
    )
    return packed.repartitionById(n_partitions, "partition").mapInArrow(
        unpack_entries, df.schema.toNullable()
    )


def pack_table(table: pa.Table) -> bytes:
    encodings = {
        field.name: "DELTA_BINARY_PACKED"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    options = {
        "column_encoding": encodings,
        "use_dictionary": table.drop_columns(list(encodings)).column_names,
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **options
    )
    return sink.getvalue().to_pybytes()


def unpack_table(payload: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def unpack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["entries"]:
            yield from unpack_table(payload).to_batches()


def _pack_by_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        partition_ids = table.column(0).to_numpy()
        table = table.remove_column(0)
        order = np.argsort(partition_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            yield pa.record_batch(
                {
                    "partition": partition_ids[indices[:1]],
                    "entries": [pack_table(table.take(indices))],
                }
            )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
