"""Shared streaming utilities: deduplication, state store settings and exactly-once writes to tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.plans.scratch import materialize, scratch_scope
from kindred.sources.tables import Table

# State is unbounded, so store it on disk rather than on the heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamJob:
    """A job's running streaming queries, with its output table and that table's `schema`."""

    queries: Sequence[StreamingQuery]
    table: Table
    schema: str

    def current(self) -> DataFrame:
        """Return the current results, or an empty DataFrame if nothing has been written yet."""
        return (
            self.table.read()
            if self.table.exists()
            else self.table.spark.createDataFrame([], self.schema)
        )

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the results."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.current()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by `update_id`, keeping the first record received."""
    return updates.dropDuplicates(["update_id"])


def start_query(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that calls `handler` with each batch's new or updated rows and a label stable across retries.

    The batch is materialized first. This runs its stateful operators exactly once, even if the handler skips
    work on a retry, and lets the handler run in the caller's session, where AQE handles skewed keys.
    """
    spark = stream.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch_df, spark), f"batch-{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, so the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_defaults(spark, settings):
        return writer.start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query starts and copies the session config."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
