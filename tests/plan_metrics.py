"""Test helpers for inspecting executed Spark plans and collecting scan and shuffle metrics."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def children(node: JavaObject) -> list[JavaObject]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    return [node.children().apply(i) for i in range(node.children().size())]


def find_scan_paths(df: DataFrame, table_name: str = "") -> Iterator[list[JavaObject]]:
    """Yield the path of plan nodes from each Parquet scan of the given table up to the root."""

    def walk(path: list[JavaObject]) -> Iterator[list[JavaObject]]:
        if path[0].nodeName().startswith("Scan parquet"):
            if f"/{table_name}" in path[0].relation().location().rootPaths().mkString():
                yield path
        for child in children(path[0]):
            yield from walk([child, *path])

    return walk([df._jdf.queryExecution().executedPlan()])


def count_scanned_rows(df: DataFrame, table_name: str = "") -> int:
    """Execute the plan and return the number of rows read from the table after Parquet data skipping."""
    count_df = df.groupBy().count()
    count_df.collect()
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan, *_ in find_scan_paths(count_df, table_name)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action in a local session and return the size in bytes of the shuffle files it leaves on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def measure_total_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Like `measure_shuffle_bytes`, but include files Spark cleans up during the action so runs are comparable."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def poll_file_sizes() -> None:
        should_stop = False
        while not should_stop:
            should_stop = stop_event.wait(0.02)
            for file in list_shuffle_files() - existing_files - file_sizes.keys():
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size

    existing_files = list_shuffle_files()
    file_sizes = {}
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_file_sizes)
        try:
            action()
        finally:
            stop_event.set()
        poll_future.result()
    return sum(file_sizes.values())
