"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kindred.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kindred-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/kindred-{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back, using the `spark` session if given.

    Unlike `checkpoint()`, Parquet allows downstream column pruning and gives the planner the actual
    size of the result for broadcast decisions. The files are deleted when the enclosing `scratch_scope`
    exits or, outside a scope, when the application exits.
    """
    spark = spark or df.sparkSession
    path = write_scratch(
        spark,
        lambda output_path: df.write.parquet(output_path, compression=compression),
    )
    return spark.read.schema(df.schema).parquet(path)


def measured(df: DataFrame, *aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with named SQL aggregates observed during the write, avoiding an extra job."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *map(F.expr, aggregates))),
        observation.get,
    )


def write_scratch(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Call `write` with a new scratch path, register the path for cleanup and return it."""
    path = new_scratch_path(spark, "scratch")
    write(path)
    _register_for_cleanup(spark, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the block's scratch files on exit. DataFrames materialized inside it are invalid afterwards."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _scoped_scratch_paths.reset(token)
        _delete_scratch_paths(spark, scratch_paths)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, read it back in `spark` and delete its intermediate scratch files."""
    with scratch_scope(spark) as scratch_paths:
        result = materialize(build(), spark)
        path = scratch_paths.pop()
    _register_for_cleanup(spark, path)
    return result


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply `step` to the materialized state until it returns None. Only the latest state is kept in storage."""
    spark = state.sparkSession
    with scratch_scope(spark) as scratch_paths:
        state = materialize(state)
        while (next_state := step(state)) is not None:
            state = materialize(next_state)
            _delete_scratch_paths(spark, scratch_paths[:-1])
            del scratch_paths[:-1]
        path = scratch_paths.pop(0)
    _register_for_cleanup(spark, path)
    return state


def _register_for_cleanup(spark: SparkSession, path: str) -> None:
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is None:
        scratch_dir = SharedPath(spark, path)
        scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    else:
        scratch_paths.append(path)


def _delete_scratch_paths(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        scratch_dir = SharedPath(spark, path)
        scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)
