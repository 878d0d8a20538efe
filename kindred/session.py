"""SparkSession helpers with default settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to handle skewed keys; see kindred.plans.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Ratings compress to a few bytes each, so even 1 MB of shuffle data is worth splitting across partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Push down each value of IN lists up to this size for Parquet page skipping; see kindred.plans.joins.
    "spark.sql.parquet.pushdown.inFilterThreshold": "250",
    # Every sort and aggregation starts by zeroing a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # AQE regenerates the full plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("kindred").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply `settings` to the clone, so other jobs are unaffected."""
    # `newSession` would lose runtime configuration, such as credentials for the shared directory.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
