"""Shared helpers for document tables. All operators expect an integer `doc_id` column and a `text` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.plans.joins import materialize_join_side
from kindred.plans.scratch import measured

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit.

    By default, a batch of texts spans a whole partition, which both the JVM and Python hold off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_column() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def id_column() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, a non-null `text`, and any `extra_cols`."""
    return docs.select(id_column(), text_column(), *extra_cols)


def row_key(*extra_cols: str) -> Column:
    """Return a hash key for joining results back to their source rows, even with null or duplicate IDs."""
    return F.xxhash64(id_column(), text_column(), *extra_cols).alias("row_key")


def semi_join_on_keys(docs: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Return the full rows of `docs` whose `doc_id` and `key` match a `doc_id` and `row_key` in `keys_df`."""
    return _join_on_keys(docs, keys_df, key, "left_semi")


def anti_join_on_keys(docs: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Return the rows of `docs` that `semi_join_on_keys` excludes."""
    return _join_on_keys(docs, keys_df, key, "left_anti")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the full rows flagged as `kept`, matched on `doc_id` and `row_key` and deduplicated by ID and text."""
    key_counts = keep_flags.groupBy("doc_id", "row_key", "kept").count()
    key_counts, metrics = measured(
        key_counts, "count_if(kept AND count > 1) AS n_repeated"
    )
    unique_docs = anti_join_on_keys(
        docs, key_counts.filter("NOT kept OR count > 1"), row_key()
    )
    if not metrics["n_repeated"]:
        return unique_docs
    duplicate_docs = semi_join_on_keys(
        docs, key_counts.filter("kept AND count > 1"), row_key()
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _join_on_keys(
    docs: DataFrame, keys_df: DataFrame, key: Column, how: str
) -> DataFrame:
    """Join `docs` to `keys_df`. The texts are shuffled only if there are too many keys to broadcast."""
    join_keys = materialize_join_side(keys_df.select("doc_id", "row_key"))
    keyed_docs = docs.select(id_column(), key, F.struct("*").alias("document"))
    join_condition = (keyed_docs["row_key"] == join_keys["row_key"]) & keyed_docs[
        "doc_id"
    ].eqNullSafe(join_keys["doc_id"])
    return keyed_docs.join(join_keys, join_condition, how).select("document.*")
