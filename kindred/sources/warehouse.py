"""Read input tables from `<folder>/<name>.parquet`, which can be a Parquet file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kindred.sources.deliveries import Delivery

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, rated_at timestamp",
    "train_ratings": "user_id long, item_id long, rating double",
    "test_ratings": "user_id long, item_id long, rating double",
    "rating_updates": (
        "update_id long, user_id long, item_id long, rating double, rated_at timestamp, received_at timestamp"
    ),
    "movies": "item_id long, title string",
    "personal_sheets": "user_id long, item_id long, title string, rating double",
    "rating_files": (
        "file_id long, file_kind string, sep string, expected_lines long, max_user_id long, max_item_id long"
    ),
    "rating_lines": "file_id long, line_no long, line_text string",
    "sheet_files": "sheet_id long, user_id long, sep string, expected_lines long",
    "sheet_lines": "sheet_id long, line_no long, line_text string",
}

# Approximate micro-batch input size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class Warehouse:
    """A directory of input tables, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # File streams require a plain path to be a directory, so use a glob to also support a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def rating_files(self) -> Delivery:
        """Return the raw rating files landed in the warehouse."""
        return Delivery(self.table("rating_files"), self.table("rating_lines"))

    def sheet_files(self) -> Delivery:
        """Return the raw personal rating sheets landed in the warehouse."""
        return Delivery(
            self.table("sheet_files").withColumnRenamed("sheet_id", "file_id"),
            self.table("sheet_lines").withColumnRenamed("sheet_id", "file_id"),
        )
