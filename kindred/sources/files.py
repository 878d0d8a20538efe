"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Write options for Parquet files used for key lookups. A page is the smallest unit a filter can skip.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class SharedPath:
    """A path on HDFS, an object store or a local disk, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self.hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        ]

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file atomically. Raise `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(self.hadoop_path.toString())
        temp_path = self.hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, self.hadoop_path):
            raise FileExistsError(self.hadoop_path.toString())
