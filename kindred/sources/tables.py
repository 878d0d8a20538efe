"""Output tables with atomic writes that are safe to interrupt.

Each write creates a new commit directory, followed by a versioned manifest listing the active commits.
Readers therefore never see a partial write, and files are never overwritten. A write can carry a label,
such as a micro-batch ID, as an idempotency key: repeating a label is a no-op, so retries are safe.
Concurrent writers are not supported.

All files are stored in underscore-prefixed subdirectories. Spark and other readers ignore these, so
reading the table's root path directly cannot mix current and superseded rows.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kindred.sources.files import SMALL_PAGE_OPTIONS, SharedPath

# Compact this many deltas of one generation into a single delta of the next. This keeps both the number of
# active commits and the write amplification logarithmic.
MERGED_DELTAS = 8

# Write options for sorted tables, which are written once and serve many lookups.
SORTED_WRITE_OPTIONS = SMALL_PAGE_OPTIONS | {"parquet.compression": "zstd"}


class MissingTableError(LookupError):
    """Raised when the table has no completed commit to read."""


@dataclass(frozen=True)
class Table:
    """A versioned output table. Upserts require a `key`, which does not have to be unique.

    Each commit is sorted by `sorted_by` to enable data skipping for filters on those columns. The
    manifest records the schema, key and format, so readers only need the path.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    file_format: str = "parquet"

    def create(self, build_df: Callable[[], DataFrame], label: str = "") -> DataFrame:
        """Create the table from `build_df()` if it does not exist, then return its contents."""
        if not self.exists():
            self.replace(build_df(), label)
        return self.read()

    def replace(self, df: DataFrame, label: str = "") -> bool:
        """Overwrite the table with `df`. As with `append` and `upsert`, return whether the write was applied."""
        return self._write(df, False, label)

    def append(self, df: DataFrame, label: str = "") -> bool:
        """Append rows to an unkeyed table."""
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it")
        return self._write(df, True, label)

    def upsert(
        self, df: DataFrame, label: str = "", deleted_keys: DataFrame | None = None
    ) -> bool:
        """Upsert `df`, replacing all existing rows with matching keys, and delete rows matching `deleted_keys`."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        changes = df.selectExpr("*", "false AS is_deleted")
        if deleted_keys is not None:
            tombstones = deleted_keys.selectExpr(*self.key, "true AS is_deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, True, label)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        manifest = self._finished()
        base = manifest["base"]
        deltas = manifest["deltas"]
        key = manifest["key"]
        if not key or not deltas:
            return self._load(manifest, base + deltas).drop("commit", "is_deleted")
        changes = self._merged(manifest, deltas)
        upserted_df = changes.filter("NOT is_deleted").drop("is_deleted")
        if not base:
            return upserted_df
        unchanged_df = self._load(manifest, base).join(
            self._load(manifest, deltas), key, "left_anti"
        )
        return unchanged_df.select(upserted_df.columns).union(upserted_df)

    def read_label(self, label: str) -> DataFrame:
        """Return the rows written under `label`."""
        manifest = self._labelled(label)
        if not manifest:
            raise MissingTableError(f"No finished commit {label!r} at {self.path}")
        return self._load(manifest, [manifest["written"]]).drop("commit", "is_deleted")

    def folders(self) -> list[str]:
        """Return the active commit directories. Other tools can read them directly if the table has no upserts."""
        manifest = self._finished()
        return [
            self._folder(commit) for commit in manifest["base"] + manifest["deltas"]
        ]

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def has_label(self, label: str) -> bool:
        return self._labelled(label) is not None

    def last_label(self) -> str | None:
        """Return the most recently committed label, if any."""
        return self._latest()["last_label"]

    def _write(self, df: DataFrame, is_delta: bool, label: str) -> bool:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label is made of letters, digits, '_' and '-', got {label!r}"
            )
        if label and self.has_label(label):
            return False
        prev_manifest = self._latest()
        commit = self._commit(df, generation=0)
        base, deltas = (
            (prev_manifest["base"], [*prev_manifest["deltas"], commit])
            if is_delta
            else ([commit], [])
        )
        manifest = {
            "version": prev_manifest["version"] + 1,
            "label": label,
            "last_label": label or prev_manifest["last_label"],
            "schema": df.drop("is_deleted").schema.jsonValue(),
            "key": list(self.key),
            "format": self.file_format,
            "written": commit,
            "base": base,
            "deltas": deltas,
        }
        while (
            len(deltas) >= MERGED_DELTAS
            and deltas[-MERGED_DELTAS]["generation"] == deltas[-1]["generation"]
        ):
            compacted_df = self._merged(manifest, deltas[-MERGED_DELTAS:]).hint(
                "rebalance", *self.partition_by
            )
            deltas[-MERGED_DELTAS:] = [
                self._commit(compacted_df, deltas[-1]["generation"] + 1)
            ]
        if label:
            SharedPath(
                self.spark,
                f"{self.path}/_labels/{label}/{manifest['version']}.{commit['name']}",
            ).create("")
        self._manifest_file(manifest["version"]).create(json.dumps(manifest))
        return True

    def _commit(self, df: DataFrame, generation: int) -> dict:
        commit = {
            "name": f"{self._latest()['version'] + 1:010d}.{uuid.uuid4().hex[:8]}",
            "generation": generation,
        }
        writer = (
            df.orderBy(*self.sorted_by).write.options(**SORTED_WRITE_OPTIONS)
            if self.sorted_by
            else df.write
        )
        writer.save(
            self._folder(commit),
            self.file_format,
            partitionBy=list(self.partition_by) or None,
        )
        return commit

    def _merged(self, manifest: dict, deltas: list[dict]) -> DataFrame:
        """Merge delta commits. For keyed tables, keep only the rows from each key's latest commit."""
        df = self._load(manifest, deltas)
        if manifest["key"] and len(deltas) > 1:
            last_commit = F.max("commit").over(Window.partitionBy(manifest["key"]))
            df = df.withColumn("last_commit", last_commit).filter(
                "commit = last_commit"
            )
        return df.drop("commit", "last_commit")

    def _load(self, manifest: dict, commits: list[dict]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add("commit", "string")
        if manifest["key"]:
            schema.add("is_deleted", "boolean")
        reader = self.spark.read.option("basePath", f"{self.path}/_commits")
        return reader.load(
            list(map(self._folder, commits)), manifest["format"], schema
        ).select(schema.names)

    def _folder(self, commit: dict) -> str:
        return f"{self.path}/_commits/commit={commit['name']}"

    def _manifest_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_manifests/{version:010d}.json")

    def _latest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        upper = 1
        while self._manifest_file(upper).exists():
            upper *= 2
        if upper == 1:
            return {"version": 0, "last_label": None, "base": [], "deltas": []}
        next_version = bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda v: not self._manifest_file(v).exists(),
        )
        return json.loads(self._manifest_file(next_version - 1).read_text())

    def _finished(self) -> dict:
        manifest = self._latest()
        if not manifest["version"]:
            raise MissingTableError(f"No finished table at {self.path}")
        return manifest

    def _labelled(self, label: str) -> dict | None:
        """Return the manifest for `label`, if any. Each write attempt records its target version in a marker file."""
        for marker in SharedPath(
            self.spark, f"{self.path}/_labels/{label}"
        ).child_names():
            manifest_file = self._manifest_file(int(marker.partition(".")[0]))
            if (
                manifest_file.exists()
                and (manifest := json.loads(manifest_file.read_text()))["label"]
                == label
            ):
                return manifest
        return None


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, partition_by=partition_by)
    table.replace(df)
    return table.read()
