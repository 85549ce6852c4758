"""Upserts on plain Parquet, for clusters without a transactional table format."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from trackflow.sources.datasets import conform_to_schema, create_empty_df
from trackflow.sources.filesystem import list_folders_with_marker, stored_bytes

_METADATA_SCHEMA = "_version bigint, _removed boolean"
_CHANGES_BETWEEN_SIZE_CHECKS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Each upsert writes only its own rows to a new versioned folder and is committed once Spark writes ``_SUCCESS``,
    so an interrupted write leaves the table unchanged. Reads return the latest row for each key.
    When the changes outgrow the latest snapshot, they are compacted into a new one. Folders older than the latest
    snapshot are not needed for current reads and can be left to a retention policy. Concurrent writers are unsupported.

    A table without keys is append-only and is read without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(map(_parse_version, self._complete_folders()), default=None)

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no commits, or none before the given version."""
        return not self._live_folders(before)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state before the given version."""
        folders = self._live_folders(before)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, {_METADATA_SCHEMA}").parquet(
            *folders
        )
        if len(folders) > 1 and self.keys:
            value_struct = struct(
                *(name for name in df.columns if name not in self.keys)
            )
            latest_df = df.groupBy(*self.keys).agg(
                max_by(value_struct, "_version").alias("newest")
            )
            df = latest_df.select(*self.keys, "newest.*")
        return conform_to_schema(df.filter(~col("_removed")), self.schema)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have unique keys, and delete any keys in ``replacing`` that are absent from it.

        Streaming jobs pass their batch ID as ``version``, which makes writes idempotent when a batch is replayed.
        """
        latest_version = self.last_version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif latest_version is not None and version <= latest_version:
            # A stateful stream commits its state only when the whole batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        changes = df.withColumn("_removed", lit(False))
        if replacing is not None:
            deleted_keys = replacing.select(*self.keys).subtract(df.select(*self.keys))
            changes = changes.unionByName(
                deleted_keys.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        self._write(
            changes, "snapshot" if latest_version is None else "changes", version
        )
        self._fold_changes(version)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose keys are not yet in the table, leaving existing rows unchanged."""
        self.upsert(
            df if self.is_new() else df.join(self.read(), list(self.keys), "left_anti")
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        latest_version = self.last_version()
        self._write(
            df.withColumn("_removed", lit(False)),
            "snapshot",
            0 if latest_version is None else latest_version + 1,
        )

    def _write(self, df: DataFrame, commit_type: str, version: int) -> None:
        output_df = conform_to_schema(
            df.withColumn("_version", lit(version)),
            f"{self.schema}, {_METADATA_SCHEMA}",
        )
        output_df.write.parquet(
            f"{self.path}/{commit_type}-{version:012d}-{uuid.uuid4().hex}"
        )

    def _fold_changes(self, version: int) -> None:
        snapshot_folder, *change_folders = self._live_folders()
        if not change_folders or len(change_folders) % _CHANGES_BETWEEN_SIZE_CHECKS:
            return
        if sum(
            stored_bytes(self.spark, folder) for folder in change_folders
        ) >= stored_bytes(self.spark, snapshot_folder):
            self._write(
                self.read().withColumn("_removed", lit(False)), "snapshot", version
            )

    def _complete_folders(self) -> list[str]:
        return [
            name
            for name in list_folders_with_marker(self.spark, self.path)
            if name.startswith(("snapshot-", "changes-"))
        ]

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and its subsequent change folders, in version order."""
        folder_names = [
            name
            for name in self._complete_folders()
            if before is None or _parse_version(name) < before
        ]
        if not folder_names:
            return []
        snapshot_folder = max(
            name for name in folder_names if name.startswith("snapshot")
        )
        change_folders = sorted(
            name
            for name in folder_names
            if _parse_version(name) > _parse_version(snapshot_folder)
        )
        return [f"{self.path}/{name}" for name in (snapshot_folder, *change_folders)]


def _parse_version(folder_name: str) -> int:
    return int(folder_name.split("-")[1])
