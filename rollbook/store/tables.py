"""Versioned Parquet tables under a single root directory.

    <store>/<table>/data/write_id=<id>/   immutable Parquet files
    <store>/<table>/log/<version>.json    manifest of the data directories in that version

Spark's overwrite mode deletes a table before writing its replacement. The store instead stages
data in a new directory and commits it by creating one small log file. A failed job therefore
leaves the last good version intact, a table can be rebuilt from itself, and writes never break
running queries. Nothing is deleted: `unused_folders` lists what a retention job may remove.
"""

import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.files import Folder
from rollbook.frames import select_columns
from rollbook.functions.names import as_column, quote_identifier, canonical_name
from rollbook.operators.history import merge_latest
from rollbook.sources.base import MissingTableError
from rollbook.store.snapshot import Snapshot

_WRITE_ID = "write_id"


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published the table first. Nothing was committed; retry the job."""


class Store:
    """A table store rooted at `location`. Name lookups ignore case and trailing spaces."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)

    def table_names(self) -> list[str]:
        return sorted(snapshot.table for snapshot in self.snapshots())

    def snapshots(self) -> list[Snapshot]:
        """Return the current snapshot of every table."""
        latest = (self._latest(name) for name in self.folder.names())
        return [snapshot for snapshot in latest if snapshot and not snapshot.dropped]

    def find(self, table: str) -> Snapshot | None:
        """Return a table's current snapshot, or None if the table does not exist."""
        latest = self._latest(table_dir_name(table))
        return None if latest is None or latest.dropped else latest

    def snapshot(self, table: str) -> Snapshot:
        """Return a table's current snapshot, or raise `MissingTableError`."""
        if snapshot := self.find(table):
            return snapshot
        raise MissingTableError(
            f"The store at {self.folder.location} has no table {table!r}."
        )

    def read(self, table: str | Snapshot, include_deleted: bool = False) -> DataFrame:
        """Read a table's current version, or a given snapshot, isolated from later writes.

        Set `include_deleted` to include a keyed table's tombstone rows.
        """
        snapshot = self.snapshot(table) if isinstance(table, str) else table
        df = self._scan(snapshot, snapshot.folders)
        if snapshot.patches:
            patches_df = self._scan(snapshot, snapshot.patches)
            df = merge_latest(df, patches_df, snapshot.key, snapshot.order_by)
        if snapshot.deleted_flag and not include_deleted:
            df = df.where(~as_column(snapshot.deleted_flag))
        return df

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for snapshot in self.snapshots():
            self.read(snapshot).createOrReplaceTempView(
                quote_identifier(snapshot.table)
            )

    def write_table(
        self,
        table: str,
        df: DataFrame,
        mode: Literal["create", "replace", "append"] = "replace",
        partition_by: str | None = None,
    ) -> Snapshot:
        """Write and publish `df`, optionally partitioned by the `partition_by` column.

        Every mode creates the table if it is missing. If it exists, `create` fails, `replace`
        overwrites it, and `append` adds rows using the table's existing schema and partitioning.
        """
        if mode not in ("create", "replace", "append"):
            raise ValueError(f"Unknown write mode {mode!r}.")
        current = None if mode == "replace" else self.find(table)
        if current is None:
            return self.publish(self.stage(table, df, partition_by))
        if mode == "create":
            raise TableExistsError(f"The store already has a table {table!r}.")
        return self.publish(self.stage_append(current, df))

    def stage(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Snapshot:
        """Write `df` to a new directory, invisible to readers until the snapshot is published."""
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        path = f"{table_dir_name(table)}/data/{_WRITE_ID}={write_id}"
        df.write.parquet(self.folder.url(path), partitionBy=partition_by)
        folders = self._partitions(path) if partition_by else [path]
        return Snapshot(canonical_name(table), df.schema, folders, partition_by)

    def stage_append(self, current: Snapshot, df: DataFrame) -> Snapshot:
        """Stage a snapshot that appends `df` to `current`."""
        if current.key:
            raise ValueError(
                f"{current.table} has one row per key; merge into it instead."
            )
        added = self.stage(
            current.table, conform_to_schema(df, current), current.partition_by
        )
        return replace(current, folders=current.folders + added.folders)

    def stage_partitions(
        self, current: Snapshot, df: DataFrame, cleared: Collection[str] = ()
    ) -> Snapshot:
        """Stage a dynamic partition overwrite, replacing only the partitions present in `df`.

        Partitions whose values are in `cleared` are truncated even if `df` has no rows for them.
        """
        if not current.partition_by:
            raise ValueError(f"{current.table} has no partitions.")
        added = self.stage(
            current.table, conform_to_schema(df, current), current.partition_by
        ).folders
        replaced = {*cleared, *map(partition_value, added)}
        unchanged = [
            path for path in current.folders if partition_value(path) not in replaced
        ]
        return replace(current, folders=unchanged + added)

    def stage_compacted(self, current: Snapshot, n_folders: int) -> Snapshot:
        """Stage a compaction of the last `n_folders` directories into well-sized files."""
        older = current.folders[:-n_folders]
        recent = current.folders[-n_folders:]
        rebalanced_df = self._scan(current, recent).hint("rebalance")
        return self.stage_append(replace(current, folders=older), rebalanced_df)

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Atomically commit a snapshot as the table's current version.

        A newly staged snapshot overwrites the table. A snapshot derived from a published one is
        rejected if the table has since changed, to prevent lost updates. Conflict detection is
        guaranteed on HDFS and local disks. On an object store, run one writer per table.
        """
        table_dir = table_dir_name(snapshot.table)
        version = (snapshot.version or self._last_version(table_dir)) + 1
        now = datetime.now(UTC).isoformat(timespec="seconds")
        published = replace(snapshot, version=version, published_at=now)
        try:
            self.folder.create_text(
                _log_file_path(table_dir, version), published.to_json()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{snapshot.table} was changed by another job."
            ) from error
        return published

    def drop(self, table: str) -> None:
        """Mark a table as dropped. Its data files remain and are reported as unused."""
        self.publish(
            Snapshot(self.snapshot(table).table, StructType(), [], dropped=True)
        )

    def unused_folders(self) -> list[str]:
        """List data directories that no current snapshot references: superseded or orphaned writes.

        In-progress writes are also listed, and running queries may still read superseded data.
        Only delete directories that have been listed for longer than the maximum job duration.
        """
        referenced = {
            path for s in self.snapshots() for path in (*s.folders, *s.patches)
        }
        write_dirs = [
            f"{table}/data/{write}"
            for table in self.folder.names()
            for write in self.folder.names(f"{table}/data")
        ]
        folders = [
            path for write in write_dirs for path in self._partitions(write) or [write]
        ]
        return [self.folder.url(path) for path in folders if path not in referenced]

    def _scan(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).select().to(snapshot.schema.toNullable())
        reader = self.spark.read.schema(snapshot.schema)
        urls = [self.folder.url(path) for path in folders]
        if not snapshot.partition_by:
            return reader.parquet(*urls)
        base = self.folder.url(f"{table_dir_name(snapshot.table)}/data")
        return select_columns(
            reader.option("basePath", base).parquet(*urls), snapshot.schema.names
        )

    def _partitions(self, path: str) -> list[str]:
        return [f"{path}/{name}" for name in self.folder.names(path) if "=" in name]

    def _last_version(self, folder: str) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_log_file_path(folder, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _latest(self, folder: str) -> Snapshot | None:
        if version := self._last_version(folder):
            return Snapshot.from_json(
                self.folder.read_text(_log_file_path(folder, version))
            )
        return None


def table_dir_name(table: str) -> str:
    """Return a filesystem-safe directory name for an arbitrary table name."""
    name = canonical_name(table).lower()
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", name):
        return name
    slug = "_".join(re.findall(r"[a-z0-9]+", name))[:80]
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def partition_value(folder: str) -> str:
    """Extract the partition value from a partition directory path."""
    return unquote(folder.rpartition("=")[2])


def conform_to_schema(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Validate column names and types against `snapshot`, and return `df` in its column order."""
    actual = {field.name: field.dataType.simpleString() for field in df.schema}
    expected = {field.name: field.dataType.simpleString() for field in snapshot.schema}
    if actual != expected:
        mismatched = sorted({name for name, _ in actual.items() ^ expected.items()})
        raise ValueError(
            f"The new rows differ from {snapshot.table} in the columns {mismatched}."
        )
    return (
        df
        if df.columns == snapshot.schema.names
        else select_columns(df, snapshot.schema.names)
    )


def _log_file_path(folder: str, version: int) -> str:
    return f"{folder}/log/{version:010}.json"
