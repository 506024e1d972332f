"""Stored tables that support upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollbook.operators.history import latest_per_key
from rollbook.store.snapshot import Snapshot
from rollbook.store.tables import Store, conform_to_schema


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row, by `order_by`, for each non-null key.

    Merges are idempotent and independent of batch order. Each merge writes only its batch, as a
    patch applied at read time. The table is fully compacted once patches exceed both
    `min_patch_bytes` and `max_patch_share` of the base size, so merge cost scales with the volume
    of changes rather than the table size. Below that threshold, patches are compacted into one
    when their count would exceed `max_patches`.
    """

    store: Store
    table: str
    max_patch_share: float = 0.25
    min_patch_bytes: int = 2**20
    max_patches: int = 16

    def exists(self) -> bool:
        return self.store.find(self.table) is not None

    def create(
        self,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        deleted_flag: str | None = None,
        notes: dict[str, Any] | None = None,
    ) -> Snapshot:
        """Create or replace the table from `df`, which must have unique keys.

        Rows whose `deleted_flag` column is true are tombstones: merged, but hidden from readers.
        """
        staged = self.store.stage(self.table, df).with_notes(notes or {})
        keyed = replace(
            staged, key=key, order_by=list(order_by), deleted_flag=deleted_flag
        )
        return self.store.publish(keyed)

    def create_if_missing(
        self, schema: StructType, key: str, order_by: Sequence[str]
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            empty = Snapshot.empty(self.table, schema)
            self.store.publish(replace(empty, key=key, order_by=list(order_by)))

    def merge(self, df: DataFrame) -> Snapshot:
        """Upsert `df`, keeping the row with the greatest `order_by` values for each key."""
        current = self.store.snapshot(self.table)
        if current.key is None:
            raise ValueError(f"{current.table} was not created as a keyed table.")
        df = conform_to_schema(df, current)
        patches = current.patches
        if len(patches) >= self.max_patches:
            df = df.unionByName(self._read(current, patches))
            patches = []
        patch = self.store.stage(
            self.table, latest_per_key(df, [current.key], current.order_by)
        )
        merged = replace(current, patches=patches + patch.folders)
        threshold = max(
            self.max_patch_share * self._size(merged.folders), self.min_patch_bytes
        )
        if self._size(merged.patches) > threshold:
            compacted = self.store.stage(
                self.table, self.store.read(merged, include_deleted=True)
            )
            merged = replace(merged, folders=compacted.folders, patches=[])
        return self.store.publish(merged)

    def _read(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        return self.store.read(
            replace(snapshot, folders=folders, patches=[]), include_deleted=True
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(map(self.store.folder.size, folders))
