"""Metadata for one version of a stored table."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql.types import StructType

from rollbook.functions.names import canonical_name


@dataclass(frozen=True)
class Snapshot:
    """A manifest of a table's Parquet directories, with paths relative to the store root.

    `version` starts at 1 when a table is first published, and is 0 before publication. `notes`
    holds metadata owned by the writing job and is committed atomically with the data. `key`,
    `order_by`, `deleted_flag` and `patches` apply only to keyed tables.
    """

    table: str
    schema: StructType
    folders: list[str]
    partition_by: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    key: str | None = None
    order_by: list[str] = field(default_factory=list)
    deleted_flag: str | None = None
    patches: list[str] = field(default_factory=list)
    dropped: bool = False
    version: int = 0
    published_at: str | None = None

    @classmethod
    def empty(cls, table: str, schema: StructType) -> Snapshot:
        return cls(canonical_name(table), schema, folders=[])

    def with_notes(self, notes: dict[str, Any]) -> Snapshot:
        return replace(self, notes=self.notes | notes)

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        record = json.loads(text)
        return cls(**{**record, "schema": StructType.fromJson(record["schema"])})
