"""Replica layouts and refresh strategies, persisted in the store and applied by every load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollbook.operators.shape import project_with_placeholders, add_load_timestamp
from rollbook.store import Snapshot

RUN_NO = "run_no"
MONTH = "month"
DELETED = "deleted"
LAST_SEQ = "last_seq"

_METADATA_KEY = "layout"


class RefreshStrategy(StrEnum):
    """How a replica is refreshed between full loads."""

    RELOADED = "reloaded"
    APPENDED = "appended"
    MONTHLY = "monthly"
    KEYED = "keyed"
    STREAMED = "streamed"


_METADATA_COLUMNS = {
    RefreshStrategy.APPENDED: [RUN_NO],
    RefreshStrategy.MONTHLY: [MONTH],
    RefreshStrategy.KEYED: [DELETED, LAST_SEQ],
}


@dataclass(frozen=True)
class View:
    """A fixed projection of source `columns` followed by `placeholders`.

    `stamp` names the placeholder that holds the extraction timestamp.
    """

    columns: Sequence[str]
    placeholders: StructType
    stamp: str

    def apply(self, df: DataFrame, extracted_at: datetime | None = None) -> DataFrame:
        projected_df = project_with_placeholders(df, self.columns, self.placeholders)
        return add_load_timestamp(projected_df, extracted_at, self.stamp)


@dataclass(frozen=True)
class Layout:
    """A replica's refresh strategy (`upkeep`) and column selection.

    `by` is the physical column that the strategy uses: a modified timestamp, a partition date or a
    merge key. `keep` lists columns to copy regardless of the dictionary. A `view` defines the full
    set of columns.
    """

    upkeep: RefreshStrategy = RefreshStrategy.RELOADED
    by: str | None = None
    keep: Sequence[str] = ()
    view: View | None = None

    @classmethod
    def of(cls, snapshot: Snapshot | None) -> Layout:
        """Return the layout from a snapshot's metadata, or the default if there is none."""
        if snapshot is None or _METADATA_KEY not in snapshot.notes:
            return cls()
        metadata = snapshot.notes[_METADATA_KEY]
        if view := metadata["view"]:
            view = View(
                view["columns"],
                StructType.fromJson(view["placeholders"]),
                view["stamp"],
            )
        return cls(
            RefreshStrategy(metadata["upkeep"]), metadata["by"], metadata["keep"], view
        )

    @property
    def bookkeeping(self) -> list[str]:
        """The metadata columns that the refresh strategy adds after the source columns."""
        return _METADATA_COLUMNS.get(self.upkeep, [])

    def as_notes(self) -> dict[str, Any]:
        view = self.view and vars(self.view) | {
            "placeholders": self.view.placeholders.jsonValue()
        }
        return {_METADATA_KEY: vars(self) | {"keep": list(self.keep), "view": view}}
