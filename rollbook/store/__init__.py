"""Parquet table store with atomic commits, so readers never see partial writes."""

from rollbook.store.keyed import KeyedTable
from rollbook.store.snapshot import Snapshot
from rollbook.store.tables import ConcurrentWriteError, Store, TableExistsError

__all__ = [
    "ConcurrentWriteError",
    "KeyedTable",
    "Snapshot",
    "Store",
    "TableExistsError",
]
