"""Replica schemas: active columns, case-insensitive collation and dictionary column names."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.frames import create_local_dataframe, select_columns
from rollbook.functions.names import split_table_name
from rollbook.operators.shape import normalize_collation
from rollbook.replication.dictionary import (
    DataDictionary,
    TableRules,
    collect_rules,
    rename_from_dictionary,
    select_active_fields,
)
from rollbook.replication.layout import Layout
from rollbook.sources import Source
from rollbook.store import Snapshot, Store

# Metadata key for the ordered list of a replica's physical column names.
SOURCE_COLUMNS = "source_columns"


class Replica(NamedTuple):
    rows: DataFrame
    source_columns: list[str]

    def stored_name(self, physical_name: str) -> str:
        """Map a source column's physical name to its name in `rows`."""
        name_mapping = dict(zip(map(str.lower, self.source_columns), self.rows.columns))
        return name_mapping[physical_name.lower()]


def build_replica(
    df: DataFrame, rules: TableRules, keep: Iterable[str] = ()
) -> Replica:
    """Convert a batch or streaming source table to its replica schema in a single projection.

    Collation is normalized before columns are renamed, so that a key stays case-sensitive even if
    its label does not identify it as a key.
    """
    selected_df = normalize_collation(select_active_fields(df, rules, keep))
    return Replica(
        rename_from_dictionary(selected_df, rules, reserved=df.columns),
        selected_df.columns,
    )


def source_columns(snapshot: Snapshot) -> list[str]:
    """Return a stored table's physical column names, in order."""
    return snapshot.notes.get(SOURCE_COLUMNS, snapshot.schema.names)


def read_with_source_names(store: Store, table: str | Snapshot) -> DataFrame:
    """Read a replica with its physical column names, for jobs that must not depend on labels."""
    snapshot = store.snapshot(table) if isinstance(table, str) else table
    return store.read(snapshot).toDF(*source_columns(snapshot))


def align_to_snapshot(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Align `df`, which uses physical names, to a stored table's columns, names and collations."""
    renamed_df = select_columns(df, source_columns(snapshot)).toDF(
        *snapshot.schema.names
    )
    return renamed_df.to(snapshot.schema.toNullable())


class ReplicaSource(Source):
    """A source backed by a store's current replica snapshots, with physical column names.

    Jobs written for the source system can read from this instead to reduce the load on it.
    Metadata columns added by a refresh strategy are dropped.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._replicas = {replica.table: replica for replica in _replicas(store)}

    def table_names(self) -> list[str]:
        return list(self._replicas)

    def _scan(self, name: str) -> DataFrame:
        replica = self._replicas[name]
        return read_with_source_names(self._store, replica).drop(
            *Layout.of(replica).bookkeeping
        )


def read_replicas(store: Store) -> dict[str, DataFrame]:
    """Read all replicas in a store with their physical column names, keyed by table name."""
    return {
        replica.table: read_with_source_names(store, replica)
        for replica in _replicas(store)
    }


def list_stored_columns(store: Store) -> DataFrame:
    """List every replica column with its 1-based `position`, physical name and stored name."""
    rows = [
        (snapshot.table, position, *names)
        for snapshot in _replicas(store)
        for position, names in enumerate(
            zip(source_columns(snapshot), snapshot.schema.names), 1
        )
    ]
    schema = "table_name string, position int, source_column string, column_name string"
    return create_local_dataframe(store.spark, rows, schema)


def rename_stored_columns(store: Store, table: str, dictionary: DataDictionary) -> bool:
    """Apply current dictionary names to a stored table's columns. Return whether any changed."""
    _, unqualified_name = split_table_name(table)
    rules = collect_rules(dictionary, [unqualified_name]).get(unqualified_name)
    return _rewrite_if_schema_changed(
        store, store.snapshot(table), lambda df: rename_from_dictionary(df, rules)
    )


def convert_stored_collation(store: Store, table: str) -> bool:
    """Make a stored table's non-key string columns case-insensitive. Return whether any changed."""
    snapshot = store.snapshot(table)
    names = snapshot.schema.names
    return _rewrite_if_schema_changed(
        store, snapshot, lambda df: normalize_collation(df).toDF(*names)
    )


def _replicas(store: Store) -> list[Snapshot]:
    return [
        snapshot for snapshot in store.snapshots() if SOURCE_COLUMNS in snapshot.notes
    ]


def _rewrite_if_schema_changed(
    store: Store, snapshot: Snapshot, transform: Callable[[DataFrame], DataFrame]
) -> bool:
    """Rewrite a table if `transform` changes any column name or type.

    `transform` receives the table with its physical column names.
    """
    df = transform(
        store.read(snapshot, include_deleted=True).toDF(*source_columns(snapshot))
    )
    if df.schema.simpleString() == snapshot.schema.simpleString():
        return False
    get_new_name = dict(zip(snapshot.schema.names, df.columns)).get
    new_snapshot = replace(
        store.stage(snapshot.table, df, get_new_name(snapshot.partition_by)),
        notes=snapshot.notes | {SOURCE_COLUMNS: source_columns(snapshot)},
        key=get_new_name(snapshot.key),
        order_by=[get_new_name(name) for name in snapshot.order_by],
        deleted_flag=get_new_name(snapshot.deleted_flag),
        version=snapshot.version,
    )
    store.publish(new_snapshot)
    return True
