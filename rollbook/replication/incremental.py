"""Incremental refreshes: appends, partition overwrites and CDC merges.

Input rows use the source's column names and are aligned to the replica's schema, which a full
load may have derived from the data dictionary.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lit, when

from rollbook.frames import union_all
from rollbook.functions.names import as_column, quote
from rollbook.functions.times import timestamp_ntz_literal, format_year_month
from rollbook.operators.changes import ChangeLog
from rollbook.operators.shape import BINARY_COLLATION, normalize_collation
from rollbook.replication.layout import (
    DELETED,
    LAST_SEQ,
    MONTH,
    RUN_NO,
    Layout,
    RefreshStrategy,
)
from rollbook.replication.replica import (
    SOURCE_COLUMNS,
    Replica,
    read_with_source_names,
    align_to_snapshot,
    source_columns,
)
from rollbook.store import KeyedTable, Snapshot, Store

NULL_MONTH_PARTITION = "none"
# Metadata key marking a replica that holds only a few rows from a trial load.
IS_TRIAL = "is_trial"
_HIGH_WATERMARK = "high_water"


def stage_replica(
    store: Store,
    table: str,
    replica: Replica,
    layout: Layout,
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Snapshot:
    """Stage a full replica for its refresh strategy. `observe` can collect write metrics."""
    df = replica.rows
    refresh_column = layout.by and replica.stored_name(layout.by)
    match layout.upkeep:
        case RefreshStrategy.APPENDED:
            df, observation = _observe_max_modified(
                df.withColumn(RUN_NO, lit(1)), refresh_column
            )
            staged = store.stage(table, observe(df))
            staged = staged.with_notes(
                {RUN_NO: 1, _HIGH_WATERMARK: observation.get["latest"]}
            )
        case RefreshStrategy.MONTHLY:
            staged = store.stage(
                table,
                observe(_rebalance_by_month(_with_month(df, refresh_column))),
                MONTH,
            )
        case RefreshStrategy.KEYED:
            cdc_columns = {DELETED: lit(False), LAST_SEQ: lit(None).cast("long")}
            staged = store.stage(
                table,
                observe(df.dropDuplicates([refresh_column]).withColumns(cdc_columns)),
            )
            staged = replace(
                staged, key=refresh_column, order_by=[LAST_SEQ], deleted_flag=DELETED
            )
        case _:
            staged = store.stage(table, observe(df))
    columns = [*replica.source_columns, *layout.bookkeeping]
    return staged.with_notes({SOURCE_COLUMNS: columns} | layout.as_notes())


def append_new_rows(
    store: Store, table: str, df: DataFrame, modified_column: str
) -> Snapshot:
    """Append rows modified after the high watermark, creating the replica from `df` if needed.

    Intended for append-only tables. Existing rows are not rewritten, and each records the run that
    wrote it in `run_no`. The high watermark is published together with the rows, so a run needs
    neither in-memory state from the previous run nor a scan of the replica.
    """
    snapshot = store.find(table)
    if snapshot and RUN_NO not in snapshot.notes:
        raise ValueError(
            f"{snapshot.table} was not created by appending; drop it first."
        )
    if snapshot is None or snapshot.notes.get(IS_TRIAL):
        replica = Replica(df, df.columns)
        return _create_replica(
            store, table, replica, RefreshStrategy.APPENDED, modified_column
        )

    modified_at = as_column(modified_column)
    high_watermark = snapshot.notes[_HIGH_WATERMARK]
    run_no = snapshot.notes[RUN_NO] + 1
    new_df = df.where(
        modified_at > high_watermark if high_watermark else modified_at.isNotNull()
    )
    observed_df, observation = _observe_max_modified(
        new_df.withColumn(RUN_NO, lit(run_no)), modified_column
    )
    staged = store.stage_append(snapshot, align_to_snapshot(observed_df, snapshot))
    if new_watermark := observation.get["latest"]:
        return store.publish(
            staged.with_notes({RUN_NO: run_no, _HIGH_WATERMARK: new_watermark})
        )
    return store.publish(snapshot.with_notes({RUN_NO: run_no}))


def load_by_month(
    store: Store, table: str, df: DataFrame, date_column: str
) -> Snapshot:
    """Write `df` partitioned by the `month` of `date_column`. Null dates go to partition `none`."""
    return _create_replica(
        store, table, Replica(df, df.columns), RefreshStrategy.MONTHLY, date_column
    )


def reload_changed_months(
    store: Store,
    table: str,
    df: DataFrame,
    date_column: str,
    modified_column: str,
    since: datetime,
) -> list[str]:
    """Overwrite month partitions with rows modified at or after `since`, and return those months.

    Other partitions are untouched. A row deleted from a month, or moved out of it, leaves no
    modified timestamp there; use `repair_months` to detect those changes.
    """
    source_df = _with_month(df, date_column)
    changed_df = source_df.where(
        as_column(modified_column) >= timestamp_ntz_literal(since)
    )
    return _reload_months(store, table, source_df, date_column, changed_df)


def repair_months(
    store: Store, table: str, df: DataFrame, date_column: str
) -> list[str]:
    """Overwrite month partitions that differ in any way from `df`, and return those months.

    Partitions are compared by row count and the sum of their row hashes. The comparison scans both
    tables once without shuffling their rows.
    """
    source_df = _with_month(df, date_column)
    stored_df = normalize_collation(
        read_with_source_names(store, table), BINARY_COLLATION
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        f"{quote(name)}, isnull({quote(name)})" for name in stored_df.columns
    )
    row_hash = expr(f"xxhash64({hash_args})").cast("decimal(28,0)")
    hashes_df = union_all(
        side_df.select(MONTH, lit(sign).alias("sign"), row_hash.alias("hash"))
        for sign, side_df in (
            (1, normalize_collation(source_df, BINARY_COLLATION)),
            (-1, stored_df),
        )
    )
    has_mismatch = (F.sum("sign") != 0) | (F.sum(col("sign") * col("hash")) != 0)
    mismatched_df = (
        hashes_df.groupBy(MONTH).agg(has_mismatch.alias("differs")).where("differs")
    )
    return _reload_months(store, table, source_df, date_column, mismatched_df)


class CdcReplica:
    """A replica updated from a change log. Merges are idempotent and order-independent.

    Each row records the sequence number of its latest change in `last_seq`. A deleted key leaves a
    tombstone, a row with `deleted` set and null values, so that an older change cannot reinsert it.
    Tombstones are hidden from readers of the store.
    """

    def __init__(self, store: Store, table: str, change_log: ChangeLog) -> None:
        self.store = store
        self.table = table
        self._log = change_log

    def create(
        self, df: DataFrame, physical_names: Sequence[str] | None = None
    ) -> None:
        """Initialize the replica from a full extract, which is treated as older than every change.

        If its columns have been renamed, `physical_names` gives their names in the change log. The
        two arguments match the fields of the tuple that `build_replica` returns.
        """
        replica = Replica(df, list(physical_names or df.columns))
        _create_replica(
            self.store, self.table, replica, RefreshStrategy.KEYED, self._log.key
        )

    def merge(self, changes_df: DataFrame) -> None:
        change_log = self._log
        snapshot = self.store.snapshot(self.table)
        cdc_columns = {
            change_log.key.lower(): as_column(change_log.key),
            DELETED: change_log.is_delete(),
            LAST_SEQ: as_column(change_log.sequence),
        }
        projection = [
            (
                cdc_columns[name]
                if name in cdc_columns
                else when(~cdc_columns[DELETED], as_column(name))
            )
            for name in map(str.lower, source_columns(snapshot))
        ]
        aligned_df = (
            changes_df.select(projection)
            .toDF(*snapshot.schema.names)
            .to(snapshot.schema.toNullable())
        )
        KeyedTable(self.store, self.table).merge(aligned_df)

    def read(self, include_deleted: bool = False) -> DataFrame:
        df = self.store.read(self.table, include_deleted)
        return df if include_deleted else df.drop(DELETED)


def _create_replica(
    store: Store,
    table: str,
    replica: Replica,
    strategy: RefreshStrategy,
    refresh_column: str,
) -> Snapshot:
    """Create or replace a replica with `strategy`, preserving the layout's `keep` columns."""
    layout = replace(Layout.of(store.find(table)), upkeep=strategy, by=refresh_column)
    return store.publish(stage_replica(store, table, replica, layout))


def _observe_max_modified(
    df: DataFrame, modified_column: str
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation,
            F.max(as_column(modified_column)).cast("string").alias("latest"),
        ),
        observation,
    )


def _reload_months(
    store: Store,
    table: str,
    source_df: DataFrame,
    date_column: str,
    changed_df: DataFrame,
) -> list[str]:
    months = sorted(row[MONTH] for row in changed_df.select(MONTH).distinct().collect())
    if months:
        snapshot = store.snapshot(table)
        reloaded_df = align_to_snapshot(
            source_df.where(_in_months(as_column(date_column), months)), snapshot
        )
        store.publish(
            store.stage_partitions(
                snapshot, _rebalance_by_month(reloaded_df), cleared=months
            )
        )
    return months


def _in_months(date_column: Column, months: Sequence[str]) -> Column:
    """Build a date range predicate that can be pushed down to a source's index or statistics."""
    if len(months) > 1:
        middle = len(months) // 2
        return _in_months(date_column, months[:middle]) | _in_months(
            date_column, months[middle:]
        )
    if months[0] == NULL_MONTH_PARTITION:
        return date_column.isNull()
    month_start = lit(f"{months[0]}-01").cast("date")
    return (date_column >= month_start) & (date_column < add_months(month_start, 1))


def _with_month(df: DataFrame, date_column: str) -> DataFrame:
    if MONTH in map(str.lower, df.columns):
        raise ValueError(f"The table already has a column {MONTH!r}.")
    return df.withColumn(
        MONTH,
        coalesce(format_year_month(as_column(date_column)), lit(NULL_MONTH_PARTITION)),
    )


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files, while letting large months span multiple tasks."""
    return df.hint("rebalance", MONTH)
