"""Compare stored tables with their pre-refresh snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rollbook.frames import create_local_dataframe
from rollbook.quality.profiles import column_totals, profile_each_table
from rollbook.replication.layout import MONTH
from rollbook.replication.replica import read_with_source_names, source_columns
from rollbook.sources import Source
from rollbook.store import Snapshot, Store
from rollbook.store.tables import partition_value


def diff_by_month(store: Store, old_snapshot: Snapshot) -> DataFrame:
    """Report whether each month partition was `reloaded`, with row counts before and after."""
    new_snapshot = store.snapshot(old_snapshot.table)
    reloaded_months = sorted(
        {
            partition_value(path)
            for path in set(old_snapshot.folders) ^ set(new_snapshot.folders)
        }
    )

    def count_by_month(snapshot: Snapshot, alias: str) -> DataFrame:
        return store.read(snapshot).groupBy(MONTH).agg(count("*").alias(alias))

    return (
        count_by_month(old_snapshot, "n_before")
        .join(count_by_month(new_snapshot, "n_after"), MONTH, "full")
        .select(
            MONTH,
            col(MONTH).isin(reloaded_months).alias("reloaded"),
            "n_before",
            "n_after",
        )
        .fillna(0)
    )


def diff_by_column(
    source: Source, store: Store, old_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Report whether each source column was in its replica before and after a refresh.

    `reloaded` indicates whether the table was rewritten, and `n_filled` counts the column's
    populated values in the store.
    """
    new_snapshots = {old.table: store.snapshot(old.table) for old in old_snapshots}
    rows = []
    for old in old_snapshots:
        new = new_snapshots[old.table]
        old_columns, new_columns = set(source_columns(old)), set(source_columns(new))
        rows += [
            (
                old.table,
                name,
                name in old_columns,
                name in new_columns,
                old.folders != new.folders,
            )
            for name in source.read(old.table).columns
        ]
    columns_df = create_local_dataframe(
        store.spark,
        rows,
        "table_name string, source_column string,"
        " kept_before boolean, kept_after boolean, reloaded boolean",
    )
    replicas = {
        table: read_with_source_names(store, new)
        for table, new in new_snapshots.items()
    }
    counts_df = profile_each_table(replicas, column_totals).select(
        "table_name", col("column_name").alias("source_column"), "n_filled"
    )
    return columns_df.join(counts_df, ["table_name", "source_column"], "left")
