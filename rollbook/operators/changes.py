"""Change data capture (CDC) logs and diffs between table snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, struct, when

from rollbook.frames import select_columns, get_string_columns
from rollbook.functions.names import as_column
from rollbook.functions.structs import differing_fields
from rollbook.functions.text import strip_collation
from rollbook.operators.history import latest_per_key, state_periods
from rollbook.operators.joins import lookup_join


@dataclass(frozen=True)
class ChangeLog:
    """The schema of a change log in which each row holds the after-image of a table row.

    Changes to a key are ordered by `sequence`, regardless of arrival order. Any operation other
    than a delete is a full-row upsert.
    """

    key: str
    sequence: str = "chg_seq"
    operation: str = "chg_op"
    changed_at: str = "chg_time"
    received_at: str = "chg_received"
    delete_code: str = "D"

    def is_delete(self) -> Column:
        return strip_collation(self.operation).eqNullSafe(self.delete_code)

    def latest(self, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the latest change per key, with `columns`, the sequence and the operation."""
        required_columns = dict.fromkeys(
            [self.key, *columns, self.sequence, self.operation]
        )
        return latest_per_key(
            select_columns(changes, required_columns), [self.key], [self.sequence]
        )


def apply_changes(table: DataFrame, changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Apply upserts and deletes to `table`, preserving rows whose keys have no changes."""
    unchanged = lookup_join(
        table, select_columns(changes, [log.key]).distinct(), [log.key], "left_anti"
    )
    upserts = log.latest(changes, table.columns).where(~log.is_delete())
    return select_columns(upserts, table.columns).unionByName(unchanged)


def compare_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots by key using exact equality. Rows sharing a key count as duplicates.

    The result has the key, the structs `old` and `new`, `change` (`added`, `removed`, `changed`
    or `same`) and, for changed rows, `changed_columns`, a comma-separated list of column names.
    """
    columns = old.drop(key).columns

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        string_columns = get_string_columns(select_columns(df, columns))
        values = [
            strip_collation(c).alias(c) if c in string_columns else as_column(c)
            for c in columns
        ]
        return df.groupBy(as_column(key)).agg(first(struct(*values)).alias(alias))

    before, after = col("old"), col("new")
    changed_columns = differing_fields(before, after, columns)
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "same")
        .otherwise("changed")
    )
    return (
        pack_rows(old, "old")
        .join(pack_rows(new, "new"), key, "full")
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns", when(col("change") == "changed", changed_columns)
        )
    )


def net_changes(table: DataFrame, changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the net effect of `changes` in `compare_rows` format, omitting unchanged keys.

    Only keys in the log can differ, so only their rows are compared.
    """
    affected = lookup_join(
        table, select_columns(changes, [log.key]).distinct(), [log.key], "left_semi"
    )
    upserts = log.latest(changes, table.columns).where(~log.is_delete())
    return compare_rows(affected, upserts, log.key).where(col("change") != "same")


def version_history(
    table: DataFrame, changes: DataFrame, log: ChangeLog, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) history of `tracked_columns`.

    Each row of `table` is an initial version with a null `valid_from`. A change closes the current
    version if it deletes the row or updates a tracked value. `valid_to` is null for open versions.
    """
    state = struct(*map(as_column, tracked_columns))
    initial_versions = table.select(as_column(log.key), state.alias("state"))
    change_events = changes.select(
        as_column(log.key),
        when(~log.is_delete(), state).alias("state"),
        as_column(log.sequence).alias("sequence"),
        as_column(log.changed_at).alias("valid_from"),
    )
    events = change_events.unionByName(initial_versions, allowMissingColumns=True)
    return state_periods(
        events, [log.key], ["sequence"], "state", ["valid_from"]
    ).select(
        as_column(log.key),
        col("period_no").cast("int").alias("version"),
        "state.*",
        "valid_from",
        col("closing.valid_from").alias("valid_to"),
    )
