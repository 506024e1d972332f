"""Quarantine rows that fail data quality checks, and record the reasons."""

import json
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, from_json, lit, when
from pyspark.sql.types import StructType

from rollbook.functions.names import canonical_name
from rollbook.store.tables import Store

REASONS = "quarantine_reasons"
_REASONS_TYPE = "array<struct<source_column: string, rule: string>>"
_IS_QUARANTINED = "is_quarantined"


class Check(NamedTuple):
    """A validation rule for one column, or for the whole row if `source_column` is None.

    A row passes if `fails` evaluates to false or null.
    """

    source_column: str | None
    rule: str
    fails: Column


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for `table`."""
    return f"{canonical_name(table)}_QUARANTINE"


def with_quarantine_reasons(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `REASONS`, listing the column and rule of each failed check, or null if all pass."""
    check_details = [
        {"source_column": check.source_column, "rule": check.rule} for check in checks
    ]
    all_reasons = from_json(lit(json.dumps(check_details)), _REASONS_TYPE)
    failure_reasons = F.filter(all_reasons, lambda _, i: col("_fails")[i])
    return (
        df.withColumn(
            "_fails", array(*(check.fails for check in checks)).cast("array<boolean>")
        )
        .withColumn(REASONS, when(array_contains("_fails", True), failure_reasons))
        .drop("_fails")
    )


def write_with_quarantine(
    store: Store,
    table: str,
    checked_df: DataFrame,
    accepted_columns: Sequence[str],
    quarantined_columns: Sequence[str],
) -> None:
    """Write rows with null `REASONS` to `table`, and the rest to its quarantine table.

    Both are written in a single pass, so every input row ends up in exactly one. The quarantine
    table is published first, so rejected rows are available as soon as the new table is visible.
    """
    flagged_df = checked_df.withColumn(_IS_QUARANTINED, col(REASONS).isNotNull())
    staged = store.stage(table, flagged_df, partition_by=_IS_QUARANTINED)
    for name, partition_value, columns in (
        (quarantine_table_name(table), "true", [*quarantined_columns, REASONS]),
        (staged.table, "false", accepted_columns),
    ):
        store.publish(
            replace(
                staged,
                table=name,
                schema=StructType([staged.schema[column] for column in columns]),
                folders=[
                    path
                    for path in staged.folders
                    if path.endswith(f"={partition_value}")
                ],
                partition_by=None,
            )
        )
