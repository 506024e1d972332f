"""Loads that validate rows and quarantine the invalid ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit
from pyspark.sql.types import StructType

from rollbook.concurrency import for_each_table
from rollbook.frames import get_string_columns, union_all
from rollbook.functions.names import canonical_name, quote
from rollbook.functions.text import strip_collation
from rollbook.replication.dictionary import (
    DataDictionary,
    TableRules,
    collect_rules,
    get_column_rule,
)
from rollbook.sources import Source
from rollbook.sources.delimited import RAW_RECORD, read_delimited
from rollbook.store import Store
from rollbook.store.quarantine import (
    REASONS,
    Check,
    quarantine_table_name,
    with_quarantine_reasons,
    write_with_quarantine,
)


def check_rows(df: DataFrame, rules: TableRules) -> DataFrame:
    """Add a `REASONS` column listing the dictionary rules each row violates, or null if none.

    `required` fails for nulls and blank strings. `too_long` fails for strings with more characters
    than the field allows. Rules apply whether or not the field is enabled.
    """
    string_columns = set(get_string_columns(df))
    checks = []
    for name in df.columns:
        rule = get_column_rule(name, rules)
        quoted_name = quote(name)
        if rule.required:
            value_expr = (
                f"nullif(length(rtrim({quoted_name})), 0)"
                if name in string_columns
                else quoted_name
            )
            checks.append(Check(name, "required", expr(f"{value_expr} IS NULL")))
        if rule.max_length is not None and name in string_columns:
            checks.append(
                Check(
                    name,
                    "too_long",
                    expr(f"length({quoted_name}) > {rule.max_length:d}"),
                )
            )
    return with_quarantine_reasons(df, checks)


def validate_tables(
    source: Source, store: Store, dictionary: DataDictionary, tables: Sequence[str]
) -> None:
    """Write each table's valid rows, and quarantine its invalid rows with all their columns."""
    rules = collect_rules(dictionary, tables)

    def validate_table(table: str) -> None:
        df = source.read(table)
        checked_df = check_rows(df, rules.get(canonical_name(table)))
        write_with_quarantine(store, table, checked_df, df.columns, df.columns)

    for_each_table(store.spark, tables, validate_table)


def list_failures(store: Store, tables: Sequence[str]) -> DataFrame:
    """List `validate_tables` failures, one row per `table_name`, `row_key`, column and rule."""

    def read_failures(table: str) -> DataFrame:
        quarantine_df = store.read(quarantine_table_name(table))
        return quarantine_df.select(
            lit(canonical_name(table)).alias("table_name"),
            strip_collation(quarantine_df.columns[0]).alias("row_key"),
            inline(REASONS),
        )

    return union_all(map(read_failures, tables)).distinct()


def load_delimited(
    store: Store, table: str, location: str, schema: StructType, **format_options: str
) -> None:
    """Load delimited files into a table, and quarantine malformed records as raw text."""
    records_df = read_delimited(store.spark, location, schema, **format_options)
    write_with_quarantine(store, table, records_df, schema.names, [RAW_RECORD])
