"""The source system's data dictionary: active fields and their user-facing labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from rollbook.frames import select_columns
from rollbook.functions.labels import clean_label, is_descriptive
from rollbook.functions.names import canonical_name, canonical_name_column
from rollbook.functions.text import strip_collation
from rollbook.sources import Source


@dataclass(frozen=True)
class DataDictionary:
    """Metadata for source tables, their fields, and the district's field configs."""

    tables: DataFrame
    fields: DataFrame
    configs: DataFrame

    @classmethod
    def read(cls, source: Source) -> DataDictionary:
        return cls(*map(source.read, ("data_table", "data_field", "data_field_config")))


@dataclass(frozen=True)
class FieldRule:
    """Selection, renaming and validation rules for one column."""

    active: bool = False
    new_name: str | None = None
    required: bool = False
    max_length: int | None = None


# A table's rules keyed by canonical column name, or None if the table is not in the dictionary.
TableRules = Mapping[str, FieldRule] | None


def resolve_dictionary(
    dictionary: DataDictionary, source_tables: Iterable[str]
) -> DataFrame:
    """Return one row per field config for the given tables, or one per field that has no config.

    A row is `active` if its field is a system field or its config is enabled. It is `renamable` if
    it is active and has a descriptive label. `clean_name` is the label converted to a column name.
    """
    return _join_tables_and_fields(dictionary, source_tables).where(
        col("fld_oid").isNotNull()
    )


def build_column_rules(
    dictionary: DataDictionary, source_tables: Iterable[str]
) -> DataFrame:
    """Return one row per table and field name, with the attributes of `FieldRule`.

    Multiple fields and configs may describe one column. The column is active or required if any of
    them is, uses the smallest length limit, and is named after the first renamable label in code
    point order. A table in the dictionary always has a row, even if its field name is null.
    """
    usable_label = when(col("renamable"), col("label"))
    return (
        _join_tables_and_fields(dictionary, source_tables)
        .groupBy("table_name", "field_name")
        .agg(
            bool_or("active").alias("active"),
            clean_label(F.min(usable_label)).alias("new_name"),
            bool_or("required").alias("required"),
            F.min("max_length").alias("max_length"),
        )
    )


def collect_rules(
    dictionary: DataDictionary | None, source_tables: Sequence[str]
) -> dict[str, Mapping[str, FieldRule]]:
    """Collect `build_column_rules` to the driver for building query plans.

    The result is keyed by canonical table name and holds one entry per column.
    """
    rules: dict[str, dict[str, FieldRule]] = {}
    if dictionary is None or not source_tables:
        return rules
    for table, field, *attributes in build_column_rules(
        dictionary, source_tables
    ).collect():
        rules.setdefault(table, {})[field] = FieldRule(*attributes)
    return rules


def get_column_rule(column: str, rules: TableRules) -> FieldRule:
    return (rules or {}).get(canonical_name(column), FieldRule())


def select_active_fields(
    df: DataFrame, rules: TableRules, keep: Iterable[str] = ()
) -> DataFrame:
    """Select the key (the first column), the active columns and the columns in `keep`.

    A table that is not in the dictionary keeps all of its columns.
    """
    if rules is None:
        return df
    always_included = {canonical_name(name) for name in (df.columns[0], *keep)}
    return select_columns(
        df,
        [
            c
            for c in df.columns
            if canonical_name(c) in always_included or get_column_rule(c, rules).active
        ],
    )


def rename_from_dictionary(
    df: DataFrame, rules: TableRules, reserved: Iterable[str] = ()
) -> DataFrame:
    """Rename columns to their dictionary names.

    A column keeps its physical name if the new one collides with another column, an earlier
    column's new name, or a name in `reserved` (for example, columns excluded from a replica).
    """

    def normalize_name(name: str) -> str:
        return name.rstrip(" ").lower()

    used_names = {normalize_name(name) for name in (*df.columns, *reserved)}
    names = []
    for column in df.columns:
        name = get_column_rule(column, rules).new_name or column
        if normalize_name(name) in used_names and normalize_name(
            name
        ) != normalize_name(column):
            name = column
        used_names.add(normalize_name(name))
        names.append(name)
    return df.toDF(*names)


def _join_tables_and_fields(
    dictionary: DataDictionary, source_tables: Iterable[str]
) -> DataFrame:
    tables_df = dictionary.tables.withColumn(
        "table_name", canonical_name_column("tbl_database_name")
    )
    label = strip_collation("fdd_user_name_short")
    is_active = _is_set("fld_system_use_only_ind") | _is_set("fdd_enabled_ind")
    return (
        tables_df.where(
            col("table_name").isin([canonical_name(name) for name in source_tables])
        )
        .join(dictionary.fields, col("fld_tbl_oid") == col("tbl_oid"), "left")
        .join(dictionary.configs, col("fdd_fld_oid") == col("fld_oid"), "left")
        .select(
            "fld_oid",
            "fdd_oid",
            "table_name",
            canonical_name_column("fld_database_name").alias("field_name"),
            label.alias("label"),
            clean_label(label).alias("clean_name"),
            is_active.alias("active"),
            (is_active & is_descriptive(label)).alias("renamable"),
            _is_set("fdd_enabled_ind").alias("enabled"),
            _is_set("fdd_required_ind").alias("required"),
            canonical_name_column("fdd_user_type").alias("value_type"),
            col("fld_database_length").alias("max_length"),
        )
    )


def _is_set(flag_column: str) -> Column:
    return col(flag_column).try_cast("int").eqNullSafe(1)
