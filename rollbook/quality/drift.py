"""Detect drift between a source and its data dictionary, or between a replica and its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, lower, struct, when

from rollbook.functions.names import as_column, canonical_name_column
from rollbook.functions.structs import row_digest
from rollbook.operators.changes import compare_rows
from rollbook.operators.joins import lookup_join
from rollbook.operators.shape import BINARY_COLLATION, normalize_collation
from rollbook.quality.profiles import Tables, column_totals, profile_each_table
from rollbook.replication.dictionary import DataDictionary, build_column_rules
from rollbook.scratch import materialize


def compare_with_dictionary(tables: Tables, dictionary: DataDictionary) -> DataFrame:
    """Compare table schemas with the data dictionary and report each column's non-null count.

    A column's `state` is `active` or `inactive` if it exists in both, `undescribed` if it is only
    in the table, and `not_in_source` if it is only in the dictionary.
    """
    column_stats = profile_each_table(tables, column_totals).select(
        "table_name",
        canonical_name_column("column_name").alias("field_name"),
        "n_filled",
    )
    column_rules = build_column_rules(dictionary, tables).where(col("field_name") != "")
    state = (
        when(col("n_filled").isNull(), "not_in_source")
        .when(col("active").isNull(), "undescribed")
        .when(col("active"), "active")
        .otherwise("inactive")
    )
    return column_stats.join(column_rules, ["table_name", "field_name"], "full").select(
        "table_name",
        lower("field_name").alias("column_name"),
        state.alias("state"),
        "n_filled",
    )


def reconcile(source: DataFrame, replica: DataFrame, key: str, by: str) -> DataFrame:
    """Count the replica's matching, mismatched, missing and extra keys for each value of `by`.

    All columns are compared exactly using a row digest, so only a few bytes per row are
    shuffled. If the source and replica disagree on `by`, the source value is used.
    """
    source_row = col("_source")
    replica_row = col("_replica")
    conditions = {
        "n_equal": source_row == replica_row,
        "n_different": source_row != replica_row,
        "n_missing": replica_row.isNull(),
        "n_extra": source_row.isNull(),
    }
    return (
        _join_row_digests(source, replica, key, by)
        .groupBy(coalesce(source_row, replica_row)["value"].alias(by))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            bool_and(source_row.eqNullSafe(replica_row)).alias("in_sync"),
        )
    )


def find_untracked_changes(
    source: DataFrame, replica: DataFrame, key: str, stamp: str
) -> DataFrame:
    """Find keys deleted from the source, or updated without a new modification time in `stamp`.

    A timestamp-based incremental refresh misses these. `change` is `removed` or `changed`, and
    `changed_columns` lists the updated columns. Values are compared exactly, and rows sharing a
    key are treated as duplicates. Digests are compared first, so full rows are shuffled only for
    the affected keys.
    """
    source_row = col("_source")
    replica_row = col("_replica")
    is_untracked_update = source_row["value"].eqNullSafe(replica_row["value"]) & (
        source_row["digest"] != replica_row["digest"]
    )
    digests = _join_row_digests(source, replica, key, stamp)
    changed_keys = materialize(
        digests.where(source_row.isNull() | is_untracked_update).select(as_column(key)),
        "silent",
    )
    old_df, new_df = (
        lookup_join(df, changed_keys, [key], "left_semi") for df in (replica, source)
    )
    return compare_rows(old_df, new_df, key).select(
        as_column(key), "change", "changed_columns"
    )


def _join_row_digests(
    source: DataFrame, replica: DataFrame, key: str, column: str
) -> DataFrame:
    """Return per-key `_source` and `_replica` structs of `column`'s `value` and a row `digest`."""

    def select_digests(df: DataFrame, alias: str) -> DataFrame:
        fields = as_column(column).alias("value"), row_digest(source.schema).alias(
            "digest"
        )
        return normalize_collation(df, BINARY_COLLATION).select(
            as_column(key), struct(*fields).alias(alias)
        )

    return (
        select_digests(source, "_source")
        .unionByName(select_digests(replica, "_replica"), allowMissingColumns=True)
        .groupBy(as_column(key))
        .agg(F.max("_source").alias("_source"), F.max("_replica").alias("_replica"))
    )
