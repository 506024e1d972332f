"""Key uniqueness and referential integrity checks. A table's primary key is its first column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from rollbook.frames import union_all
from rollbook.functions.names import as_column, canonical_name
from rollbook.functions.text import strip_collation, fold
from rollbook.operators.joins import lookup_join
from rollbook.quality.profiles import Tables, profile_each_table


def check_key_uniqueness(tables: Tables) -> DataFrame:
    """Count duplicate keys and case-insensitive key collisions in each table."""

    def compute_key_stats(df: DataFrame) -> DataFrame:
        rows_per_key = col("count")
        n_keys = col("n_keys")
        key_stats = (
            df.groupBy(strip_collation(df.columns[0]).alias("key"))
            .count()
            .groupBy(fold("key"))
            .agg(
                F.sum(rows_per_key).alias("n_rows"),
                count("*").alias("n_keys"),
                count_if(rows_per_key > 1).alias("n_repeated_keys"),
                F.max(rows_per_key).alias("max_copies"),
            )
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum(n_keys).alias("n_keys"),
                F.sum("n_repeated_keys").alias("n_repeated_keys"),
                F.max("max_copies").alias("max_copies"),
                count("*").alias("n_keys_ignoring_case"),
                F.sum(when(n_keys > 1, n_keys)).alias("n_colliding_keys"),
            )
        )
        return key_stats.fillna(0)

    return profile_each_table(tables, compute_key_stats)


def find_orphan_keys(
    tables: Tables, references: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Find orphaned foreign keys and count the distinct rows that reference each.

    `references` maps each target table to its referencing tables and their foreign key columns.
    Rows are deduplicated after the anti join, when only the orphans remain.
    """

    def select_foreign_keys(table: str, column: str) -> DataFrame:
        df = tables[table]
        return df.select(
            lit(column).alias("column_name"),
            as_column(column).alias("missing_key"),
            strip_collation(df.columns[0]).alias("row_key"),
        ).dropna(subset="missing_key")

    def find_orphan_rows(target: str, foreign_keys: Mapping[str, str]) -> DataFrame:
        target_keys = (
            tables[target]
            .select(as_column(tables[target].columns[0]).alias("key"))
            .distinct()
        )
        referencing_df = union_all(
            select_foreign_keys(*foreign_key) for foreign_key in foreign_keys.items()
        )
        unmatched_df = lookup_join(
            referencing_df, target_keys, {"missing_key": "key"}, "left_anti"
        )
        return unmatched_df.withColumn("target_table", lit(canonical_name(target)))

    return (
        union_all(find_orphan_rows(*reference) for reference in references.items())
        .groupBy("column_name", "missing_key", "target_table")
        .agg(count_distinct("row_key").alias("n_rows"))
    )
