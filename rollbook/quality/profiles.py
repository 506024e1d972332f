"""Column profiling. Every profile scans each table once and shuffles only partial aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    octet_length,
    rtrim,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType

from rollbook.frames import create_local_dataframe, get_string_columns, union_all
from rollbook.functions.names import canonical_name, quote, string_literal
from rollbook.functions.text import fold
from rollbook.operators.shape import CASE_INSENSITIVE_COLLATION, unpivot_non_null

Tables = Mapping[str, DataFrame]


def profile_each_table(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile_fn` to each table and union the results with a leading `table_name` column."""
    return union_all(
        profile_fn(df).select(lit(canonical_name(name)).alias("table_name"), "*")
        for name, df in tables.items()
    )


def count_rows(tables: Tables) -> DataFrame:
    """Return each table's row count as `n_rows`."""
    return profile_each_table(tables, lambda df: df.agg(count("*").alias("n_rows")))


def list_columns(tables: Tables) -> DataFrame:
    """Return one row per column, even for empty tables. `ignores_case` is null for non-strings."""
    rows = [
        (canonical_name(table), field.name, _is_case_insensitive(field.dataType))
        for table, df in tables.items()
        for field in df.schema
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_dataframe(
        spark, rows, "table_name string, column_name string, ignores_case boolean"
    )


def column_totals(df: DataFrame, with_lengths: bool = False) -> DataFrame:
    """Return each column's 1-based `position`, `column_name`, `n_rows` and non-null `n_filled`.

    `with_lengths` adds `n_chars`, the total character count of each string column.
    """
    metric_exprs = {"n_filled": [f"count({quote(name)})" for name in df.columns]}
    if with_lengths:
        string_columns = set(get_string_columns(df))
        metric_exprs["n_chars"] = [
            (
                f"coalesce(sum(length({quote(name)})), 0)"
                if name in string_columns
                else "bigint(NULL)"
            )
            for name in df.columns
        ]
    array_exprs = [
        f"array({', '.join(exprs)}) AS {name}" for name, exprs in metric_exprs.items()
    ]
    name_literals = ", ".join(map(string_literal, df.columns))
    per_column_exprs = [f"{name}[i] AS {name}" for name in metric_exprs]
    return (
        df.selectExpr("count(*) AS n_rows", *array_exprs)
        .selectExpr("*", f"posexplode(array({name_literals})) AS (i, column_name)")
        .selectExpr("i + 1 AS position", "column_name", "n_rows", *per_column_exprs)
    )


def profile_text(tables: Tables) -> DataFrame:
    """Return null, blank, space-padded and non-ASCII counts and max length per string column."""
    value = col("value")
    is_blank = rtrim(value) == ""
    non_null_stats = (
        profile_each_table(
            tables, lambda df: unpivot_non_null(df, get_string_columns(df))
        )
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("n_filled"),
            count_if(is_blank).alias("n_blank"),
            count_if(~is_blank & (value.startswith(" ") | value.endswith(" "))).alias(
                "n_padded"
            ),
            count_if(octet_length(value) > length(value)).alias("n_non_ascii"),
            F.max(length(value)).alias("max_length"),
        )
    )
    count_columns = ["n_blank", "n_padded", "n_non_ascii"]
    return (
        _list_text_columns(tables)
        .join(count_rows(tables), "table_name")
        .join(non_null_stats, ["table_name", "column_name"], "left")
        .fillna(0, subset=["n_filled", *count_columns])
        .withColumn("n_null", col("n_rows") - col("n_filled"))
        .select(
            "table_name",
            "column_name",
            "n_rows",
            "n_null",
            *count_columns,
            "max_length",
        )
    )


def profile_collation(tables: Tables) -> DataFrame:
    """Report each string column's case sensitivity and distinct value counts.

    `n_spellings` counts distinct values by exact match. `n_distinct` ignores trailing spaces, and
    also ignores case for case-insensitive columns.
    """
    join_keys = ["table_name", "column_name"]
    text_columns = _list_text_columns(tables)
    normalized_value = when(col("ignores_case"), fold("value")).otherwise(
        rtrim("value")
    )
    counts = (
        profile_each_table(
            tables, lambda df: unpivot_non_null(df, get_string_columns(df))
        )
        .groupBy(*join_keys, "value")
        .count()
        .join(text_columns, join_keys)
        .groupBy(*join_keys)
        .agg(
            F.sum("count").alias("n_filled"),
            count("*").alias("n_spellings"),
            count_distinct(normalized_value).alias("n_distinct"),
        )
    )
    return text_columns.join(counts, join_keys, "left").fillna(0)


def find_spelling_variants(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find values in each column with multiple spellings that compare equal in the store.

    `columns` maps table names to the columns to profile. A table's first column is its key, and
    duplicate rows for a key count once. `usual_spelling` is the most frequent variant, with ties
    broken by the lowest value.
    """
    unpivoted_df = union_all(
        unpivot_non_null(_select_distinct_with_key(tables[table], names), names)
        for table, names in columns.items()
    )
    frequency_sort_key = struct(-col("count"), "value")
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name", fold("value").alias("folded"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("count").alias("n_rows"),
            F.min(frequency_sort_key)["value"].alias("usual_spelling"),
        )
        .where(col("n_spellings") > 1)
    )


def _select_distinct_with_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *map(quote, dict.fromkeys([df.columns[0], *columns]))
    ).distinct()


def _list_text_columns(tables: Tables) -> DataFrame:
    return list_columns(tables).where(col("ignores_case").isNotNull())


def _is_case_insensitive(data_type: DataType) -> bool | None:
    return (
        data_type.collation == CASE_INSENSITIVE_COLLATION
        if isinstance(data_type, StringType)
        else None
    )
