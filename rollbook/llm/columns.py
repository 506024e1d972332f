"""Column expressions for documents, and helpers for adding result columns to any DataFrame."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from rollbook.functions.names import as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plain_text(column: Column | str = "text") -> Column:
    """Remove the collation and replace null with an empty string."""
    return coalesce(as_column(column).cast("string"), lit(""))


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Apply `plain_text` and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return make_valid_utf8(plain_text(column))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def digest(value: Column) -> Column:
    """Compute a 128-bit hash. A 64-bit hash would collide across billions of documents."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(seed), value)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hex_hashes))


def document_key() -> Column:
    """Build the key that identifies and sorts documents. Never null, so it is a safe join key."""
    return F.struct(
        col("doc_id").isNull().alias("unnumbered"),
        col("doc_id").alias("doc_id"),
        xxhash64(plain_text()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines of `text` whose zero-based indices are in the array `line_indices`."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_indices)
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    return when(
        size(line_indices) > 0, let(split(text, "\n"), join_retained_lines)
    ).otherwise(text)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, computing the struct once."""
    temp_column = get_unused_column_name(df)
    struct_df = df.withColumn(temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join `df` to `results_df`, matching `key` against the results' `key` column.

    The results grow with the corpus, so this uses a sort-merge join even when they are small
    enough to broadcast. Wrapping the keys in structs gives the join its own shuffles, which lets
    Spark split skewed partitions.
    """
    join_key = get_unused_column_name(df)
    right_df = results_df.withColumn(join_key, F.struct("key")).drop("key")
    result_columns = [column for column in right_df.columns if column != join_key]
    left_df = df.withColumn(join_key, F.struct(key.alias("key"))).drop(*result_columns)
    return left_df.join(right_df.hint("merge"), join_key, "left").drop(join_key)
