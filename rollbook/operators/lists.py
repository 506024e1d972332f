"""Operators to explode, aggregate and normalize delimited lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    repeat,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from rollbook.functions.lists import split_items, normalize_items
from rollbook.functions.names import as_column
from rollbook.functions.text import strip_collation


def explode_list_column(
    df: DataFrame, column: str, delimiter: str | None = ","
) -> DataFrame:
    """Explode a list into one row per item, replacing `column` with `pos` (0-based) and `value`."""
    other_columns = [as_column(name) for name in df.drop(column).columns]
    return df.select(
        *other_columns, posexplode(split_items(column, delimiter)).alias("pos", "value")
    )


def aggregate_sorted_list(
    df: DataFrame, column: Column | str, by: Sequence[str] = (), separator: str = ","
) -> DataFrame:
    """Concatenate each group's non-null values, upper-cased and sorted, into `items`.

    `n_items` holds the item count. Duplicates are preserved: they are counted before the shuffle
    and expanded only in the final list, so each group shuffles one row per distinct value
    regardless of its row count.
    """
    keys = [as_column(name) for name in by]
    item_counts = df.groupBy(*keys, upper(strip_collation(column)).alias("_item")).agg(
        count(strip_collation(column)).alias("_copies")
    )
    runs = collect_list(when(col("_copies") > 0, struct("_item", "_copies")))

    def expand_run(run: Column) -> Column:
        duplicates = repeat(concat(lit(separator), run["_item"]), run["_copies"] - 1)
        return concat(run["_item"], duplicates)

    return item_counts.groupBy(*keys).agg(
        array_join(transform(sort_array(runs), expand_run), separator).alias("items"),
        coalesce(F.sum("_copies"), lit(0)).alias("n_items"),
    )


def normalize_list(df: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    """Trim, upper-case, deduplicate and sort the items of a manually entered list.

    Adds `n_items`, the number of distinct items, and `n_repeats`, the number of duplicates removed.
    """
    distinct_items = array_distinct("_items")
    return (
        df.withColumn("_items", normalize_items(column, delimiter))
        .withColumns(
            {
                column: array_join(sort_array(distinct_items), delimiter),
                "n_items": array_size(distinct_items),
                "n_repeats": array_size("_items") - array_size(distinct_items),
            }
        )
        .drop("_items")
    )
