"""Equi-joins that handle skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from rollbook.frames import select_columns
from rollbook.functions.names import as_column
from rollbook.functions.text import fold

_LEFT_KEY = "_left_key"
_RIGHT_KEY = "_right_key"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup table with few rows per key.

    `on` maps columns of `rows` to columns of `lookup`, or lists column names common to both. The
    lookup's join keys are dropped from the result. Null keys never match.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    left = rows.withColumn(
        _LEFT_KEY, _pack_join_key(map(as_column, key_mapping.keys()))
    )
    right = lookup.withColumn(
        _RIGHT_KEY, _pack_join_key(map(as_column, key_mapping.values()))
    )
    return _skew_aware_join(left, right.drop(*key_mapping.values()), how)


def mark_matches(
    rows: DataFrame, others: DataFrame, on: Mapping[str, str], name: str
) -> DataFrame:
    """Add a boolean column `name` indicating a key match in `others`. Preserves the row count."""
    keys = select_columns(others, on.values()).distinct().withColumn(name, lit(True))
    return lookup_join(rows, keys, on).withColumn(name, as_column(name).isNotNull())


def join_ignore_case(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Join on string keys, ignoring case and trailing spaces regardless of collation.

    `on` maps columns of `left` to columns of `right`. Both sides keep their original key values.
    """
    return _skew_aware_join(
        left.withColumn(_LEFT_KEY, _pack_join_key(map(fold, on.keys()))),
        right.withColumn(_RIGHT_KEY, _pack_join_key(map(fold, on.values()))),
        how,
    )


def _skew_aware_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the packed keys so adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if the join has its own shuffles. With plain key columns,
    the join would share a shuffle with an upstream or downstream aggregation, such as a lookup's
    deduplication, leaving the hot key in a single task. No other step groups by the packed key, so
    its shuffle is never shared. Spark still broadcasts a side that is below its size threshold.
    """
    joined = left.join(right, col(_LEFT_KEY) == col(_RIGHT_KEY), how)
    return joined.drop(_LEFT_KEY, _RIGHT_KEY)


def _pack_join_key(keys: Iterable[Column]) -> Column:
    """Pack the key columns into one struct, which is null if any of them is null."""
    keys = list(keys)
    all_non_null = lit(True)
    for key in keys:
        all_non_null &= key.isNotNull()
    return when(
        all_non_null, struct(*(key.alias(f"k{i}") for i, key in enumerate(keys)))
    )
