"""Approximate statistics for load planning, based on fixed-size sketches and samples.

No estimate shuffles a full table. Sketches are merged in two stages, first within groups of
input partitions and then across groups, so no task receives a sketch from every partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from rollbook.frames import get_string_columns, union_all
from rollbook.functions.names import as_column, is_key_name, quote, string_literal
from rollbook.functions.times import seconds_since
from rollbook.operators.ordering import number_rows
from rollbook.operators.shape import unpivot_non_null
from rollbook.quality.profiles import Tables, list_columns, profile_each_table
from rollbook.scratch import materialize_with_metrics

_MERGE_GROUP = "spark_partition_id() % 512 AS merge_group"
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL quantile sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# Sampling this many keys per range gives range sizes a standard error of 1.25%.
_SAMPLES_PER_RANGE = 6_400


def estimate_cardinality(tables: Tables) -> DataFrame:
    """Return each column's non-null and approximate distinct counts under the store's collation."""

    def build_hll_sketches(df: DataFrame) -> DataFrame:
        case_insensitive_columns = {
            name for name in get_string_columns(df) if not is_key_name(name)
        }
        hash_exprs, agg_exprs = [], []
        for i, name in enumerate(df.columns):
            quoted_name = quote(name)
            normalized_value = (
                f"lower(rtrim(string({quoted_name})))"
                if name in case_insensitive_columns
                else quoted_name
            )
            # Hash the values first: HLL sketches support few types and skip empty strings.
            hash_exprs.append(
                f"if({quoted_name} IS NULL, NULL, xxhash64({normalized_value})) AS hash_{i}"
            )
            agg_exprs.append(
                f"struct({string_literal(name)} AS column_name, count(hash_{i}) AS n_filled,"
                f" hll_sketch_agg(hash_{i}, {_REGISTER_BITS}) AS sketch)"
            )
        return (
            df.selectExpr(_MERGE_GROUP, *hash_exprs)
            .groupBy("merge_group")
            .agg(expr(f"array({', '.join(agg_exprs)}) AS totals"))
            .select(inline("totals"))
        )

    join_keys = ["table_name", "column_name"]
    estimates = (
        profile_each_table(tables, build_hll_sketches)
        .groupBy(join_keys)
        .agg(
            F.sum("n_filled").alias("n_filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    return (
        list_columns(tables)
        .select(join_keys)
        .join(estimates, join_keys, "left")
        .fillna(0)
    )


def estimate_lag_percentiles(
    df: DataFrame,
    day: str,
    entered: str,
    by: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate lag percentiles per `by` group, in seconds from the start of `day` to `entered`."""
    lags = df.select(
        as_column(by), seconds_since(as_column(day), as_column(entered)).alias("lag")
    )
    summary = (
        lags.dropna(subset="lag")
        .groupBy(as_column(by), expr(_MERGE_GROUP))
        .agg(
            count("*").alias("n_rows"),
            F.max("lag").alias("max_lag"),
            kll_sketch_agg_bigint("lag", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(as_column(by))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("max_lag").alias("max_lag"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"lag_p{percentile}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return summary.withColumns(quantiles).drop("sketch")


def find_frequent_values(
    tables: Tables, columns: Mapping[str, Sequence[str]], min_share: float = 0.01
) -> DataFrame:
    """Return values in at least `min_share` of a column's non-null rows, with approximate counts.

    `columns` maps table names to the columns to profile. The count error is under a tenth of the
    threshold, so values just below it may also be returned.
    """
    max_items_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    unpivoted_df = union_all(
        unpivot_non_null(tables[table], names).withColumn("table_name", lit(table))
        for table, names in columns.items()
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        unpivoted_df.groupBy("table_name", "column_name", expr(_MERGE_GROUP))
        .agg(
            count("*").alias("n_total"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("table_name", "column_name")
        .agg(F.sum("n_total").alias("n_total"), expr(top_k_expr).alias("top"))
        .select("column_name", "n_total", inline("top").alias("value", "approx_rows"))
        .where(col("approx_rows") >= 0.9 * min_share * col("n_total"))
        .select("column_name", "value", "n_total", "approx_rows")
    )


def compute_key_ranges(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Partition the non-null keys into `n_ranges` ranges with roughly equal row counts.

    If there are fewer distinct keys than `n_ranges`, each gets its own range. Split points come
    from a sample; the bounds and row count of each range are then computed exactly.
    """
    keys = df.select(as_column(key).alias("key")).dropna()
    lower_bounds = _sample_lower_bounds(keys, n_ranges)
    if len(lower_bounds) < n_ranges:
        # A skewed key can span several split points. Fill the missing bounds with any other keys.
        unused_keys = (
            keys.where(~col("key").isin(lower_bounds)).distinct().orderBy("key")
        )
        lower_bounds = sorted(
            lower_bounds
            + [row.key for row in unused_keys.take(n_ranges - len(lower_bounds))]
        )
    return keys.groupBy(_range_index(col("key"), lower_bounds).alias("range_no")).agg(
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        count("*").alias("n_rows"),
    )


def _sample_lower_bounds(keys: DataFrame, n_ranges: int) -> list:
    """Return the distinct keys at `n_ranges` evenly spaced positions in a sorted sample."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(keys.count(), 1))
    sample, metrics = materialize_with_metrics(
        keys.sample(fraction=fraction, seed=0), "keys", size=count("*")
    )
    positions = [1 + i * metrics["size"] // n_ranges for i in range(n_ranges)]
    boundary_rows = number_rows(sample, ["key"]).where(col("row_no").isin(positions))
    return sorted({row.key for row in boundary_rows.collect()})


def _range_index(key: Column, lower_bounds: Sequence, first_index: int = 1) -> Column:
    """Build a binary search expression for the index of the last lower bound <= `key`."""
    if len(lower_bounds) <= 1:
        return lit(first_index)
    middle = len(lower_bounds) // 2
    left_expr = _range_index(key, lower_bounds[:middle], first_index)
    right_expr = _range_index(key, lower_bounds[middle:], first_index + middle)
    return when(key < lower_bounds[middle], left_expr).otherwise(right_expr)
