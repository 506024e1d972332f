"""Operators for inclusive date ranges stored in the `start` and `end` columns.

A range with a null bound, or with `end` before `start`, is treated as empty. Ranges are reduced to
one row per key and start date before a key is processed in a single task, so the task size is
bounded by the number of distinct dates rather than by the key's row count.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.joins import lookup_join
from rollbook.session import get_shuffle_partitions

# Target number of ranges per salt bucket, used to derive each key's salt factor.
_RANGES_PER_SALT_BUCKET = 256


def clip_ranges(ranges: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Clip ranges to the given period, dropping those that do not overlap it."""
    start, end = col("start"), col("end")
    return ranges.where(
        (start <= end) & (start <= end_date) & (end >= start_date)
    ).withColumns(
        {"start": greatest(start, lit(start_date)), "end": least(end, lit(end_date))}
    )


def disjoint_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping ranges that cover the same dates for each key."""
    valid = ranges.where(col("start") <= col("end"))
    longest = valid.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_start = greatest("start", date_add(F.max("end").over(window), 1))
    return longest.withColumn("start", adjusted_start).where(col("start") <= col("end"))


def build_calendars(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its disjoint ranges collected into a `calendar` array.

    Join the result and test dates with `covers` to replace a range join without row fan-out.
    """
    calendar = collect_list(struct("start", "end")).alias("calendar")
    return disjoint_ranges(ranges, keys).groupBy(*keys).agg(calendar)


def covers(calendar: Column, day: Column) -> Column:
    """Return whether a calendar from `build_calendars` contains `day`; false if either is null."""
    covered = exists(
        calendar, lambda interval: day.between(interval["start"], interval["end"])
    )
    return coalesce(covered, lit(False))


def count_per_day(
    ranges: DataFrame, groups: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the active ranges (`n_ranges`) for each row of `groups` and each `day` in the period.

    The columns of `groups` form the key. Counts are a running sum of +1 on each start date and -1
    on the day after each end date, so the cost is independent of range length.
    """
    keys = groups.columns
    start_event = struct(col("start").alias("day"), lit(1).alias("step"))
    end_event = struct(date_add("end", 1).alias("day"), lit(-1).alias("step"))
    deltas = (
        clip_ranges(ranges, start_date, end_date)
        .select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    date_spine = groups.withColumn(
        "day", explode(sequence(lit(start_date), lit(end_date)))
    )
    running_total = F.sum(coalesce("step", lit(0))).over(
        Window.partitionBy(*keys).orderBy("day")
    )
    daily_deltas = date_spine.join(deltas, [*keys, "day"], "left")
    return daily_deltas.select(*keys, "day", running_total.alias("n_ranges"))


def overlapping_pairs(ranges: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the pairs of overlapping ranges within each key as structs `a` and `b`.

    `row_id` must be unique; `a` has the smaller one. Two ranges overlap if and only if one contains
    the other's start date. Dates are bucketed at widths of 1, 2, 4, ... days, so each range spans
    at most two buckets of about its own length and joins only to ranges that start in them. Keys
    with many ranges are also salted in two dimensions to distribute skewed dates across tasks.
    """
    days = datediff("end", "start")
    scale = when(days == 0, 0).otherwise(length(F.bin(days))).alias("scale")
    valid = ranges.where(days >= 0).select(*keys, struct("*").alias("range"), scale)
    n_tasks = get_shuffle_partitions(ranges.sparkSession)
    n_salts = least(
        ceil(count("*") / _RANGES_PER_SALT_BUCKET), lit(math.isqrt(n_tasks) + 1)
    )
    key_stats = valid.groupBy(*keys).agg(
        collect_set("scale").alias("scales"),
        count("*").alias("count"),
        n_salts.alias("lanes"),
    )
    candidates = lookup_join(valid, key_stats.where(col("count") > 1), keys, "inner")

    def get_bucket(bound: str) -> Column:
        return expr(f"shiftright(unix_date(range.`{bound}`), scale)")

    salt = pmod(xxhash64(col("range")[row_id]), col("lanes"))
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    join_keys = [*keys, "scale", "bucket", "row", "column"]
    range_buckets = (
        candidates.withColumn(
            "bucket", explode(sequence(get_bucket("start"), get_bucket("end")))
        )
        .withColumns({"row": salt, "column": all_salts})
        .select(*join_keys, col("range").alias("x"))
        .repartition(n_tasks, *join_keys)
    )
    start_buckets = (
        candidates.withColumn("scale", explode("scales"))
        .withColumns({"bucket": get_bucket("start"), "row": all_salts, "column": salt})
        .select(*join_keys, col("range").alias("y"))
    )
    x, y = col("x"), col("y")
    in_order = x[row_id] < y[row_id]
    return (
        range_buckets.join(start_buckets, join_keys)
        .where(y["start"].between(x["start"], x["end"]))
        .where((x["start"] < y["start"]) | in_order)
        .select(
            when(in_order, x).otherwise(y).alias("a"),
            when(in_order, y).otherwise(x).alias("b"),
        )
    )
