"""Tests that window operators keep rows per task roughly constant regardless of table size."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id

from rollbook.operators.history import as_of_join, state_periods
from rollbook.operators.hot_groups import MIN_ROWS_SETTING
from rollbook.operators.ordering import OrderedGroups, number_rows
from rollbook.session import temporary_settings
from tests.helpers import multiset, get_physical_plan, rows

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        "spark.rollbook.sort.rowsPerTask": str(ROWS_PER_TASK),
        "spark.sql.shuffle.partitions": "2",
        MIN_ROWS_SETTING: "50",
    }
    with temporary_settings(spark, settings):
        yield


def max_partition_rows(df: DataFrame) -> int:
    return max(rows(df.select(spark_partition_id())).values())


def run_as_of_join(probes: DataFrame, events: DataFrame) -> DataFrame:
    return as_of_join(
        probes, events, {"k": "ek"}, row_time="t", event_time="et", tiebreak="id"
    )


@pytest.mark.parametrize("group_size", [10, 3000])
def test_as_of_join_bounds_partition_size(spark, group_size):
    probes = spark.range(3000).selectExpr(
        "id AS probe", f"id DIV {group_size} AS k", "id AS t"
    )
    events = spark.range(0, 3000, 10).selectExpr(
        "id", f"id DIV {group_size} AS ek", "id AS et"
    )
    joined = run_as_of_join(probes.union(probes.where("probe % 7 = 0")), events)
    assert rows(joined.select("probe", "event.id")) == multiset(
        *((n, n - n % 10) for n in range(3000))
    )
    assert max_partition_rows(joined.where("event IS NOT NULL")) <= 2 * ROWS_PER_TASK


def test_as_of_join_deduplicates_without_aggregation(frame):
    distinct_rows = [
        (1, "a", 5),
        (2, "a", 5),
        (None, "a", 5),
        (1, "a", None),
        (None, None, None),
    ]
    probes = frame("probe int, k string, t int", *distinct_rows, *distinct_rows)
    joined = run_as_of_join(
        probes, frame("id int, ek string, et int", (7, "a", 5), (7, "a", 5))
    )
    assert joined.columns == ["probe", "k", "t", "event"]
    expected = multiset((1, 7), (2, 7), (None, 7), (1, None), (None, None))
    assert rows(joined.select("probe", "event.id")) == expected
    assert "Aggregate" not in get_physical_plan(joined)


def test_as_of_join_deduplicates_across_partitions(spark, frame):
    probes = spark.range(2000, numPartitions=8).selectExpr(
        "id % 2 AS probe", "'a' AS k", "5 AS t"
    )
    joined = run_as_of_join(probes, frame("id int, ek string, et int", (7, "a", 5)))
    assert rows(joined.select("probe", "event.id")) == multiset((0, 7), (1, 7))


@pytest.mark.parametrize("group_size", [10, 3000])
def test_state_periods_bounds_partition_size(spark, group_size):
    events = spark.range(3000).selectExpr(
        f"id DIV {group_size} AS k", "id AS t", "id % 2 AS v"
    )
    periods = state_periods(events, ["k"], ["t"], "v", ["t"])
    end_times = [n + 1 if (n + 1) % group_size else None for n in range(3000)]
    expected = multiset(
        *((n, n % group_size + 1, end) for n, end in enumerate(end_times))
    )
    assert rows(periods.select("t", "period_no", "closing.t")) == expected
    assert max_partition_rows(periods) <= 2 * ROWS_PER_TASK


def test_global_ordering_bounds_partition_size(spark):
    df, order_by = spark.range(3000), [desc("id")]
    slice_ids = OrderedGroups.of(df, [], order_by).sliced.select("_slice")
    assert max(rows(slice_ids).values()) <= 2 * ROWS_PER_TASK
    assert rows(number_rows(df, order_by)) == multiset(
        *((n, 3000 - n) for n in range(3000))
    )
