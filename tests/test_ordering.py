"""Check that slicing hot groups gives the same results as a plain window or Python loop."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collate,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from rollbook.operators.history import as_of_join, latest_per_key, state_periods
from rollbook.operators.hot_groups import split_hot_groups
from rollbook.operators.ordering import (
    OrderedGroups,
    last_non_null,
    next_row,
    number_rows,
    previous_row,
    running_count,
    running_sum,
)
from tests.helpers import multiset, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPS = ["hot"] * 30 + [None] * 20 + ["HOT"] + [f"g{i}" for i in range(40)]


@pytest.fixture
def events(frame):
    rng = random.Random(1)
    values = [None] * 20 + ["a", "b"]
    records = [(rng.choice(GROUPS), time, rng.choice(values)) for time in range(600)]
    return frame("k string, t int, v string", *records).repartition(5, "t")


def test_split_hot_groups_keeps_each_group_intact(events):
    regular, hot = split_hot_groups(events, ["k"])
    assert set(rows(hot.select("k"))) == {("hot",), (None,)}
    assert rows(regular) + rows(hot.select(events.columns)) == rows(events)


def test_uniform_keys_have_no_hot_groups(spark):
    assert split_hot_groups(spark.range(1000), ["id"]).hot is None


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_number_rows_matches_window_row_number(events, partition_by):
    order_by = [col("v").desc_nulls_last(), col("t")]
    row_no = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    numbered = number_rows(events, order_by, partition_by)
    assert rows(numbered) == rows(events.withColumn("row_no", row_no))
    assert "SinglePartition" not in get_physical_plan(numbered)


def test_grouping_respects_key_collation(events):
    collated = events.withColumn("k", collate("k", "UTF8_LCASE"))
    row_no = row_number().over(Window.partitionBy("k").orderBy("t"))
    assert rows(number_rows(collated, ["t"], ["k"])) == rows(
        collated.withColumn("row_no", row_no)
    )


def test_duplicate_rows_span_slices_and_get_unique_row_numbers(spark):
    duplicates = spark.range(400, numPartitions=4).select(lit("same").alias("v"))
    assert (
        OrderedGroups.of(duplicates, ["v"], ["v"])
        .sliced.select("_slice")
        .distinct()
        .count()
        > 1
    )
    assert rows(number_rows(duplicates, ["v"])) == multiset(
        *(("same", n) for n in range(1, 401))
    )


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_number_rows_handles_empty_input(events, partition_by):
    assert number_rows(events.where("t < 0"), ["t"], partition_by).count() == 0


def test_window_values_propagate_across_slices(events):
    window = Window.partitionBy("k").orderBy("t")
    expected = events.withColumns(
        {
            "before": lag(struct("v")).over(window),
            "after": lead(struct("v", "t")).over(window),
            "filled": last("v", ignorenulls=True).over(window),
            "n": count("v").over(window),
        }
    )
    actual = OrderedGroups.of(events, ["k"], ["t"]).with_columns(
        before=previous_row("v"),
        after=next_row("v", "t"),
        filled=last_non_null("v"),
        n=running_count("v"),
    )
    assert rows(actual.rows()) == rows(expected)


def test_state_periods_matches_python_reference(events):
    periods_by_key: dict = {}
    for key, time, state in sorted(events.collect(), key=lambda row: row.t):
        periods = periods_by_key.setdefault(key, [])
        current = periods[-1] if periods and periods[-1]["end"] is None else None
        if current and current["state"] == state:
            continue
        if current:
            current["end"] = time
        if state is not None:
            periods.append(
                {"number": len(periods) + 1, "state": state, "start": time, "end": None}
            )
    expected = multiset(
        *(
            (key, *period.values())
            for key, periods in periods_by_key.items()
            for period in periods
        )
    )

    actual = state_periods(events.union(events), ["k"], ["t"], "v", ["t"])
    assert rows(actual.select("k", "period_no", "v", "t", "closing.t")) == expected


def test_as_of_join_matches_brute_force_search(frame):
    rng = random.Random(2)
    times = [None, *range(40)]
    probes = [(i, rng.choice(GROUPS), rng.choice(times)) for i in range(500)]
    events = [(i, rng.choice(GROUPS), rng.choice(times)) for i in range(60)]

    def find_event_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, i) for i, k, t in events if k == key and t is not None and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined = as_of_join(
        frame("probe int, k string, t int", *probes, *probes[:100]),
        frame("id int, ek string, et int", *events, *events[:10]),
        on={"k": "ek"},
        row_time="t",
        event_time="et",
        tiebreak="id",
    )
    expected = [(probe, find_event_as_of(key, time)) for probe, key, time in probes]
    assert rows(joined.select("probe", "event.id")) == multiset(*expected)


def test_latest_per_key_returns_whole_rows(frame):
    df = frame(
        "`the.value` string, k string, t int",
        ("old", "a", 1),
        (None, "a", 2),
        ("only", "A", None),
    )
    assert rows(latest_per_key(df, ["k"], ["t"])) == multiset(
        (None, "a", 2), ("only", "A", None)
    )


def test_running_sum_accumulates_across_slices_and_treats_null_as_zero(
    frame, as_if_large
):
    values = [None if n % 7 == 0 else n for n in range(100)]
    ordered = OrderedGroups.of(frame("n int, v int", *enumerate(values)), [], ["n"])
    sums = ordered.with_columns(total=running_sum("v")).rows().select("n", "total")
    assert dict(sums.collect()) == {
        n: sum(filter(None, values[: n + 1])) for n in range(100)
    }
