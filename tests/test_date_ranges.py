"""Test the date range operators against a brute-force expansion of each range into days."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from rollbook.operators.date_ranges import (
    build_calendars,
    count_per_day,
    covers,
    disjoint_ranges,
    overlapping_pairs,
)
from tests.helpers import multiset, rows

SCHEMA = "id int, k string, start date, end date"
CALENDAR = [date(2020, 12, 1) + timedelta(n) for n in range(90)]


def days_in_range(start: date | None, end: date | None) -> set[date]:
    return {day for day in CALENDAR if start and end and start <= day <= end}


@pytest.fixture(scope="module")
def ranges() -> list[tuple]:
    rng = random.Random(3)
    starts = [rng.choice(CALENDAR[:80]) for _ in range(120)]
    random_ranges = [
        (rng.choice("aaabcA"), s, s + timedelta(rng.randint(-2, 6))) for s in starts
    ]
    edge_cases = [
        ("a", None, CALENDAR[5]),
        ("a", CALENDAR[5], None),
        ("b", CALENDAR[0], CALENDAR[-1]),
    ]
    return [(range_id, *row) for range_id, row in enumerate(random_ranges + edge_cases)]


def test_disjoint_ranges_cover_each_day_once(frame, ranges):
    intervals = disjoint_ranges(frame(SCHEMA, *ranges), ["k"]).collect()
    covered = Counter(
        (key, day) for key, start, end in intervals for day in days_in_range(start, end)
    )
    assert covered == Counter(
        {(key, day) for _, key, *bounds in ranges for day in days_in_range(*bounds)}
    )


def test_handles_ranges_ending_on_max_date(frame):
    df = frame(SCHEMA, (1, "a", CALENDAR[0], date.max), (2, "a", CALENDAR[1], date.max))
    assert rows(disjoint_ranges(df, ["k"])) == multiset(("a", CALENDAR[0], date.max))
    assert rows(overlapping_pairs(df, ["k"], "id").select("a.id", "b.id")) == multiset(
        (1, 2)
    )


def test_calendars_cover_the_days_of_their_ranges(frame, ranges):
    covered = {
        (key, day) for _, key, *bounds in ranges for day in days_in_range(*bounds)
    }
    lookups = [(key, day) for key in ("a", "A", "z", None) for day in (*CALENDAR, None)]
    calendars_df = build_calendars(frame(SCHEMA, *ranges), ["k"])
    joined_df = frame("k string, day date", *lookups).join(calendars_df, "k", "left")
    result = joined_df.select("k", "day", covers(joined_df.calendar, joined_df.day))
    assert rows(result) == multiset(
        *((*lookup, lookup in covered) for lookup in lookups)
    )


def test_count_per_day_includes_empty_days_and_groups(frame, ranges):
    days = CALENDAR[20:50]
    counts = Counter(
        (key, day) for _, key, *bounds in ranges for day in days_in_range(*bounds)
    )
    groups = frame("k string", ("a",), ("c",), ("z",))
    assert rows(
        count_per_day(frame(SCHEMA, *ranges), groups, days[0], days[-1])
    ) == multiset(*((key, day, counts[key, day]) for key in "acz" for day in days))


def test_overlapping_pairs_with_many_ranges_on_one_day(frame, ranges):
    same_day_ranges = [(1000 + n, "c", CALENDAR[30], CALENDAR[30]) for n in range(300)]
    expanded = [
        (range_id, key, days_in_range(*bounds))
        for range_id, key, *bounds in ranges + same_day_ranges
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(expanded, 2)
        if a[1] == b[1] and a[2] & b[2]
    ]
    pairs = overlapping_pairs(frame(SCHEMA, *ranges, *same_day_ranges), ["k"], "id")
    assert rows(pairs.select("a.id", "b.id")) == multiset(*expected)
