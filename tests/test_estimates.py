"""Test that approximate results are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from rollbook.plans import quality
from rollbook.quality.estimates import (
    compute_key_ranges,
    estimate_cardinality,
    find_frequent_values,
)
from tests.helpers import multiset, by_key, connect_duckdb, rows


@pytest.fixture(params=["large", "rough"])
def folder(request, data_dir, rough_extract) -> str:
    return str(data_dir / "sf0.1") if request.param == "large" else rough_extract


def test_column_cardinality(spark, folder):
    connection = connect_duckdb(folder)
    estimates = quality.approx_column_cardinality(spark, folder).collect()
    assert len(estimates) == 181 + 14 + 13
    for table, column, n_non_null, estimate in estimates:
        value_expr = (
            column if "oid" in column else f"lower(rtrim({column}::VARCHAR, ' '))"
        )
        [(exact_non_null, exact_distinct)] = connection.execute(
            f"SELECT count({column}), count(DISTINCT {value_expr}) FROM {table}"
        ).fetchall()
        assert n_non_null == exact_non_null
        assert abs(estimate - exact_distinct) <= (
            max(0.05 * exact_distinct, 2) if exact_non_null else 0
        )


def test_cardinality_counts_empty_strings_and_handles_empty_tables(frame):
    df = frame("oid string, name string", ("a", ""), ("A", "  "), ("a ", None))
    assert rows(estimate_cardinality({"full": df, "empty": df.limit(0)})) == multiset(
        ("FULL", "oid", 3, 3),
        ("FULL", "name", 2, 1),
        ("EMPTY", "oid", 0, 0),
        ("EMPTY", "name", 0, 0),
    )


def test_entry_lag(spark, folder):
    exact = connect_duckdb(folder).execute("""
        SELECT att_skl_oid, list(lag ORDER BY lag)
        FROM (SELECT *, floor(epoch(att_last_modified) - epoch(att_date))::BIGINT AS lag
              FROM student_attendance)
        WHERE lag IS NOT NULL GROUP BY ALL
        """)
    lags_by_school = dict(exact.fetchall())
    estimates = by_key(quality.approx_entry_lag(spark, folder))
    assert estimates.keys() == lags_by_school.keys()
    for school, lags in lags_by_school.items():
        _, n_rows, max_lag, *quantiles = estimates[school]
        assert (n_rows, max_lag) == (len(lags), lags[-1])
        assert quantiles == sorted(quantiles)
        tolerance = 0.005 * n_rows + 1
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * n_rows <= max_rank + tolerance


def test_frequent_values(spark, folder):
    estimates = quality.frequent_join_values(spark, folder).collect()
    for table, columns in quality.JOIN_COLUMNS.items():
        for column in columns:
            query = f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY ALL"
            counts = Counter(dict(connect_duckdb(folder).execute(query).fetchall()))
            total = counts.total()
            heavy_hitters = {
                row.value: row for row in estimates if row.column_name == column
            }
            assert {
                value for value, n in counts.items() if n >= 0.01 * total
            } <= heavy_hitters.keys()
            for value, row in heavy_hitters.items():
                assert row.n_total == total
                assert counts[value] >= 0.005 * total
                assert abs(row.approx_rows - counts[value]) <= 0.0025 * total


def test_finds_heavy_hitter_in_long_tailed_distribution(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS v"
    )
    df = spark.range(500_000, numPartitions=8).selectExpr(value_expr)
    [heavy_hitter] = find_frequent_values({"t": df}, {"t": ["v"]}).collect()
    assert heavy_hitter.value == "-1"
    assert abs(heavy_hitter.approx_rows - 5_000) <= 500


def assert_balanced(ranges, keys: list, n_ranges: int) -> None:
    ranges, keys = sorted(ranges), sorted(keys)
    key_counts = Counter(keys)
    assert [row.range_no for row in ranges] == list(
        range(1, min(n_ranges, len(key_counts)) + 1)
    )
    assert all(a.last_key < b.first_key for a, b in pairwise(ranges))
    assert sum(row.n_rows for row in ranges) == len(keys)
    target_size = len(keys) / n_ranges
    for _, first_key, last_key, n_rows in ranges:
        assert n_rows == bisect_right(keys, last_key) - bisect_left(keys, first_key)
        assert abs(n_rows - target_size) <= target_size / 10 + 2 * max(
            key_counts.values()
        )


def test_key_ranges(spark, folder):
    keys = (
        connect_duckdb(folder)
        .execute("SELECT att_oid FROM student_attendance")
        .fetchall()
    )
    assert_balanced(
        quality.balanced_key_ranges(spark, folder).collect(), [k for (k,) in keys], 16
    )


@pytest.mark.parametrize(
    "keys", ["", "aAb", "abcd", "abcde" + "e" * 200, "a" * 200 + "bcd"]
)
def test_key_ranges_with_low_cardinality_or_skewed_keys(frame, keys):
    df = frame("k string", *((key,) for key in keys))
    assert_balanced(compute_key_ranges(df, "k", 4).collect(), list(keys), 4)
