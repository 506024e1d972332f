from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from rollbook.operators.filters import filter_active_on, filter_text
from rollbook.operators.lists import (
    normalize_list,
    aggregate_sorted_list,
    explode_list_column,
)
from rollbook.operators.shape import (
    unpivot_non_null,
    normalize_collation,
    project_with_placeholders,
    add_load_timestamp,
)
from tests.helpers import multiset, rows


def test_normalize_collation_skips_keys_and_preserves_values(frame):
    df = frame(
        "ROW_OID string, void_code string, `a.b` string, n int",
        ("k1", "x", "École", 1),
        ("K1", "X", "ÉCOLE", 2),
        ("k2", "x", "Ecole", 3),
    )
    normalized = normalize_collation(df)
    assert rows(normalized) == rows(df)
    assert rows(normalized.where("`a.b` = 'école'").select("n")) == multiset((1,), (2,))
    assert rows(
        normalized.where("ROW_OID = 'K1' OR void_code = 'X'").select("n")
    ) == multiset((2,))
    assert normalize_collation(normalized).schema == normalized.schema


def test_projection_adds_typed_nulls_and_rejects_missing_columns(frame):
    df = frame("a int, b int, c int", (1, 2, 3))
    placeholders = StructType.fromDDL("`Catholic?` boolean, `Date of birth` date")
    projected = project_with_placeholders(df, ["c", "a"], placeholders)
    assert projected.dtypes[2:] == [("Catholic?", "boolean"), ("Date of birth", "date")]
    assert rows(projected) == multiset((3, 1, None, None))
    with pytest.raises(AnalysisException):
        project_with_placeholders(df, ["d"], placeholders)


def test_load_timestamp_is_identical_for_all_rows(spark):
    load_time = datetime(2021, 6, 1, 2, 3, 4, 5)
    assert rows(add_load_timestamp(spark.range(1), load_time)) == multiset(
        (0, load_time)
    )
    timestamps = add_load_timestamp(spark.range(100, numPartitions=4)).select(
        "timestamp"
    )
    assert timestamps.dtypes == [("timestamp", "timestamp_ntz")]
    assert len(rows(timestamps)) == 1


def test_unpivot_without_value_columns_returns_no_rows(frame):
    assert unpivot_non_null(frame("k int", (1,)), [], ["k"]).count() == 0


@pytest.mark.parametrize(
    ("operator", "value", "expected"),
    [
        ("=", "active", {"ACTIVE", "Active "}),
        ("<>", "active", {"", "Inactive"}),
        ("LIKE", "%tive", {"ACTIVE", "Inactive"}),
        ("not like", "%tive", {"", "Active "}),
    ],
)
def test_filter_text_excludes_nulls(frame, operator, value, expected):
    df = frame(
        "status string", ("ACTIVE",), ("Active ",), ("Inactive",), ("",), (None,)
    )
    filtered = filter_text(df, "status", operator, value)
    assert {row.status for row in filtered.collect()} == expected


def test_filter_text_rejects_unknown_operator(frame):
    with pytest.raises(ValueError, match="Unknown text operator"):
        filter_text(frame("status string"), "status", "<", "a")


def test_filter_active_on_is_inclusive_and_excludes_null_bounds(frame):
    before = date(2021, 5, 31)
    day = date(2021, 6, 1)
    after = date(2021, 6, 2)
    ranges = frame(
        "name string, start date, end date",
        ("starts", day, after),
        ("ends", before, day),
        ("over", before, before),
        ("open", before, None),
        ("undated", None, after),
        ("reversed", after, before),
        ("always", date(2000, 1, 1), date(9999, 12, 31)),
    )
    assert rows(
        filter_active_on(ranges, "start", "end", day).select("name")
    ) == multiset(("starts",), ("ends",), ("always",))
    assert rows(filter_active_on(ranges, "start", "end").select("name")) == multiset(
        ("always",)
    )


def test_explode_list_column_preserves_other_columns_and_duplicates(frame):
    df = frame("`row.id` int, codes string", (1, "a;;b;"), (2, None), (3, ""), (3, ""))
    assert rows(explode_list_column(df, "codes", ";")) == multiset(
        (1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, ""), (3, 0, "")
    )


def test_aggregate_sorted_list_sorts_after_uppercasing_and_keeps_duplicates(frame):
    values = [
        (1, "b"),
        (1, "é"),
        (1, "B"),
        (1, "_"),
        (1, ""),
        (1, ""),
        (1, None),
        (2, None),
    ]
    df = frame("k int, v string", *values)
    assert rows(aggregate_sorted_list(df, "v", ["k"])) == multiset(
        (1, ",,B,B,_,É", 6), (2, "", 0)
    )
    assert rows(aggregate_sorted_list(df, "v", separator=" | ")) == multiset(
        (" |  | B | B | _ | É", 6)
    )
    assert rows(aggregate_sorted_list(df.limit(0), "v")) == multiset(("", 0))


def test_normalize_list_is_idempotent(frame):
    df = frame("alerts string", (" legal,Medical ,,LEGAL,\tx",), (" , ",))
    normalized = normalize_list(df, "alerts")
    assert rows(normalized) == multiset(("\tX,LEGAL,MEDICAL", 3, 1), ("", 0, 0))
    assert rows(normalize_list(normalized, "alerts")) == multiset(
        ("\tX,LEGAL,MEDICAL", 3, 0), ("", 0, 0)
    )
