from datetime import date

import pytest
from pyspark.sql.functions import col, rand, when

from rollbook.operators.joins import join_ignore_case, lookup_join, mark_matches
from rollbook.operators.updates import (
    Lookup,
    flag_membership,
    update_from_history,
    update_from_lookups,
)
from rollbook.session import temporary_settings
from tests.helpers import multiset, get_physical_plan, rows

LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_composite_join_key_containing_null_never_matches(frame):
    left = frame("a string, b int", ("x", 1), ("X", 1), ("x", None), (None, None))
    right = frame(
        "c string, d bigint, v int", ("x", 1, 10), ("x", None, 20), (None, None, 30)
    )
    assert rows(lookup_join(left, right, {"a": "c", "b": "d"})) == multiset(
        ("x", 1, 10), ("X", 1, None), ("x", None, None), (None, None, None)
    )


def test_mark_matches_does_not_duplicate_rows(frame):
    marked = mark_matches(
        frame("k int", (1,), (2,)), frame("j int", (1,), (1,)), {"k": "j"}, "hit"
    )
    assert rows(marked) == multiset((1, True), (2, False))


def test_join_ignore_case_across_collations(frame):
    left = frame(
        "a string collate UTF8_LCASE", ("École ",), (" école",), ("Ecole",), (None,)
    )
    right = frame("b string", ("ÉCOLE",), ("école  ",), (None,))
    assert rows(join_ignore_case(left, right, {"a": "b"})) == multiset(
        ("École ", "ÉCOLE"), ("École ", "école  ")
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_triggers_skew_join_even_with_aggregated_lookup(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    facts = spark.range(90_000, numPartitions=8).select(
        key.alias("k"), rand(1).alias("payload")
    )
    lookup = spark.range(1_000).groupBy(col("id").cast("string").alias("k")).count()
    with temporary_settings(spark, LOW_SKEW_THRESHOLDS):
        baseline = facts.join(lookup, "k", "left")
        skew_aware = lookup_join(facts, lookup, ["k"])
        assert rows(skew_aware) == rows(baseline)
    assert "skew=true" in get_physical_plan(skew_aware)
    assert "skew=true" not in get_physical_plan(baseline)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_frequent_null_keys_trigger_skew_join(spark, how):
    key = when(col("id") % 3 > 0, col("id"))
    facts = spark.range(90_000, numPartitions=8).select(
        key.alias("k"), rand(1).alias("payload")
    )
    lookup = spark.range(1_000).groupBy(col("id").alias("k")).count()
    with temporary_settings(spark, LOW_SKEW_THRESHOLDS):
        joined = lookup_join(facts, lookup, ["k"], how)
        assert rows(joined) == rows(facts.join(lookup, "k", how))
    assert "skew=true" in get_physical_plan(joined)


def test_update_requires_all_lookups_to_match_and_copies_nulls(frame):
    target = frame(
        "id int, p string, `Last name` string collate UTF8_LCASE, s string, code string, run int",
        (1, "p1", "old", "s1", "old", 0),
        (2, "p2", "old", "s1", "old", 0),
        (3, "p1", "old", "S1", "old", 0),
        (4, None, "old", "s1", "old", 0),
    )
    persons = frame(
        "p string, name string", ("p1", "A"), ("p1", "B"), ("p2", None), (None, "C")
    )
    schools = frame("key string, code string", ("s1", "X"))
    updated = update_from_lookups(
        target,
        [
            Lookup(persons, {"p": "p"}, {"Last name": "name"}),
            Lookup(schools, {"s": "key"}, {"code": "code"}),
        ],
        constants={"run": 1},
    )
    assert updated.dtypes == target.dtypes
    assert rows(updated.drop("p", "s")) == multiset(
        (1, "B", "X", 1), (2, None, "X", 1), (3, "old", "old", 0), (4, "old", "old", 0)
    )


def test_flag_membership_sets_but_never_clears_flag(frame):
    target = frame("id string, flag int", ("a", None), ("b", 1), ("c", 0), ("A", None))
    members = frame("member string", ("a",), ("a",), (None,), ("z",))
    assert rows(flag_membership(target, members, {"id": "member"}, "flag")) == multiset(
        ("a", 1), ("b", 1), ("c", 0), ("A", None)
    )


def test_update_from_history_uses_latest_record_on_or_after_cutoff(frame):
    early = date(2020, 9, 7)
    cutoff = date(2020, 9, 8)
    late = date(2030, 1, 1)
    target = frame("id int, status string", *((i, "old") for i in range(1, 6)))
    history = frame(
        "entry string, who int, day date, status string",
        ("z", 1, cutoff, "earlier"),
        ("B", 1, late, "lesser key"),
        ("a", 1, late, "winner"),
        ("c", 2, cutoff, None),
        ("d", 3, early, "too early"),
        ("e", 4, None, "undated"),
        ("f", 5, late, "not eligible"),
    )
    lookup = Lookup(history, {"id": "who"}, {"status": "status"})
    updated = update_from_history(
        target, lookup, "day", cutoff, "entry", where=col("id") < 5
    )
    assert rows(updated) == multiset(
        (1, "winner"), (2, None), (3, "old"), (4, "old"), (5, "old")
    )
