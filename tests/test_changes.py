from datetime import datetime
from itertools import permutations

import pytest

from rollbook.operators.changes import (
    ChangeLog,
    apply_changes,
    net_changes,
    version_history,
)
from rollbook.operators.shape import normalize_collation
from rollbook.quality.drift import reconcile
from rollbook.replication.dictionary import collect_rules
from rollbook.replication.incremental import CdcReplica
from rollbook.replication.replica import rename_stored_columns, build_replica
from tests.extracts import make_dictionary
from tests.helpers import multiset, by_key, get_physical_plan, rows

CHANGE_LOG = ChangeLog(key="oid")
TABLE_SCHEMA = "oid string, name string, note string"


def at_hour(hour: int) -> datetime:
    return datetime(2021, 6, 1, hour)


@pytest.fixture
def table(frame):
    keys = ["kept", "kept", "edited", "undone", "deleted", "back"]
    return frame(TABLE_SCHEMA, *((key, "Ann", "x") for key in keys))


@pytest.fixture
def changes(frame):
    events = [
        (1, "U", "edited", "ANN", None),
        (1, "U", "edited", "ANN", None),
        (2, "U", "undone", "Bo", "x"),
        (3, "U", "undone", "Ann", "x"),
        (4, "D", "deleted", None, None),
        (5, "D", "back", None, None),
        (6, "I", "back", "Ann", "y"),
        (7, "I", "brief", "Cy", None),
        (8, "D", "brief", "stray value", None),
        (9, "D", "unknown", None, None),
        (10, "d", "new", None, None),
        (11, "U", "new", None, "untracked"),
    ]
    schema = f"chg_time timestamp_ntz, chg_seq bigint, chg_op string, {TABLE_SCHEMA}"
    return frame(schema, *((at_hour(event[0]), *event) for event in reversed(events)))


EXPECTED_ROWS = multiset(
    ("kept", "Ann", "x"),
    ("edited", "ANN", None),
    ("undone", "Ann", "x"),
    ("back", "Ann", "y"),
    ("new", None, "untracked"),
)


def test_apply_changes(table, changes):
    assert rows(apply_changes(table, changes, CHANGE_LOG).distinct()) == EXPECTED_ROWS


def test_net_changes_are_case_sensitive_regardless_of_collation(table, changes):
    differences = by_key(net_changes(normalize_collation(table), changes, CHANGE_LOG))
    assert {
        key: (row.change, row.changed_columns) for key, row in differences.items()
    } == {
        "edited": ("changed", "name,note"),
        "back": ("changed", "note"),
        "deleted": ("removed", None),
        "new": ("added", None),
    }


def test_version_history(table, changes):
    assert rows(version_history(table, changes, CHANGE_LOG, ["name"])) == multiset(
        ("kept", 1, "Ann", None, None),
        ("edited", 1, "Ann", None, at_hour(1)),
        ("edited", 2, "ANN", at_hour(1), None),
        ("undone", 1, "Ann", None, at_hour(2)),
        ("undone", 2, "Bo", at_hour(2), at_hour(3)),
        ("undone", 3, "Ann", at_hour(3), None),
        ("deleted", 1, "Ann", None, at_hour(4)),
        ("back", 1, "Ann", None, at_hour(5)),
        ("back", 2, "Ann", at_hour(6), None),
        ("brief", 1, "Cy", at_hour(7), at_hour(8)),
        ("new", 1, None, at_hour(10), None),
    )


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_cdc_merge_is_order_independent_and_idempotent(store, table, changes, order):
    replica = CdcReplica(store, "people", CHANGE_LOG)
    replica.create(table)
    for batch in (*order, order[0]):
        replica.merge(changes.where(f"chg_seq % 2 = {batch}"))
    assert rows(replica.read().drop("last_seq")) == EXPECTED_ROWS
    assert ("brief", None, None, True, 8) in rows(replica.read(include_deleted=True))


def test_cdc_merge_applies_changes_to_renamed_columns(spark, store, table, changes):
    def build_dictionary(label: str):
        fields = {"name": "oid", "label": "Person No."}, {
            "name": "name",
            "label": label,
        }
        return make_dictionary(spark, "people", *fields)

    replica = CdcReplica(store, "people", CHANGE_LOG)
    replica.create(
        *build_replica(
            table, collect_rules(build_dictionary("Usual"), ["people"])["PEOPLE"]
        )
    )
    replica.merge(changes.where("chg_seq >= 8"))
    rename_stored_columns(store, "people", build_dictionary("Given name"))
    replica.merge(changes)
    assert rows(store.read("people").select("`Person_No.`", "Given_name")) == multiset(
        *(row[:2] for row in EXPECTED_ROWS)
    )
    assert store.read("people").where("Given_name = 'ann'").count() == 4


def test_reconcile_counts_each_key_once_under_its_source_group(frame):
    schema = "id int, school string, note string"
    matching_row = (1, "a", None)
    source = frame(
        schema, matching_row, matching_row, (2, None, "x"), (3, "b", "x"), (4, "c", "")
    )
    replica = frame(schema, matching_row, (2, "a", "x"), (4, "c", None), (5, "b", "x"))
    assert rows(reconcile(source, replica, "id", by="school")) == multiset(
        ("a", 1, 0, 0, 0, True),
        (None, 0, 1, 0, 0, False),
        ("b", 0, 0, 1, 1, False),
        ("c", 0, 1, 0, 0, False),
    )


def test_reconcile_shuffles_row_hashes_that_distinguish_similar_rows(frame):
    schema = "id int, school string, remark string, other string, at timestamp_ntz"
    noon = datetime(2021, 6, 1, 12)
    variants = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("x", "null"),
        ("X", None),
        ('x",null', None),
    ]
    records = [(*texts, noon) for texts in variants] + [
        ("x", None, noon.replace(microsecond=1))
    ]
    source = frame(schema, *((i, "a", *records[0]) for i in range(len(records))))
    replica = normalize_collation(
        frame(schema, *((i, "a", *r) for i, r in enumerate(records)))
    )
    result = reconcile(source, replica, "id", by="school")
    assert rows(result) == multiset(("a", 1, 6, 0, 0, False))
    assert not any(
        ") Exchange" in s and "remark" in s
        for s in get_physical_plan(result).split("\n\n")
    )
