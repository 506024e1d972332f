from datetime import date
from decimal import Decimal

import pytest

from rollbook.replication.dictionary import (
    collect_rules,
    rename_from_dictionary,
    resolve_dictionary,
    select_active_fields,
)
from rollbook.replication.replica import (
    convert_stored_collation,
    read_with_source_names,
    rename_stored_columns,
    build_replica,
)
from rollbook.replication.validation import list_failures, validate_tables
from rollbook.sources import ParquetSource
from rollbook.store.quarantine import REASONS, quarantine_table_name
from rollbook.students.custom_fields import read_custom_fields
from tests.extracts import make_dictionary
from tests.helpers import multiset, get_physical_plan, rows


@pytest.fixture
def rules(spark):
    """Return a factory that builds a table's rules from its data dictionary fields."""

    def build_rules(*fields: dict):
        return collect_rules(make_dictionary(spark, "Pupil ", *fields), ["pupil"])[
            "PUPIL"
        ]

    return build_rules


@pytest.fixture
def table(frame):
    """Return a factory for a single-row DataFrame whose values are its column names."""
    return lambda *names: frame(", ".join(f"{name} string" for name in names), names)


def test_selects_system_and_enabled_fields(rules, table):
    table_rules = rules(
        {"name": "KEY", "enabled": 0},
        {"name": "System ", "system": 1, "config": False},
        {"name": "enabled", "system": None},
        {"name": "twice", "enabled": 0},
        {"name": "twice", "enabled": 1},
        {"name": "disabled", "enabled": 0},
        {"name": "undecided", "enabled": None},
        {"name": "ghost"},
        {"name": None},
    )
    source = table(
        "key", "system", "enabled", "twice", "disabled", "undecided", "undescribed"
    )
    assert select_active_fields(source, table_rules).columns == [
        "key",
        "system",
        "enabled",
        "twice",
    ]
    assert (
        "disabled"
        in select_active_fields(source, table_rules, keep=["DISABLED"]).columns
    )


def test_only_tables_missing_from_dictionary_keep_all_columns(rules, table):
    assert select_active_fields(table("key", "a"), None).columns == ["key", "a"]
    assert select_active_fields(table("key", "a"), rules()).columns == ["key"]


def test_rename_resolves_column_name_collisions(rules, table):
    table_rules = rules(
        {"name": "a", "label": "Kind"},
        {"name": "b", "label": "kind"},
        {"name": "c", "label": "D"},
        {"name": "d", "label": "Tel. `home`"},
        {"name": "e", "label": "E"},
        {"name": "f", "label": "Alpha", "enabled": 0},
        {"name": "f", "label": "alpha"},
        {"name": "f", "label": "Zeta"},
        {"name": "g", "label": "Void Size"},
        {"name": "h", "label": "Left Out"},
    )
    source = table(*"abcdefgh")
    renamed_df = rename_from_dictionary(source, table_rules, reserved=["left_out"])
    assert renamed_df.columns == [
        "Kind",
        "b",
        "c",
        "Tel._`home`",
        "E",
        "Zeta",
        "g",
        "h",
    ]
    assert rows(renamed_df) == rows(source)


def test_renamed_key_column_stays_case_sensitive(rules, table):
    table_rules = rules(
        {"name": "skl_oid", "label": "Summer School"}, {"name": "n", "label": "Name"}
    )
    replica = build_replica(table("std_oid", "skl_oid", "n"), table_rules)
    types = dict(replica.rows.dtypes)
    assert (types["Summer_School"], types["Name"]) == (
        "string",
        "string collate UTF8_LCASE",
    )


def test_build_replica_prunes_columns_without_shuffle(spark, small_extract, rules):
    source = ParquetSource(spark, small_extract).read("person")
    plan = get_physical_plan(
        build_replica(source, rules({"name": "psn_dob", "label": "Born"})).rows
    )
    assert "ReadSchema: struct<psn_oid:string,psn_dob:date>" in plan
    assert "Exchange" not in plan


def test_resolves_dictionary_only_for_source_tables(spark):
    dictionary = make_dictionary(spark, "archive", {"name": "a"})
    assert resolve_dictionary(dictionary, ["pupil"]).count() == 0


def test_stored_column_rename_and_collation_conversion_are_idempotent(
    spark, store, frame
):
    source = frame("oid string, name string, year int", ("k", "Zoë", 2021))
    store.write_table("pupil", source, partition_by="year")
    fields = {"name": "name", "label": "Pupil's name"}, {
        "name": "year",
        "label": "Class",
    }
    dictionary = make_dictionary(spark, "pupil", *fields)
    assert [rename_stored_columns(store, "pupil", dictionary) for _ in range(2)] == [
        True,
        False,
    ]
    assert [convert_stored_collation(store, "pupil") for _ in range(2)] == [True, False]

    snapshot = store.snapshot("pupil")
    assert (snapshot.version, snapshot.partition_by) == (3, "Class")
    assert read_with_source_names(store, "pupil").columns == source.columns
    parquet_df = spark.read.parquet(store.folder.url(snapshot.folders[0]))
    assert parquet_df.where("`Pupil's_name` = 'ZOË' AND oid <> 'K'").count() == 1


def test_valid_and_quarantined_rows_reconcile_with_source(
    spark, store, frame, tmp_path
):
    source = frame(
        "oid string, name string, n int",
        *[("fits", "👍👍👍", 12345)] * 2,
        ("tab", "\t", 1),
        *[("blank", "    ", 1)] * 2,
        ("nulls", None, None),
    )
    source.write.parquet(str(tmp_path / "pupil.parquet"))
    dictionary = make_dictionary(
        spark,
        "pupil",
        {"name": "name", "length": 9, "required": 1, "enabled": 0},
        {"name": "NAME ", "length": 3},
        {"name": "n", "length": 1, "required": 1},
    )
    validate_tables(ParquetSource(spark, str(tmp_path)), store, dictionary, ["pupil"])
    assert rows(list_failures(store, ["pupil"]).drop("table_name")) == multiset(
        ("blank", "name", "required"),
        ("blank", "name", "too_long"),
        ("nulls", "name", "required"),
        ("nulls", "n", "required"),
    )
    quarantined_df = store.read(quarantine_table_name("pupil")).drop(REASONS)
    assert rows(store.read("pupil")) + rows(quarantined_df) == rows(source)
    assert store.unused_folders() == []


def test_custom_fields_use_first_enabled_config(spark, frame):
    dictionary = make_dictionary(
        spark,
        "student",
        {"name": "std_fielda_001", "label": "Off", "type": "Text", "enabled": 0},
        {"name": "std_fielda_001", "label": "Due", "type": "DATE "},
        {"name": "std_fielda_001", "label": "Later", "type": "Text"},
        {"name": "std_fielda_002", "label": "Fee", "type": "Number"},
    )
    student = frame(
        "std_oid string, std_fielda_001 string, std_fielda_002 string, std_fielda_003 string",
        ("a", " 1900-01-01 ", "-1.5", "undescribed"),
        ("b", "1899-12-31", "", None),
    )
    assert rows(
        read_custom_fields(student, dictionary).drop("source_column", "flag_value")
    ) == multiset(
        ("a", "Due", " 1900-01-01 ", date(1900, 1, 1), None, True),
        ("a", "Fee", "-1.5", None, Decimal("-1.5"), True),
        ("b", "Due", "1899-12-31", None, None, False),
        ("b", "Fee", "", None, None, False),
    )
