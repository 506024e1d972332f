from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error

from rollbook.concurrency import TablesFailedError
from rollbook.operators.changes import ChangeLog
from rollbook.plans.loading import load_top_ten
from rollbook.replication.effects import diff_by_column, diff_by_month
from rollbook.replication.incremental import (
    CdcReplica,
    append_new_rows,
    load_by_month,
    reload_changed_months,
    repair_months,
)
from rollbook.replication.loader import Loader
from rollbook.replication.registry import (
    REGISTRY_SCHEMA,
    REGISTRY_TABLE,
    StoreExistsError,
    init_store,
    register_table,
    build_table_lists,
)
from rollbook.replication.replica import ReplicaSource
from rollbook.sources import FrameSource
from tests.extracts import make_dictionary
from tests.helpers import multiset, by_key, connect_duckdb, rows


@pytest.fixture
def registry(frame):
    return frame(
        REGISTRY_SCHEMA,
        (1, "Alpha ", None, True, None),
        (1, "ALPHA", None, False, True),
        (2, "beta", None, None, True),
        (3, "gone", None, True, True),
        (4, None, None, True, True),
        (5, " ", None, True, None),
    )


@pytest.fixture
def loader(spark, store, registry):
    tables = {
        name: spark.range(12, numPartitions=2) for name in ("alpha", "beta", "gamma")
    }
    init_store(spark, store.folder.location, registry)
    return Loader(FrameSource(**tables), store, groups={"Reports": ["gamma", "beta"]})


def get_row_counts(report: DataFrame) -> list[tuple]:
    return [(row.table_name, row.n_rows) for row in report.orderBy("list_no").collect()]


def test_init_store_replaces_existing_store_only_with_overwrite(
    spark, loader, registry
):
    store = loader.store
    loader.load("alpha")
    with pytest.raises(StoreExistsError):
        init_store(spark, store.folder.location)
    with pytest.raises(PySparkException, match="needs an id"):
        init_store(
            spark, store.folder.location, registry.withColumn("id", lit(None)), True
        )
    assert store.table_names() == ["ALPHA", "REPLICATION_REGISTRY"]
    assert rows(store.read(REGISTRY_TABLE)) == rows(registry)

    init_store(spark, store.folder.location, overwrite=True)
    assert store.table_names() == ["REPLICATION_REGISTRY"]
    assert store.read(REGISTRY_TABLE).count() == 0


@pytest.mark.parametrize(
    ("request_text", "expected"),
    [
        ("full", [("ALPHA", 12), ("BETA", 12), ("GONE", None)]),
        ("INIT ", [("ALPHA", 0), ("BETA", 0), ("GONE", None)]),
        ("Top10", [("ALPHA", 10), ("BETA", 10), ("GONE", None)]),
        ("reports", [("BETA", 12), ("GAMMA", 12)]),
        ("gamma,,absent,GAMMA ,", [("ABSENT", None), ("GAMMA", 12)]),
        ("", []),
    ],
)
def test_load_requests(loader, request_text, expected):
    assert get_row_counts(loader.load(request_text)) == expected
    row_counts = {t: loader.store.read(t).count() for t in loader.store.table_names()}
    assert row_counts == {"REPLICATION_REGISTRY": 6} | {
        t: n for t, n in expected if n is not None
    }


def test_load_top_n_by_key_selects_smallest_keys(spark, loader):
    descending_source = FrameSource(alpha=spark.range(12, 0, -1, numPartitions=3))
    replace(loader, source=descending_source).load_top_n(2, by_key=True)
    assert rows(loader.store.read("alpha")) == multiset((1,), (2,))


def test_refresh_rereads_registry_and_loads_only_scheduled_tables(loader):
    loader.load("FULL")
    beta_snapshot = loader.store.snapshot("beta")
    assert get_row_counts(loader.refresh_cadence()) == [("ALPHA", 12), ("GONE", None)]
    assert loader.store.read("alpha").count() == 12
    assert get_row_counts(loader.refresh_cadence("half")) == []
    register_table(loader.store, "gamma", ["Half"])
    assert get_row_counts(loader.refresh_cadence("HALF ")) == [("GAMMA", 12)]
    assert loader.store.snapshot("beta") == beta_snapshot


def test_unknown_cadence_or_group_raises_without_writing(loader):
    with pytest.raises(ValueError, match="Unknown cadence"):
        loader.refresh_cadence("weekly")
    with pytest.raises(ValueError, match="Unknown group"):
        loader.load_group("finance")
    assert loader.store.table_names() == ["REPLICATION_REGISTRY"]


def test_table_lists_reflect_raw_registry_entries(registry):
    assert rows(build_table_lists(registry)) == multiset(
        ("half", "", 0, 0),
        ("hourly", " ,ALPHA ,GONE", 3, 2),
        ("daily", "ALPHA,BETA,GONE", 3, 3),
    )


def test_table_failure_is_isolated_and_run_is_resumable(spark, loader):
    failing_df = spark.range(3).select(
        raise_error("connection lost").cast("long").alias("id")
    )
    failing_source = FrameSource(**loader.source.tables | {"beta": failing_df})
    with pytest.raises(TablesFailedError) as exc_info:
        replace(loader, source=failing_source).load("alpha,beta,gamma", run_id="monday")
    assert list(exc_info.value.failures) == ["BETA"]
    assert loader.store.find("beta") is None

    resumed = loader.load("alpha,beta,gamma", run_id="monday")
    assert rows(
        resumed.select("table_name", "status", "attempt", "n_rows")
    ) == multiset(
        ("ALPHA", "kept", 1, 12), ("BETA", "loaded", 2, 12), ("GAMMA", "kept", 1, 12)
    )
    assert loader.store.snapshot("alpha").version == 1
    assert loader.load("alpha", run_id="tuesday").first().status == "loaded"


def test_reloads_only_when_selected_columns_change(spark, store, frame):
    source = FrameSource(pupil=frame("oid string, a int, b int", ("k", 1, 2)))

    def reload(*fields: dict) -> str:
        loader = Loader(source, store, make_dictionary(spark, "pupil", *fields))
        return loader.reload_changed_columns(["pupil"]).first().status

    assert reload({"name": "a"}) == "loaded"
    assert reload({"name": "a", "label": "Age"}) == "kept"
    before = store.snapshots()
    assert reload({"name": "b"}) == "loaded"
    assert rows(store.read("pupil")) == multiset(("k", 2))
    assert rows(diff_by_column(source, store, before).drop("table_name")) == multiset(
        ("oid", True, True, True, 1),
        ("a", True, False, True, None),
        ("b", False, True, True, 1),
    )


def test_load_top_ten_returns_subset_of_source_rows(spark, rough_extract):
    loaded_rows = load_top_ten(spark, rough_extract).collect()
    tables = {row.table_name for row in loaded_rows}
    assert tables
    for table in tables:
        table_rows = [row for row in loaded_rows if row.table_name == table]
        assert sorted(row.row_no for row in table_rows) == list(range(1, 11))
        source_keys = multiset(
            *connect_duckdb(rough_extract).execute(f"SELECT #1 FROM {table}").fetchall()
        )
        assert multiset(*((row.row_key,) for row in table_rows)) <= source_keys


def test_append_resumes_from_high_watermark(store, frame):
    schema = "id int, modified timestamp_ntz"
    noon = datetime(2021, 6, 1, 12)
    source_rows = [(1, None), (2, noon), (2, noon), (3, noon.replace(microsecond=1))]
    first_snapshot = append_new_rows(
        store, "t", frame(schema, *source_rows[:1]), "modified"
    )
    for n_rows in (3, 3, 4, 4):
        last_snapshot = append_new_rows(
            store, "t", frame(schema, *source_rows[:n_rows]), "modified"
        )
    assert rows(store.read("t").select("id", "run_no")) == multiset(
        (1, 1), (2, 2), (2, 2), (3, 4)
    )
    assert last_snapshot.folders[0] == first_snapshot.folders[0]
    assert len(last_snapshot.folders) == 3


def test_append_rejects_table_written_by_another_job(store, frame):
    df = frame("id int, modified timestamp_ntz")
    store.write_table("t", df)
    with pytest.raises(ValueError, match="not created by appending"):
        append_new_rows(store, "t", df, "modified")


def test_only_changed_month_partitions_are_rewritten(store, frame):
    schema = "id int, day date, modified timestamp_ntz"
    old = datetime(2021, 5, 1)
    since = datetime(2021, 5, 28)
    stored_rows = [
        (1, date(2021, 1, 5), old),
        (2, date(2021, 2, 5), None),
        (3, None, old),
    ]
    new_rows = [
        (4, date(2021, 2, 6), since),
        (5, None, since),
        (6, date(202, 1, 1), since),
    ]
    before = load_by_month(store, "t", frame(schema, *stored_rows), "day")
    source = frame(schema, *stored_rows, *new_rows)

    months = reload_changed_months(store, "t", source, "day", "modified", since)
    assert months == ["0202-01", "2021-02", "none"]
    assert rows(store.read("t").drop("month")) == rows(source)
    [unchanged_partition] = set(before.folders) & set(store.snapshot("t").folders)
    assert unchanged_partition.endswith("month=2021-01")
    assert by_key(store.read("t"))[3].month == "none"
    assert (
        reload_changed_months(
            store, "t", source, "day", "modified", datetime(2022, 1, 1)
        )
        == []
    )


def test_repair_detects_changes_without_modified_timestamp(store, frame):
    schema = "day date, a string, b string"
    same, updated, duplicated, deleted = (date(2021, month, 1) for month in range(1, 5))
    stored_rows = [
        (same, "x", None),
        (updated, "x", None),
        (duplicated, "x", "y"),
        (deleted, "x", "y"),
    ]
    before = load_by_month(store, "t", frame(schema, *stored_rows), "day")
    source = frame(schema, stored_rows[0], (updated, None, "x"), *[stored_rows[2]] * 3)

    assert repair_months(store, "t", source, "day") == ["2021-02", "2021-03", "2021-04"]
    assert rows(store.read("t").drop("month")) == rows(source)
    assert repair_months(store, "t", source, "day") == []
    assert rows(diff_by_month(store, before)) == multiset(
        ("2021-01", False, 1, 1),
        ("2021-02", True, 1, 1),
        ("2021-03", True, 1, 3),
        ("2021-04", True, 1, 0),
    )


@pytest.mark.parametrize("upkeep", ["keyed", "appended", "monthly"])
def test_incremental_refresh_resumes_after_full_load_with_dictionary(
    spark, store, frame, upkeep
):
    schema = "oid string, name string, day date, retired int"
    first = ("k", "Ann", date(2021, 1, 5), 0)
    second = ("K", "Bo", date(2021, 2, 5), 0)
    before = frame(schema, first)
    after = frame(schema, first, second)
    replica = CdcReplica(store, "t", ChangeLog("oid"))
    create, refresh = {
        "keyed": (
            lambda: replica.create(before),
            lambda: replica.merge(
                after.withColumns({"chg_seq": lit(1), "chg_op": lit("U")})
            ),
        ),
        "appended": (
            lambda: append_new_rows(store, "t", before, "day"),
            lambda: append_new_rows(store, "t", after, "day"),
        ),
        "monthly": (
            lambda: load_by_month(store, "t", before, "day"),
            lambda: repair_months(store, "t", after, "day"),
        ),
    }[upkeep]
    init_store(spark, store.folder.location)
    register_table(store, "t")
    create()
    dictionary = make_dictionary(spark, "t", {"name": "name", "label": "Usual Name"})
    for mode in ("init", "TOP10", "FULL"):
        Loader(FrameSource(t=before), store, dictionary).load(mode)
    full_load_snapshot = store.snapshot("t")

    refresh()
    assert set(full_load_snapshot.folders) <= set(store.snapshot("t").folders)
    # `day` is not in the data dictionary, so it is kept only if the refresh strategy depends on it.
    n_cols = 2 if upkeep == "keyed" else 3
    assert rows(ReplicaSource(store).read("t")) == multiset(
        first[:n_cols], second[:n_cols]
    )
    assert store.read("t").where("Usual_Name = 'BO'").count() == 1


def test_same_table_name_in_different_schemas_does_not_collide(spark, store):
    source = FrameSource({"pupil": spark.range(1), "tmp.pupil": spark.range(2)})
    report = Loader(source, store).load("pupil,DBO.Pupil,Tmp .pupil ,old.pupil")
    assert get_row_counts(report) == [
        ("OLD.PUPIL", None),
        ("PUPIL", 1),
        ("TMP.PUPIL", 2),
    ]
    assert [
        ReplicaSource(store).read(f"{s}.pupil").count() for s in ("dbo", "tmp")
    ] == [1, 2]
