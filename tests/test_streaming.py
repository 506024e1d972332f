"""Streaming tests that write one file per micro-batch and restart the query to process new input."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from rollbook.operators.changes import ChangeLog
from rollbook.plans.extract import EXTRACT_DAY, SETTINGS, read_tables
from rollbook.replication.incremental import CdcReplica
from rollbook.store import Store
from rollbook.streaming.feed import FileStreamSource
from rollbook.streaming.replicas import (
    count_changes_by_hour,
    replicate_changes,
    replicate_new_rows,
)
from rollbook.streaming.students import (
    stream_new_online_members,
    stream_arrival_status,
    stream_person_changes,
)
from tests.extracts import make_dictionary
from tests.helpers import multiset, rows

CHANGE_LOG = ChangeLog(key="oid")


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda schema: FileStreamSource(
        str(tmp_path / "inbox"), StructType.fromDDL(schema), 1
    )


@pytest.fixture
def deliver(frame):
    def write_batch(source: FileStreamSource, *records: tuple) -> FileStreamSource:
        frame(source.schema.toDDL(), *records).coalesce(1).write.mode("append").parquet(
            source.location
        )
        return source

    return write_batch


@pytest.fixture
def student(frame):
    return frame(
        "std_oid string, std_psn_oid string, std_skl_oid string, std_enrollment_status string",
        ("a", "p", "home", "ACTIVE "),
        ("b", "p", "home", "Withdrawn"),
        ("c", "p", None, "Active"),
    )


@pytest.fixture
def school(frame):
    schema = "skl_oid string, skl_school_id string, skl_school_name string"
    return frame(schema, ("home", "H1", "Hillside"), ("online", "O1", "St. ISIDORE"))


def test_deduplicates_across_batches_and_restarts(spark, store, feed_of, deliver):
    source = feed_of("id string, note string, unused int")
    dictionary = make_dictionary(
        spark,
        "t",
        {"name": "id", "label": "No."},
        {"name": "note", "label": "Clerk's note"},
    )
    deliver(source, ("1", "x", 0), ("1", "x", 0))
    replicate_new_rows(
        deliver(source, ("2", None, 0)), store, "t", dictionary
    ).awaitTermination()
    deliver(source, ("1", "x", 0), ("3", "X", 0))
    replicate_new_rows(source, store, "t", dictionary).awaitTermination()
    assert rows(store.read("t")) == multiset(("1", "x"), ("2", None), ("3", "X"))
    assert store.read("t").where("`Clerk's_note` = 'x'").count() == 2


@pytest.mark.parametrize("published", [False, True])
def test_crash_recovery_writes_rows_exactly_once(
    spark, store, feed_of, deliver, published
):
    class CrashingStore(Store):
        def publish(self, snapshot):
            if published:
                super().publish(snapshot)
            raise ConnectionError("made-up crash")

    source = deliver(feed_of("oid string"), ("a",))
    replicate_new_rows(source, store, "t").awaitTermination()
    deliver(source, ("a",), ("A",))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replicate_new_rows(
            source, CrashingStore(spark, store.folder.location), "t"
        ).awaitTermination()
    replicate_new_rows(deliver(source, ("A",), ("b",)), store, "t").awaitTermination()
    assert rows(store.read("t")) == multiset(("a",), ("A",), ("b",))


def test_appended_batches_are_compacted(store, feed_of, deliver):
    source = replace(feed_of("oid string"), batches_per_compaction=3)
    for key in "abcd":
        deliver(source, (key,))
    replicate_new_rows(source, store, "t").awaitTermination()
    assert rows(store.read("t")) == multiset(("a",), ("b",), ("c",), ("d",))
    assert len(store.snapshot("t").folders) == 2


def test_stream_rejects_externally_written_table_and_rebuilds_after_drop(
    store, feed_of, deliver
):
    source = deliver(feed_of("oid string"), ("a",))
    replicate_new_rows(source, store, "t").awaitTermination()
    store.write_table("t", store.read("t"))
    with pytest.raises(ValueError, match="knows nothing about"):
        replicate_new_rows(source, store, "t")
    store.drop("t")
    replicate_new_rows(source, store, "t").awaitTermination()
    assert rows(store.read("t")) == multiset(("a",))


def test_late_update_does_not_restore_deleted_row(store, frame, feed_of, deliver):
    replica = CdcReplica(store, "t", CHANGE_LOG)
    replica.create(frame("oid string, name string", ("a", "Ann"), ("b", "Bo")))
    source = feed_of("chg_seq bigint, chg_op string, oid string, name string")
    deliver(source, (5, "D", "a", None))
    query = replicate_changes(replace(source, interval="0 seconds"), replica)
    try:
        query.processAllAvailable()
        deliver(source, (4, "U", "a", "late"), (6, "U", "b", "Bob"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(replica.read()) == multiset(("b", "Bob", 6))


def test_late_changes_are_counted_once_by_event_hour(store, feed_of, deliver):
    timestamp_fields = "chg_time timestamp_ntz, chg_received timestamp_ntz"
    source = feed_of(f"chg_seq bigint, chg_op string, {timestamp_fields}")
    eight_am = datetime(2021, 6, 1, 8)
    nine_am = datetime(2021, 6, 1, 9)
    new_year = datetime(2022, 1, 1)
    on_time_change = (1, "D", eight_am, nine_am)
    for change in [(9, "U", new_year, new_year), (2, "d", eight_am, new_year)]:
        deliver(source, on_time_change, change)
        count_changes_by_hour(source, store, "hours", CHANGE_LOG).awaitTermination()
    assert rows(store.read("hours")) == multiset(
        (eight_am, 2, 1, 1, new_year), (new_year, 1, 0, 0, new_year)
    )


def test_student_details_reflect_latest_upsert(
    spark, store, small_extract, student, school, frame, tmp_path
):
    person, changes = read_tables(
        spark, small_extract, ["person", "person_change"]
    ).values()
    source = FileStreamSource(str(tmp_path / "inbox"), changes.schema)
    for change in [(2, "I", "p", "Newer"), (1, "U", "p", "Older"), (3, "D", "p", None)]:
        batch = frame(
            "chg_seq bigint, chg_op string, psn_oid string, psn_name_last string",
            change,
        )
        batch.write.mode("append").parquet(source.location)
        stream_person_changes(
            source, store, "t", student, person, school
        ).awaitTermination()
    assert rows(
        store.read("t").select("std_oid", "Surname", "CurrentSchool", "last_seq")
    ) == multiset(
        ("a", "Newer", "H1", 2), ("b", "Newer", "H1", 2), ("c", None, None, None)
    )


def test_older_enrollment_does_not_overwrite_newer(store, student, feed_of, deliver):
    source = feed_of(
        "enr_oid string, enr_std_oid string, enr_skl_oid string, enr_date date,"
        " enr_arrival_status string"
    )
    newer = [("e2", key, "home", EXTRACT_DAY, None) for key in "abc"]
    older = [
        ("e3", "a", "home", SETTINGS.cutoff, "Arrived"),
        ("e4", "a", "other", date.max, "x"),
    ]
    for batch in (newer, older):
        deliver(source, *batch)
        stream_arrival_status(
            source, store, "t", student, SETTINGS.cutoff
        ).awaitTermination()
    assert rows(store.read("t")) == multiset(("a", "e2", EXTRACT_DAY, None))


def test_new_online_members_are_emitted_once_without_delay(
    store, student, school, feed_of, deliver
):
    source = feed_of(
        "ssk_std_oid string, ssk_skl_oid string, ssk_arrival_status string,"
        " ssk_start_date date, ssk_end_date date"
    )

    def process_batch(*members: tuple[str, str]):
        deliver(
            source,
            *((*member, "arrived", EXTRACT_DAY, EXTRACT_DAY) for member in members),
        )
        stream_new_online_members(
            source, store, "t", student, school, SETTINGS
        ).awaitTermination()
        return rows(store.read("t"))

    assert process_batch(
        ("a", "online"), ("b", "home"), ("unknown", "online")
    ) == multiset(("a", "home", 1))
    assert process_batch(("a", "online"), ("c", "online")) == multiset(
        ("a", "home", 1), ("c", None, 1)
    )
