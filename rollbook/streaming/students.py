"""Streaming jobs for the three student updates, each with its own file source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.history import latest_per_key
from rollbook.store import KeyedTable, Store
from rollbook.streaming.feed import (
    FileStreamSource,
    start_append_stream,
    start_update_stream,
)
from rollbook.streaming.repeats import first_per_key
from rollbook.students.enrichment import PERSON_DETAILS, update_details
from rollbook.students.rules import (
    EnrichmentSettings,
    get_current_online_memberships,
    is_active_student,
)
from rollbook.students.tables import PERSON_CHANGES


def stream_person_changes(
    source: FileStreamSource,
    store: Store,
    table: str,
    student: DataFrame,
    person: DataFrame,
    school: DataFrame,
) -> StreamingQuery:
    """Maintain a table of student keys and personal details from the person change log.

    The first run initializes the table from `person`. Each batch then upserts only the students
    whose person record changed, storing the change's sequence number in `last_seq`. Deletes are
    ignored because students keep their existing details when their person record is deleted.
    """
    log = PERSON_CHANGES
    keys_df = student.select("std_oid", "std_psn_oid", "std_skl_oid").withColumn(
        "last_seq", lit(None).cast("long")
    )
    target = KeyedTable(store, table)
    if not target.exists():
        target.create(update_details(keys_df, person, school), "std_oid", ["last_seq"])

    def upsert_batch(changes_df: DataFrame, _: int) -> None:
        latest_df = log.latest(
            changes_df.where(~log.is_delete()), list(PERSON_DETAILS.values())
        )
        affected_df = keys_df.join(
            latest_df, col("std_psn_oid") == col(log.key), "left_semi"
        )
        column_mapping = PERSON_DETAILS | {"last_seq": log.sequence}
        updated_df = update_details(affected_df, latest_df, school, column_mapping)
        target.merge(updated_df.where(col("last_seq").isNotNull()))

    return start_update_stream(
        source.read(store.spark), source, store, table, upsert_batch
    )


def stream_arrival_status(
    source: FileStreamSource, store: Store, table: str, student: DataFrame, cutoff: date
) -> StreamingQuery:
    """Track each active student's latest home-school enrollment since `cutoff`, and its status."""
    events_df = (
        source.read(store.spark)
        .where(col("enr_date") >= cutoff)
        .select(
            col("enr_std_oid").alias("std_oid"),
            col("enr_skl_oid").alias("std_skl_oid"),
            "enr_oid",
            "enr_date",
            col("enr_arrival_status").alias("arrival_status"),
        )
    )
    target = KeyedTable(store, table)
    keys = ["std_oid", "std_skl_oid"]
    order_by = ["enr_date", "enr_oid"]
    target.create_if_missing(events_df.drop("std_skl_oid").schema, "std_oid", order_by)
    active_df = student.where(is_active_student())

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        home_school_df = latest_per_key(batch_df, keys, order_by).join(
            active_df, keys, "left_semi"
        )
        target.merge(home_school_df.drop("std_skl_oid"))

    return start_update_stream(events_df, source, store, table, upsert_batch)


def stream_new_online_members(
    source: FileStreamSource,
    store: Store,
    table: str,
    student: DataFrame,
    school: DataFrame,
    settings: EnrichmentSettings,
) -> StreamingQuery:
    """Append each student once, in the first batch where they qualify as online-school members."""
    new_members_df = (
        get_current_online_memberships(source.read(store.spark), school, settings)
        .select(col("ssk_std_oid").alias("std_oid"))
        .transform(first_per_key, "std_oid")
        .join(student.select("std_oid", "std_skl_oid"), "std_oid")
        .withColumn("isidore", lit(1))
    )
    return start_append_stream(new_members_df, source, store, table)
