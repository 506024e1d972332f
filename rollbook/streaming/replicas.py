"""Continuous replication of any table."""

from collections.abc import Iterable

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from rollbook.frames import select_columns
from rollbook.functions.names import as_column, canonical_name
from rollbook.functions.times import hour_start
from rollbook.operators.changes import ChangeLog
from rollbook.replication.dictionary import DataDictionary, collect_rules
from rollbook.replication.incremental import CdcReplica
from rollbook.replication.layout import Layout, RefreshStrategy
from rollbook.replication.replica import SOURCE_COLUMNS, build_replica
from rollbook.store import KeyedTable, Store
from rollbook.streaming.feed import (
    FileStreamSource,
    start_append_stream,
    start_update_stream,
)
from rollbook.streaming.repeats import first_per_key


def replicate_new_rows(
    source: FileStreamSource,
    store: Store,
    table: str,
    dictionary: DataDictionary | None = None,
    keep_columns: Iterable[str] = (),
) -> StreamingQuery:
    """Deduplicate incoming rows by key and append them using the loader's replica schema."""
    rules = collect_rules(dictionary, [table]).get(canonical_name(table))
    deduplicated_df = first_per_key(source.read(store.spark), source.schema.names[0])
    replica_df, source_columns = build_replica(deduplicated_df, rules, keep_columns)
    notes = {SOURCE_COLUMNS: source_columns} | Layout(
        RefreshStrategy.STREAMED
    ).as_notes()
    return start_append_stream(replica_df, source, store, table, notes)


def replicate_changes(source: FileStreamSource, replica: CdcReplica) -> StreamingQuery:
    """Merge a CDC stream into a replica that was initialized from a full extract."""
    changes_df = source.read(replica.store.spark)
    return start_update_stream(
        changes_df,
        source,
        replica.store,
        replica.table,
        lambda df, _: replica.merge(df),
    )


def count_changes_by_hour(
    source: FileStreamSource, store: Store, table: str, log: ChangeLog
) -> StreamingQuery:
    """Maintain hourly counts of changes, deletes and late-arriving changes.

    Each change is counted once, in the clock hour of its event time. It is late if it was received
    more than an hour after it occurred.
    """
    changed_at = as_column(log.changed_at)
    received_at = as_column(log.received_at)
    required_columns = [log.sequence, log.operation, log.changed_at, log.received_at]
    hourly_df = (
        first_per_key(
            select_columns(source.read(store.spark), required_columns), log.sequence
        )
        .groupBy(hour_start(changed_at).alias("hour_start"))
        .agg(
            count("*").alias("n_changes"),
            count_if(log.is_delete()).alias("n_deletes"),
            count_if(received_at > changed_at + expr("INTERVAL 1 HOUR")).alias(
                "n_late"
            ),
            F.max(received_at).alias("last_received"),
        )
    )
    # An hour's count only increases, so the row with the highest count is the latest.
    target = KeyedTable(store, table)
    target.create_if_missing(hourly_df.schema, "hour_start", ["n_changes"])
    return start_update_stream(
        hourly_df, source, store, table, lambda df, _: target.merge(df), "update"
    )
