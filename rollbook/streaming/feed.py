"""Stream files from a directory into a stored table, exactly once and across restarts."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.session import temporary_settings
from rollbook.store import ConcurrentWriteError, Snapshot, Store
from rollbook.store.tables import table_dir_name

_STREAM_ID = "stream_id"
_LAST_BATCH = "last_batch"

# State holds every key ever seen, so it needs disk-backed storage and changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory that receives fully written Parquet files with a declared schema.

    With a trigger `interval`, such as "5 minutes", a job runs until stopped. Without one, it
    processes the available files and exits, which suits scheduled runs. In both cases a restart
    resumes from the checkpoint. `files_per_batch` limits the size of each micro-batch. Append jobs
    compact their small files every `batches_per_compaction` batches.
    """

    location: str
    schema: StructType
    files_per_batch: int = 1000
    interval: str | None = None
    batches_per_compaction: int = 100

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.location
        )


def start_update_stream(
    df: DataFrame,
    source: FileStreamSource,
    store: Store,
    table: str,
    apply_batch: Callable[[DataFrame, int], Any],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to `apply_batch`, which must be idempotent.

    `table` must already exist. The checkpoint is stored in its directory, under a stream ID kept
    in its metadata, so recreating the table reprocesses the source from the beginning.
    """
    snapshot = store.snapshot(table)
    if _STREAM_ID not in snapshot.notes:
        snapshot = store.publish(snapshot.with_notes({_STREAM_ID: uuid.uuid4().hex}))
    checkpoint = store.folder.url(
        f"{table_dir_name(table)}/progress/{snapshot.notes[_STREAM_ID]}"
    )
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    with temporary_settings(df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


def start_append_stream(
    df: DataFrame,
    source: FileStreamSource,
    store: Store,
    table: str,
    notes: dict[str, Any] | None = None,
) -> StreamingQuery:
    """Start a stream that appends each micro-batch exactly once to a dedicated table."""
    existing = store.find(table)
    if existing is None:
        empty = Snapshot.empty(table, df.schema)
        store.publish(empty.with_notes({**(notes or {}), _LAST_BATCH: -1}))
    elif _LAST_BATCH not in existing.notes:
        raise ValueError(
            f"{existing.table} holds rows that this stream knows nothing about."
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = store.snapshot(table)
        if _LAST_BATCH not in current.notes:
            raise ConcurrentWriteError(
                f"{current.table} was replaced while the stream ran."
            )
        if batch_id <= current.notes[_LAST_BATCH]:
            # This batch is already committed, but it must still run for its state to be saved.
            batch_df.write.format("noop").mode("append").save()
            return
        staged = store.stage_append(current, batch_df)
        if (batch_id + 1) % source.batches_per_compaction == 0:
            staged = store.stage_compacted(staged, source.batches_per_compaction)
        store.publish(staged.with_notes({_LAST_BATCH: batch_id}))

    return start_update_stream(df, source, store, table, append_batch)
