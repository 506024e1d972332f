"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def first_per_key(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, no matter how late a duplicate arrives.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. Deduplicating within each Arrow batch first reduces that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
