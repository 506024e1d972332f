"""Limit Python worker memory. Workers outlive their tasks and share a host with a full JVM heap."""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_LARGE_GROUP_BYTES = 2**18


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. Spark's default suits small rows."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Allocators would otherwise keep the worker at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def call_and_release(func: Callable[..., pa.Table], group: pa.Table, *args) -> pa.Table:
    """Return `func(group, *args)`, calling `release_memory` afterwards if the group is large."""
    result = func(group, *args)
    if group.get_total_buffer_size() > _LARGE_GROUP_BYTES:
        release_memory()
    return result
