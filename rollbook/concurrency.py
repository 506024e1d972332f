"""Concurrent execution of per-table Spark jobs."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_MAX_CONCURRENT_TABLES = 8

_log = logging.getLogger(__name__)


class TablesFailedError(RuntimeError):
    """One or more tables failed. `failures` maps each to its error; all other tables succeeded."""

    def __init__(self, failures: dict[str, BaseException]) -> None:
        super().__init__(f"These tables failed: {', '.join(failures)}.")
        self.failures = failures


def for_each_table(
    spark: SparkSession,
    tables: Sequence[str],
    process_table: Callable[[str], Result],
    max_workers: int = DEFAULT_MAX_CONCURRENT_TABLES,
) -> dict[str, Result]:
    """Run `process_table` on each table concurrently, submitting and returning in input order.

    Processing small tables sequentially would underutilize the cluster. A failed table does not
    stop the others: all failures are raised together at the end.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {
            t: pool.submit(inheritable_thread_target(spark)(process_table), t)
            for t in tables
        }
    failures = {
        table: error
        for table, future in futures.items()
        if (error := future.exception())
    }
    for table, error in failures.items():
        _log.error("%s failed: %s", table, error)
    if failures:
        raise TablesFailedError(failures) from next(iter(failures.values()))
    return {table: future.result() for table, future in futures.items()}
