"""Scale sort parallelism with table size to bound the number of rows per task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from rollbook.session import get_shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.rollbook.sort.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Parallelism:
    """The task count for a table: the session's shuffle partition count, or more for large tables.

    A table that fits in one task is left to adaptive query execution (AQE), which coalesces its
    small partitions.
    """

    n_rows: int
    n_tasks: int
    fits_one_task: bool

    @classmethod
    def of(cls, df: DataFrame) -> Parallelism:
        spark = df.sparkSession
        rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        if rows_per_task < 1:
            raise ValueError(f"{ROWS_PER_TASK_SETTING} must be at least 1.")
        n_rows = df.count()
        n_tasks = max(get_shuffle_partitions(spark), math.ceil(n_rows / rows_per_task))
        return cls(n_rows, n_tasks, fits_one_task=n_rows <= rows_per_task)

    def by_key(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        """Hash-partition rows for a window over `keys`."""
        return df if self.fits_one_task else df.repartition(self.n_tasks, *keys)

    def by_number(self, df: DataFrame, id_column: str) -> DataFrame:
        """Partition rows for a window over `id_column`, which holds each row's partition ID."""
        return df if self.fits_one_task else df.repartitionById(self.n_tasks, id_column)

    def in_order(self, df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
        """Sort rows globally across partitions."""
        if self.fits_one_task:
            return df.orderBy(*sort_keys)
        return df.repartitionByRange(self.n_tasks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
