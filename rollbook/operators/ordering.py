"""Skew-aware window functions for groups of any size.

Spark processes each window partition in a single task, and ordinary groups use that standard path.
Hot groups are instead range-partitioned into sorted slices. Each slice is processed independently,
and a one-row summary per slice provides the state that the other slices need.

On both paths, the task count scales with the row count to bound per-task memory. Slices are
contiguous in sort order, so the number of (group, slice) pairs is at most the number of tasks plus
the number of hot groups. This bounds the size of every summary broadcast in this module.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rollbook.frames import union_all
from rollbook.functions.names import as_column
from rollbook.operators.hot_groups import HOT_GROUP, split_hot_groups
from rollbook.operators.spread import Parallelism
from rollbook.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_SLICE_KEY = [HOT_GROUP, _SLICE]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, per group or across the whole table.

    Ties are broken arbitrarily.
    """
    groups = OrderedGroups.of(df, partition_by, order_by)
    parts = []
    if groups.ordinary is not None:
        row_number = F.row_number().over(groups.window).cast("long")
        parts.append(groups.ordinary.withColumn(name, row_number))
    if groups.sliced is not None:
        parts.append(_number_sliced_rows(groups.sliced, name))
    return union_all(parts)


@dataclass(frozen=True)
class WindowValue:
    """A window function decomposed for per-slice evaluation.

    `within` evaluates it over one slice or ordinary group. `summary` aggregates a slice. `across`
    runs over a group's summaries to compute the state each slice needs from the others, and
    `combine` merges that state with the result of `within`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous_row(*columns: str) -> WindowValue:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    row = struct(*map(as_column, columns))
    return WindowValue(
        within=lag(row).over,
        summary=max_by(row, _POSITION),
        across=lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: str) -> WindowValue:
    """Return a struct of `columns` from the next row, or null for a group's last row."""
    row = struct(*map(as_column, columns))
    return WindowValue(
        within=lead(row).over,
        summary=min_by(row, _POSITION),
        across=lambda summary, window: lead(summary).over(window),
    )


def last_non_null(column: str) -> WindowValue:
    """Return the last non-null value of `column` up to and including the current row."""
    value = as_column(column)
    return WindowValue(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=max_by(value, when(value.isNotNull(), col(_POSITION))),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def running_count(column: str) -> WindowValue:
    """Count the non-null values of `column` up to and including the current row."""
    value = as_column(column)
    return WindowValue(
        within=lambda window: count(value).over(_cumulative_window(window, 0)),
        summary=count(value),
        across=_sum_preceding,
        combine=operator.add,
    )


def running_sum(column: str) -> WindowValue:
    """Sum `column` up to and including the current row, treating nulls as zero."""
    value = coalesce(as_column(column), lit(0))
    return WindowValue(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=F.sum(value),
        across=_sum_preceding,
        combine=operator.add,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows that support adding `WindowValue` columns."""

    ordinary: DataFrame | None
    sliced: DataFrame | None
    window: WindowSpec
    spread: Parallelism

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Group `df` by `keys` and order each group by `order_by`."""
        partition_keys = [as_column(key) for key in keys]
        sort_keys = [as_column(column) for column in order_by]
        parallelism = Parallelism.of(df)
        ordinary, hot = split_hot_groups(df, keys, parallelism)
        if ordinary is not None:
            ordinary = parallelism.by_key(ordinary, partition_keys)
        if hot is not None:
            hot = _range_partition_into_slices(hot, sort_keys, parallelism)
        return cls(
            ordinary,
            hot,
            Window.partitionBy(*partition_keys).orderBy(*sort_keys),
            parallelism,
        )

    def where(self, condition: Column) -> OrderedGroups:
        return self._map(lambda df: df.where(condition), lambda df: df.where(condition))

    def with_columns(self, **values: WindowValue) -> OrderedGroups:
        columns = {name: value.within(self.window) for name, value in values.items()}
        return self._map(
            lambda df: df.withColumns(columns),
            lambda df: _add_window_values_by_slice(df, values, self.spread),
        )

    def rows(self) -> DataFrame:
        parts = [part for part in (self.ordinary, self.sliced) if part is not None]
        return union_all(part.drop(*_SLICE_KEY, _POSITION) for part in parts)

    def _map(
        self, transform_ordinary: Callable, transform_sliced: Callable
    ) -> OrderedGroups:
        return OrderedGroups(
            None if self.ordinary is None else transform_ordinary(self.ordinary),
            None if self.sliced is None else transform_sliced(self.sliced),
            self.window,
            self.spread,
        )


def _range_partition_into_slices(
    hot: DataFrame, sort_keys: Sequence[Column], parallelism: Parallelism
) -> DataFrame:
    """Range-partition and sort rows, adding a slice ID and an increasing position in the slice.

    Ties are broken by source partition ID, so even many identical rows can be distributed across
    tasks. The result is materialized because recomputing the sort could change slice boundaries.
    """
    with_origin = hot.withColumn("_origin", spark_partition_id())
    ordered = parallelism.in_order(
        with_origin, [HOT_GROUP, *sort_keys, "_origin"]
    ).drop("_origin")
    slice_columns = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(slice_columns), "slices")


def _number_sliced_rows(sliced: DataFrame, name: str) -> DataFrame:
    """Number rows without shuffling them, by offsetting each slice's consecutive positions."""
    slice_stats = sliced.groupBy(_SLICE_KEY).agg(
        count("*").alias("n_rows"), F.min(_POSITION).alias("first")
    )
    offset = _sum_preceding(col("n_rows"), _ordered_slice_window()) + 1 - col("first")
    offsets = slice_stats.select(*_SLICE_KEY, offset.alias("_shift"))
    return (
        sliced.join(broadcast(offsets), _SLICE_KEY)
        .withColumn(name, col(_POSITION) + col("_shift"))
        .drop(*_SLICE_KEY, _POSITION, "_shift")
    )


def _add_window_values_by_slice(
    sliced: DataFrame, values: dict[str, WindowValue], parallelism: Parallelism
) -> DataFrame:
    summaries = sliced.groupBy(_SLICE_KEY).agg(
        *(value.summary.alias(name) for name, value in values.items())
    )
    cross_slice_values = [
        value.across(col(name), _ordered_slice_window()).alias(name)
        for name, value in values.items()
    ]
    slice_state = summaries.select(
        *_SLICE_KEY, struct(*cross_slice_values).alias("_carried")
    )
    slice_window = Window.partitionBy(_SLICE_KEY).orderBy(_POSITION)
    columns = {
        name: value.combine(value.within(slice_window), col("_carried")[name])
        for name, value in values.items()
    }
    partitioned = parallelism.by_number(sliced, _SLICE)
    return (
        partitioned.join(broadcast(slice_state), _SLICE_KEY)
        .withColumns(columns)
        .drop("_carried")
    )


def _ordered_slice_window() -> WindowSpec:
    return Window.partitionBy(HOT_GROUP).orderBy(_SLICE)


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_cumulative_window(window, -1)), lit(0))
