"""Event history operators: latest record per key, upserts, as-of joins and state periods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, xxhash64
from pyspark.sql.types import StringType

from rollbook.frames import select_columns
from rollbook.functions.names import as_column, quote
from rollbook.operators.ordering import (
    OrderedGroups,
    last_non_null,
    next_row,
    previous_row,
    running_count,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_columns_sql = ", ".join(map(quote, df.drop(*keys).columns))
    latest = max_by(
        expr(f"struct({value_columns_sql})"), struct(*map(as_column, order_by))
    )
    grouped = df.groupBy(*_prepend_key_hash(df, keys)).agg(latest.alias("_latest"))
    return select_columns(grouped.select("*", "_latest.*"), df.columns)


def merge_latest(
    target: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into a large `target` with unique keys, keeping the latest row per key.

    Equivalent to `latest_per_key` over both inputs, but `target` is not aggregated. An anti join
    removes its superseded rows, without a shuffle if the updates are small enough to broadcast.
    """
    version = struct(*map(as_column, order_by))
    same_key = as_column(key) == col("_rival_key")

    def select_versions(df: DataFrame) -> DataFrame:
        return df.select(as_column(key).alias("_rival_key"), version.alias("_rival"))

    matched_versions = select_versions(target).join(updates, same_key, "left_semi")
    unchanged = target.join(
        select_versions(updates), same_key & (col("_rival") > version), "left_anti"
    )
    upserts = updates.join(
        matched_versions, same_key & (col("_rival") >= version), "left_anti"
    )
    return unchanged.unionByName(latest_per_key(upserts, [key], order_by))


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    on: Mapping[str, str],
    row_time: str,
    event_time: str,
    tiebreak: str,
) -> DataFrame:
    """Join each distinct row to its key's latest event at or before `row_time`, as struct `event`.

    `on` maps join keys of `df` to those of `events`. Ties on event time are resolved by the
    greatest `tiebreak`. Null keys and times never match. Rows and events are unioned into one
    timeline and events are forward-filled, so the cost scales with the sum of the input sizes
    rather than their product.
    """
    column_mapping = {**on, row_time: event_time}
    payload = struct(*map(as_column, events.drop(*on.values()).columns))
    aligned_events = events.select(
        *(as_column(source).alias(name) for name, source in column_mapping.items()),
        payload.alias("_event"),
    ).dropna()
    timeline = df.unionByName(aligned_events, allowMissingColumns=True)
    is_input_row = col("_event").isNull()
    events_first_order = [row_time, is_input_row, col("_event")[tiebreak]]
    # Also sort by the remaining columns so duplicates are adjacent and need no hash table to drop.
    other_columns = df.drop(*column_mapping).columns
    dedup_columns = [row_time, *other_columns, "_event"]
    is_duplicate = struct(*map(as_column, dedup_columns)).eqNullSafe(col("_previous"))
    return (
        OrderedGroups.of(timeline, list(on), [*events_first_order, *other_columns])
        .with_columns(
            event=last_non_null("_event"), _previous=previous_row(*dedup_columns)
        )
        .rows()
        .where(is_input_row & ~is_duplicate)
        .drop("_event", "_previous")
    )


def state_periods(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_column: str,
    closing_columns: Sequence[str],
) -> DataFrame:
    """Collapse each key's events into periods of constant state.

    Each event sets `state_column`. Null means closed, which is every key's initial state. Events
    that do not change the state are ignored, so duplicates have no effect. Each result row has the
    event that opened the period, a 1-based `period_no` per key, and a `closing` struct with the
    `closing_columns` of the event that ended it. `closing` is null while the period is open.
    """
    is_state_change = ~as_column(state_column).eqNullSafe(
        col("_previous")[state_column]
    )
    return (
        OrderedGroups.of(events, keys, order_by)
        .with_columns(_previous=previous_row(state_column))
        .where(is_state_change)
        .with_columns(
            period_no=running_count(state_column), closing=next_row(*closing_columns)
        )
        .rows()
        .where(as_column(state_column).isNotNull())
        .drop("_previous")
    )


def _prepend_key_hash(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the key columns, preceded by a hash of the binary-collated string keys.

    Spark uses sort-based aggregation for structs, which is fast only when the keys' leading bytes
    differ. Opaque keys tend to share a prefix, but their hashes do not.
    """
    string_keys = [
        as_column(f.name)
        for f in select_columns(df, keys).schema
        if f.dataType == StringType()
    ]
    return [xxhash64(lit(0), *string_keys).alias("_hash"), *map(as_column, keys)]
