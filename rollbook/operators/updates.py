"""Join-based updates that set columns on matched rows and leave unmatched rows unchanged.

Updates preserve the target's rows, column order and column types. A null in a matched source row
overwrites the old value, so matches are detected with a marker column, never the copied value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rollbook.frames import select_columns
from rollbook.functions.names import as_column
from rollbook.operators.joins import lookup_join


@dataclass(frozen=True)
class Lookup:
    """The source table of an update. `on` and `assign` map target columns to columns of `rows`.

    Duplicate keys resolve to the row with the greatest `order_by` values. Ties are broken by the
    greatest assigned values, so results are deterministic. Set `one_to_one` only if the target's
    join keys are unique. The join then has no skew and can share shuffles with adjacent steps.
    """

    rows: DataFrame
    on: Mapping[str, str]
    assign: Mapping[str, str]
    order_by: Sequence[str] = ()
    one_to_one: bool = False


def update_from_lookups(
    target: DataFrame,
    lookups: Sequence[Lookup],
    constants: Mapping[str, Any] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Apply all lookup assignments and `constants` to the rows that match every lookup.

    A row that misses any lookup or does not satisfy `where` is left entirely unchanged.
    """
    joined = target
    should_update = lit(True) if where is None else where
    assignments = {name: lit(value) for name, value in (constants or {}).items()}
    for i, lookup in enumerate(lookups):
        match_column = f"_match_{i}"
        source = _deduplicate_lookup(lookup, match_column)
        if lookup.one_to_one:
            joined = joined.join(
                source.toDF(*lookup.on, match_column), list(lookup.on), "left"
            )
        else:
            joined = lookup_join(joined, source, lookup.on)
        should_update &= col(match_column).isNotNull()
        assignments |= {name: col(match_column)[name] for name in lookup.assign}
    updates = {
        field.name: when(should_update, value.cast(field.dataType)).otherwise(
            as_column(field.name)
        )
        for field, value in zip(
            select_columns(target, assignments).schema, assignments.values()
        )
    }
    return select_columns(joined.withColumns(updates), target.columns)


def flag_membership(
    target: DataFrame,
    members: DataFrame,
    on: Mapping[str, str],
    flag: str,
    value: Any = 1,
    one_to_one: bool = False,
) -> DataFrame:
    """Set `flag` on rows with at least one match in `members`. Other rows keep their flag value."""
    lookup = Lookup(members, on, {}, one_to_one=one_to_one)
    return update_from_lookups(target, [lookup], constants={flag: value})


def update_from_history(
    target: DataFrame,
    history: Lookup,
    date_column: str,
    cutoff: date,
    tiebreak: str,
    where: Column | None = None,
) -> DataFrame:
    """Update each row from its latest history record dated on or after `cutoff`.

    Ties on date are resolved by the greatest `tiebreak`. Only rows satisfying `where` are updated.
    """
    recent = history.rows.where(as_column(date_column) >= cutoff)
    lookup = replace(history, rows=recent, order_by=[date_column, tiebreak])
    return update_from_lookups(target, [lookup], where=where)


def _deduplicate_lookup(lookup: Lookup, match_column: str) -> DataFrame:
    """Return one row per join key, with a non-null `match_column` holding any values to assign."""
    keys = [as_column(name) for name in lookup.on.values()]
    if not lookup.assign:
        return lookup.rows.select(*keys).distinct().withColumn(match_column, lit(True))
    sort_keys = [
        as_column(name).alias(f"_order_{i}") for i, name in enumerate(lookup.order_by)
    ]
    values = [as_column(source).alias(name) for name, source in lookup.assign.items()]
    return lookup.rows.groupBy(*keys).agg(
        F.max(struct(*sort_keys, *values)).alias(match_column)
    )
