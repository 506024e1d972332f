"""Row filters that follow the store's comparison semantics for text and dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_date, lit

from rollbook.functions.names import as_column
from rollbook.functions.text import text_equals, text_like


def build_text_predicate(column: Column | str, operator: str, value: str) -> Column:
    """Build a case-insensitive predicate for `=`, `<>`, `like` or `not like`."""
    match operator.lower():
        case "=":
            return text_equals(column, value)
        case "<>" | "!=":
            return ~text_equals(column, value)
        case "like":
            return text_like(column, value)
        case "not like":
            return ~text_like(column, value)
    raise ValueError(
        f"Unknown text operator {operator!r}; use =, <>, like or not like."
    )


def filter_text(
    df: DataFrame, column: Column | str, operator: str, value: str
) -> DataFrame:
    """Filter rows with `build_text_predicate`. Nulls never match, even with a negated operator."""
    return df.where(build_text_predicate(column, operator, value))


def filter_active_on(
    df: DataFrame, start: str, end: str, as_of: date | None = None
) -> DataFrame:
    """Return the rows whose date range contains `as_of`, which defaults to today.

    Both bounds are inclusive. A null end date is not treated as open-ended and never matches.
    """
    as_of_date = lit(as_of) if as_of else current_date()
    return df.where(as_of_date.between(as_column(start), as_column(end)))
