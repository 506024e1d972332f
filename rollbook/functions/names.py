"""Normalization and quoting of table and column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim, upper

# Substring that identifies opaque key ("object id") columns in the source system.
KEY_MARKER = "oid"


def canonical_name(name: str) -> str:
    """Normalize a name for comparison and reporting: uppercase, with no trailing spaces."""
    return name.rstrip(" ").upper()


def split_table_name(name: str) -> tuple[str, str]:
    """Split `schema.table` into canonical parts. An unqualified name has an empty schema."""
    schema, _, table = name.rpartition(".")
    return canonical_name(schema), canonical_name(table)


def canonical_name_column(column: Column | str) -> Column:
    """Apply the `canonical_name` normalization to a column of names."""
    return upper(rtrim(column).cast("string"))


def is_key_name(name: str, marker: str = KEY_MARKER) -> bool:
    """Check whether a column name contains the key marker anywhere, even inside a word."""
    return marker.lower() in name.lower()


def quote_identifier(name: str) -> str:
    """Quote `name` with backticks so that dots are not parsed as separators."""
    return "`" + name.replace("`", "``") + "`"


def quote(name: str) -> str:
    """Quote `name` as a Spark SQL column reference.

    Spark substitutes `${...}` even inside backticks, so such names are passed to `IDENTIFIER` as
    escaped string literals.
    """
    return (
        f"IDENTIFIER({string_literal(quote_identifier(name))})"
        if "${" in name
        else quote_identifier(name)
    )


def string_literal(name: str) -> str:
    """Escape and quote `name` as a Spark SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", name) + "'"


def as_column(column: Column | str) -> Column:
    """Convert a literal column name to a Column. A Column is returned unchanged."""
    return col(quote_identifier(column)) if isinstance(column, str) else column
