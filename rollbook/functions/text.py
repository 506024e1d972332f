"""Normalization and comparison of user-entered text.

Comparisons are case-insensitive and accent-sensitive. Equality ignores trailing spaces, while
pattern matching does not. Only U+0020 counts as a space: tabs and non-breaking spaces are ordinary
characters. Null input returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, rtrim

from rollbook.functions.names import as_column


def strip_collation(text: Column | str) -> Column:
    """Remove the collation so that the text compares and sorts by code point."""
    return as_column(text).cast("string")


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(strip_collation(text)))


def fold_or_null(text: Column | str) -> Column:
    """Apply `fold` and convert blank text to null so that blank values never match."""
    return nullif(fold(text), lit(""))


def text_equals(text: Column | str, value: str) -> Column:
    return fold(text) == fold(lit(value))


def text_like(text: Column | str, pattern: str) -> Column:
    """Match a pattern in which `%` is any run of characters and `_` is any one character."""
    return strip_collation(text).ilike(pattern.replace("\\", "\\\\"))
