"""Helpers for parsing delimited strings."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    left,
    length,
    split,
    transform,
    trim,
    upper,
    when,
)

from rollbook.functions.text import strip_collation


def split_items(text: Column | str, delimiter: str | None = ",") -> Column:
    """Split a delimited string into an array of unmodified items. Null input returns null.

    One trailing delimiter is ignored. All other empty items are preserved, so an empty string
    yields one empty item. Without a delimiter, the whole string is returned as a single item.
    """
    text = strip_collation(text)
    if not delimiter:
        return when(text.isNotNull(), array(text))
    if len(delimiter) > 1:
        raise ValueError(f"A delimiter is one character, not {delimiter!r}.")
    stripped_text = when(
        text.endswith(delimiter), left(text, length(text) - 1)
    ).otherwise(text)
    return split(stripped_text, re.escape(delimiter))


def create_split_function(spark: SparkSession) -> None:
    """Register the SQL table function `split_list(text, delimiter)`, mirroring `split_items`."""
    spark.sql(r"""
        CREATE OR REPLACE TEMPORARY FUNCTION split_list(text STRING, delimiter STRING DEFAULT ',')
        RETURNS TABLE (pos INT, value STRING)
        RETURN SELECT posexplode(CASE
            WHEN text IS NULL THEN NULL
            WHEN coalesce(delimiter, '') = '' THEN array(text)
            ELSE split(if(endswith(text, delimiter), left(text, len(text) - len(delimiter)), text),
                       '\\Q' || delimiter || '\\E') END)
    """)


def normalize_items(text: Column | str, delimiter: str = ",") -> Column:
    """Split a user-entered list into trimmed, uppercase, non-empty items, keeping duplicates."""
    items = transform(split_items(text, delimiter), lambda item: upper(trim(item)))
    return array_remove(items, "")
