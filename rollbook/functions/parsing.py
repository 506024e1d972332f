"""Strict parsing of strings into typed values. Invalid input returns null instead of raising.

Spark's built-in casts are lenient: they accept `2021` as a date and round `0.12345` to fit a
decimal. These parsers validate the format of the entire string first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ISO dates and local timestamps, decimals that need no rounding, and other scalars."""
    pattern = _get_format_pattern(data_type)
    value = text.try_cast(data_type)
    return when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value


def parse_flag(text: Column) -> Column:
    """Parse `1` as true, `0` as false, and anything else as null."""
    return when(text.isin("0", "1"), text == "1")


def _get_format_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"
    if isinstance(data_type, DecimalType):
        integer_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return f"-?[0-9]{{1,{integer_digits}}}{fraction_pattern}"
    return None
