"""Arithmetic on the source's local timestamps, independent of the session time zone.

Functions such as `date_trunc` convert through the session time zone, which shifts timestamps that
fall in a DST transition. These helpers operate directly on the date and time fields.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    second,
    year,
)


def timestamp_ntz_literal(time: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def format_year_month(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(day, "yyyy-MM")


def hour_start(time: Column | str) -> Column:
    """Truncate a local timestamp to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(time), month(time), F.day(time), hour(time), zero, zero
    )


def seconds_since(start_date: Column, time: Column) -> Column:
    """Return the seconds from the start of `start_date` to the local `time`, rounded down."""
    days = datediff(time.cast("date"), start_date).cast("long")
    return ((days * 24 + hour(time)) * 60 + minute(time)) * 60 + second(time)
