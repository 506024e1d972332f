"""District business rules, shared by all jobs to keep their metrics consistent."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from rollbook.functions.text import text_equals
from rollbook.operators.filters import filter_active_on, filter_text
from rollbook.operators.joins import lookup_join

# The district's online schools all have this word in their names.
ONLINE_SCHOOL_PATTERN = "%Isidore%"


@dataclass(frozen=True)
class EnrichmentSettings:
    """`as_of` is the date on which memberships must be active (default: today). `cutoff` is the
    earliest enrollment date to include (default: the start of the school year containing `as_of`).
    `school_pattern` is the LIKE pattern that identifies online schools by name.
    """

    as_of: date = field(default_factory=date.today)
    cutoff: date | None = None
    school_pattern: str = ONLINE_SCHOOL_PATTERN

    def __post_init__(self) -> None:
        object.__setattr__(self, "cutoff", self.cutoff or school_year_start(self.as_of))


def school_year_start(day: date) -> date:
    """Return the start of `day`'s school year: the day after the first Monday in September."""
    september_firsts = (date(year, 9, 1) for year in (day.year - 1, day.year))
    start_dates = (
        first + timedelta(-first.weekday() % 7 + 1) for first in september_firsts
    )
    return max(start for start in start_dates if start <= day)


def is_active_student() -> Column:
    return text_equals("std_enrollment_status", "Active")


def get_arrived_memberships(student_school: DataFrame) -> DataFrame:
    """Return the memberships whose arrival status is `Arrived`."""
    return filter_text(student_school, "ssk_arrival_status", "=", "Arrived")


def get_online_memberships(
    student_school: DataFrame, school: DataFrame, pattern: str
) -> DataFrame:
    """Return arrived memberships of online schools, regardless of dates or home school."""
    online_schools = filter_text(school, "skl_school_name", "like", pattern)
    return lookup_join(
        get_arrived_memberships(student_school),
        online_schools,
        {"ssk_skl_oid": "skl_oid"},
        "left_semi",
    )


def get_current_online_memberships(
    student_school: DataFrame, school: DataFrame, settings: EnrichmentSettings
) -> DataFrame:
    """Return the memberships that qualify for the online-school flag on `settings.as_of`."""
    current = filter_active_on(
        student_school, "ssk_start_date", "ssk_end_date", settings.as_of
    )
    return get_online_memberships(current, school, settings.school_pattern)


def to_date_ranges(memberships: DataFrame) -> DataFrame:
    """Rename the membership date columns to `start` and `end` for the date range operators."""
    return memberships.withColumnsRenamed(
        {"ssk_start_date": "start", "ssk_end_date": "end"}
    )
