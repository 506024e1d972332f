"""Attendance metrics based on each school's calendar of session days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.date_ranges import build_calendars, clip_ranges, covers
from rollbook.operators.joins import lookup_join
from rollbook.students.attendance import get_confirmed_absences
from rollbook.students.rules import get_arrived_memberships, to_date_ranges

# Standard threshold for chronic absence, as a percentage of a student's school days.
CHRONIC_ABSENCE_PERCENT = 10

_DAYS_TYPE = "decimal(20,4)"


def get_session_days(school_calendar: DataFrame) -> DataFrame:
    """Return the distinct (`skl_oid`, `day`) pairs on which a school is in session."""
    in_session = school_calendar.where("cal_in_session_ind").select(
        "cal_skl_oid", "cal_date"
    )
    return in_session.toDF("skl_oid", "day").dropna().distinct()


def compute_attendance_rates(
    school_calendar: DataFrame,
    student_school: DataFrame,
    attendance: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute membership days, days absent, attendance rate and `chronic` per student and school.

    Only session days count. An absence applies to every school the student was a member of that
    day, regardless of where it was recorded. Memberships are never exploded into daily rows. The
    arrays hold at most one element per day in the range, however many rows a student or school has.
    """
    memberships = (
        to_date_ranges(get_arrived_memberships(student_school))
        .select("ssk_std_oid", "ssk_skl_oid", "start", "end")
        .toDF("std_oid", "skl_oid", "start", "end")
        .dropna()
    )
    absences = (
        get_confirmed_absences(
            attendance.where(col("att_date").between(first_day, last_day))
        )
        .groupBy("std_oid")
        .agg(collect_list(struct("att_date", "att_portion_absent")).alias("absences"))
    )
    sessions = (
        get_session_days(school_calendar)
        .where(col("day").between(first_day, last_day))
        .groupBy("skl_oid")
        .agg(collect_list("day").alias("sessions"))
    )
    members = (
        build_calendars(
            clip_ranges(memberships, first_day, last_day), ["std_oid", "skl_oid"]
        )
        .join(absences, "std_oid", "left")
        .transform(lookup_join, sessions, ["skl_oid"], "inner")
        .withColumn(
            "days", F.filter("sessions", lambda day: covers(col("calendar"), day))
        )
    )

    def add_absence(acc: Column, absence: Column) -> Column:
        is_member_day = array_contains("days", absence["att_date"])
        return (
            acc + zeroifnull(when(is_member_day, absence["att_portion_absent"]))
        ).cast(_DAYS_TYPE)

    zero = lit(0).cast(_DAYS_TYPE)
    totals = members.select(
        "std_oid",
        "skl_oid",
        size("days").alias("days_member"),
        coalesce(aggregate("absences", zero, add_absence), zero).alias("days_absent"),
    )
    days_member = col("days_member")
    days_absent = col("days_absent")
    return totals.where(days_member > 0).withColumns(
        {
            "attendance_rate": (days_member - days_absent).cast("double") / days_member,
            "chronic": 100 * days_absent >= CHRONIC_ABSENCE_PERCENT * days_member,
        }
    )


def find_absence_streaks(
    school_calendar: DataFrame, attendance: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find absence streaks of at least `min_days` consecutive session days per student and school.

    Non-session days neither break nor extend a streak. Partitions of both windows have at most one
    row per day.
    """
    school_window = Window.partitionBy("skl_oid").orderBy("day")
    sessions = get_session_days(school_calendar).withColumn(
        "session_no", row_number().over(school_window)
    )
    absences = get_confirmed_absences(attendance, ["att_skl_oid", "att_excused_ind"])
    missed_sessions = lookup_join(
        absences, sessions, {"att_skl_oid": "skl_oid", "att_date": "day"}, "inner"
    )
    # Gaps and islands: the difference between the two row numbers is constant within a streak.
    absence_no = row_number().over(
        Window.partitionBy("std_oid", "att_skl_oid").orderBy("session_no")
    )
    return (
        missed_sessions.withColumn("run", col("session_no") - absence_no)
        .groupBy(col("std_oid").alias("att_std_oid"), "att_skl_oid", "run")
        .agg(
            F.min("att_date").alias("first_day"),
            F.max("att_date").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            (count("*") - count_if("att_excused_ind")).cast("int").alias("n_unexcused"),
        )
        .where(col("n_days") >= min_days)
        .drop("run")
    )
