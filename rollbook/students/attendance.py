"""Absence reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from rollbook.functions.structs import differing_fields
from rollbook.functions.times import format_year_month
from rollbook.operators.date_ranges import build_calendars, covers
from rollbook.operators.history import latest_per_key
from rollbook.students.rules import to_date_ranges, get_online_memberships

CORRECTABLE_COLUMNS = (
    "att_absent_ind",
    "att_tardy_ind",
    "att_excused_ind",
    "att_portion_absent",
    "att_reason_code",
)


def get_confirmed_absences(
    attendance: DataFrame, detail_columns: Sequence[str] = ("att_portion_absent",)
) -> DataFrame:
    """Return each student and date whose latest record is an absence, with its `detail_columns`.

    Clerks correct a record by entering another for the same day, which supersedes earlier ones.
    """
    student_day_keys = ["att_std_oid", "att_date"]
    order_by = ["att_last_modified", "att_oid"]
    records_df = attendance.dropna(subset=student_day_keys).select(
        *student_day_keys, *order_by, "att_absent_ind", *detail_columns
    )
    return (
        latest_per_key(records_df, student_day_keys, order_by)
        .where("att_absent_ind")
        .select(col("att_std_oid").alias("std_oid"), "att_date", *detail_columns)
    )


def find_corrections(attendance: DataFrame) -> DataFrame:
    """Find student-days with multiple records, and compare the first and last record of each.

    Reports that read the replica without deduplicating count these days more than once.
    """
    student_day_keys = ["att_std_oid", "att_date"]
    record = struct("att_last_modified", "att_oid", *CORRECTABLE_COLUMNS).alias(
        "record"
    )
    student_days_df = (
        attendance.dropna(subset=student_day_keys)
        .select(*student_day_keys, record)
        .groupBy(student_day_keys)
        .agg(F.min("record").alias("first"), F.max("record").alias("last"))
    )
    first, last = col("first"), col("last")
    return student_days_df.where(first["att_oid"] != last["att_oid"]).select(
        *student_day_keys,
        first["att_oid"].alias("first_att_oid"),
        last["att_oid"].alias("last_att_oid"),
        last["att_last_modified"].alias("corrected_at"),
        differing_fields(first, last, CORRECTABLE_COLUMNS).alias("changed_columns"),
    )


def count_absences_by_month(
    attendance: DataFrame,
    student: DataFrame,
    student_school: DataFrame,
    school: DataFrame,
    school_pattern: str,
) -> DataFrame:
    """Count absences by home school, month and online-school membership that day (`isidore`)."""
    online_df = to_date_ranges(
        get_online_memberships(student_school, school, school_pattern)
    ).select(col("ssk_std_oid").alias("std_oid"), "start", "end")
    student_calendars_df = student.select("std_oid", "std_skl_oid").join(
        build_calendars(online_df, ["std_oid"]), "std_oid", "left"
    )
    month = format_year_month("att_date").alias("month")
    is_online_member = covers(col("calendar"), col("att_date")).alias("isidore")
    # A student has at most one absence per day, so the join has no hot keys, and the per-student
    # aggregation can reuse its shuffle.
    return (
        get_confirmed_absences(attendance)
        .join(student_calendars_df, "std_oid")
        .groupBy("std_oid", "std_skl_oid", month, is_online_member)
        .agg(
            count("*").alias("n_absences"),
            F.sum("att_portion_absent").alias("days_absent"),
        )
        .groupBy("std_skl_oid", "month", "isidore")
        .agg(
            count("*").alias("n_students"),
            F.sum("n_absences").alias("n_absences"),
            zeroifnull(F.sum("days_absent")).cast("decimal(20,4)").alias("days_absent"),
        )
    )
