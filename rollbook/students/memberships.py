"""School membership reports: daily counts and overlapping date ranges."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, greatest, least

from rollbook.operators.date_ranges import (
    clip_ranges,
    count_per_day,
    disjoint_ranges,
    overlapping_pairs,
)
from rollbook.students.rules import get_arrived_memberships, to_date_ranges


def count_members_per_day(
    student_school: DataFrame, school: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct arrived members per school and day in a date range, including zero counts."""
    memberships = (
        to_date_ranges(get_arrived_memberships(student_school))
        .select(col("ssk_skl_oid").alias("skl_oid"), "ssk_std_oid", "start", "end")
        .dropna()
    )
    clipped_ranges = clip_ranges(memberships, first_day, last_day)
    non_overlapping = disjoint_ranges(clipped_ranges, ["skl_oid", "ssk_std_oid"])
    counts = count_per_day(
        non_overlapping, school.select("skl_oid"), first_day, last_day
    )
    return counts.withColumnRenamed("n_ranges", "n_students")


def find_overlapping_memberships(student_school: DataFrame) -> DataFrame:
    """Return each student's overlapping pairs of arrived memberships, with the overlap dates."""
    memberships = (
        to_date_ranges(get_arrived_memberships(student_school))
        .select("ssk_oid", "ssk_std_oid", "ssk_skl_oid", "start", "end")
        .dropna()
        .distinct()
    )
    overlap_start = greatest("a.start", "b.start")
    overlap_end = least("a.end", "b.end")
    return overlapping_pairs(memberships, ["ssk_std_oid"], "ssk_oid").select(
        col("a.ssk_oid").alias("ssk_oid_a"),
        col("b.ssk_oid").alias("ssk_oid_b"),
        "a.ssk_std_oid",
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (datediff(overlap_end, overlap_start) + 1).alias("n_days"),
        (col("a.ssk_skl_oid") == col("b.ssk_skl_oid")).alias("same_school"),
    )
