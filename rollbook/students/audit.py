"""Enrichment audits: skipped students, selected source rows and stale flags."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from rollbook.functions.text import fold
from rollbook.operators.date_ranges import clip_ranges
from rollbook.operators.joins import mark_matches
from rollbook.students.enrichment import ARRIVAL_STATUS
from rollbook.students.enrollment import build_enrollment_spells
from rollbook.students.rules import (
    EnrichmentSettings,
    to_date_ranges,
    is_active_student,
    get_online_memberships,
)
from rollbook.students.tables import StudentTables


def find_enrichment_gaps(
    tables: StudentTables, settings: EnrichmentSettings
) -> DataFrame:
    """Return the students skipped by an enrichment update, one row per student and `reason`.

    `open_ended_membership` marks a student who would get the online-school flag if a null end date
    were treated as an ongoing membership.
    """
    as_of = settings.as_of
    end_date = col("ssk_end_date")
    only_open_ended = (
        get_online_memberships(
            tables.student_school, tables.school, settings.school_pattern
        )
        .where(
            (col("ssk_start_date") <= as_of) & (end_date.isNull() | (end_date >= as_of))
        )
        .groupBy("ssk_std_oid")
        .agg(count(end_date).alias("n_current"))
        .where(col("n_current") == 0)
    )
    recent_enrollments = tables.student_enrollment.where(
        col("enr_date") >= settings.cutoff
    )
    home_school_keys = {"std_oid": "enr_std_oid", "std_skl_oid": "enr_skl_oid"}
    match_flags = (
        tables.student.select(
            "std_oid", "std_psn_oid", "std_skl_oid", "std_enrollment_status"
        )
        .transform(
            mark_matches, tables.school, {"std_skl_oid": "skl_oid"}, "has_school"
        )
        .transform(
            mark_matches, tables.person, {"std_psn_oid": "psn_oid"}, "has_person"
        )
        .transform(mark_matches, recent_enrollments, home_school_keys, "has_enrollment")
        .transform(
            mark_matches, only_open_ended, {"std_oid": "ssk_std_oid"}, "open_ended"
        )
    )
    gap_conditions = {
        "no_person_key": col("std_psn_oid").isNull(),
        "person_not_found": col("std_psn_oid").isNotNull() & ~col("has_person"),
        "no_school_key": col("std_skl_oid").isNull(),
        "school_not_found": col("std_skl_oid").isNotNull() & ~col("has_school"),
        "no_enrollment": is_active_student() & ~col("has_enrollment"),
        "open_ended_membership": col("open_ended"),
    }
    reasons = array(
        *(when(condition, reason) for reason, condition in gap_conditions.items())
    )
    return match_flags.select("std_oid", explode(reasons).alias("reason")).dropna(
        subset="reason"
    )


def audit_arrival_status(
    student: DataFrame, enrollment: DataFrame, cutoff: date
) -> DataFrame:
    """Return each student's post-update arrival status and its lineage.

    `student` holds the statuses before the update. Each row identifies the selected enrollment, the
    number of candidates, and whether their statuses are `conflicting`. A null status conflicts with
    any non-null status.
    """
    status = struct(fold("enr_arrival_status"))
    enrollment_summary = (
        enrollment.where(col("enr_date") >= cutoff)
        .select(
            "enr_std_oid", "enr_skl_oid", "enr_date", "enr_oid", "enr_arrival_status"
        )
        .distinct()
        .groupBy(
            col("enr_std_oid").alias("std_oid"), col("enr_skl_oid").alias("std_skl_oid")
        )
        .agg(
            F.max(struct("enr_date", "enr_oid", "enr_arrival_status")).alias("winner"),
            count("*").alias("n_candidates"),
            (F.min(status) != F.max(status)).alias("conflicting"),
        )
    )
    school_if_active = when(is_active_student(), col("std_skl_oid")).alias(
        "std_skl_oid"
    )
    old_status = col(ARRIVAL_STATUS)
    new_status = col("winner.enr_arrival_status")
    return (
        student.select("std_oid", school_if_active, old_status)
        .join(enrollment_summary, ["std_oid", "std_skl_oid"], "left")
        .select(
            "std_oid",
            when(col("winner").isNull(), old_status)
            .otherwise(new_status)
            .alias("arrival_status"),
            "winner.enr_oid",
            "winner.enr_date",
            "n_candidates",
            "conflicting",
        )
        .fillna({"n_candidates": 0, "conflicting": False})
    )


def build_online_flag_history(
    student: DataFrame,
    student_school: DataFrame,
    school: DataFrame,
    first_day: date,
    last_day: date,
    school_pattern: str,
) -> DataFrame:
    """Compute the online-school flag that daily updates over a date range would produce.

    The flag is never cleared, so it is set for students who qualified on any day. The `first_day`
    and `last_day` columns hold the first and last qualifying dates, and a flag is `stale` if the
    student no longer qualifies at the end of the range.
    """
    memberships = to_date_ranges(
        get_online_memberships(student_school, school, school_pattern)
    )
    qualified = (
        clip_ranges(memberships, first_day, last_day)
        .groupBy(col("ssk_std_oid").alias("std_oid"))
        .agg(
            lit(1).alias("isidore"),
            F.min("start").alias("first_day"),
            F.max("end").alias("last_day"),
            (F.max("end") < last_day).alias("stale"),
        )
    )
    return (
        student.select("std_oid")
        .join(qualified, "std_oid", "left")
        .fillna({"stale": False})
    )


def find_home_school_conflicts(
    student: DataFrame, student_school: DataFrame, enrollment: DataFrame, as_of: date
) -> DataFrame:
    """Return active students who lack a home-school enrollment or membership on `as_of`.

    The three tables are refreshed at different cadences, but enrichment assumes they are consistent.
    A student is reported unless they are both `enrolled` at the home school, based on entry and
    withdrawal events, and a `member` of it. This check treats a null end date as ongoing.
    """
    day = lit(as_of)
    open_spells = build_enrollment_spells(
        enrollment.where(col("enr_date") <= day)
    ).where("exit_date IS NULL")
    memberships = student_school.where(
        day.between(col("ssk_start_date"), coalesce("ssk_end_date", day))
    )

    def get_join_keys(prefix: str) -> dict[str, str]:
        return {"std_oid": f"{prefix}_std_oid", "std_skl_oid": f"{prefix}_skl_oid"}

    return (
        student.where(is_active_student())
        .select("std_oid", "std_skl_oid")
        .transform(mark_matches, open_spells, get_join_keys("enr"), "enrolled")
        .transform(mark_matches, memberships, get_join_keys("ssk"), "member")
        .where(~(col("enrolled") & col("member")))
    )
