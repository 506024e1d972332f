"""Reports and exports for schools."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import SETTINGS, Extract, read_table, read_tables
from rollbook.scratch import create_scratch_dir
from rollbook.students.attendance import (
    CORRECTABLE_COLUMNS,
    count_absences_by_month,
    find_corrections,
)
from rollbook.students.calendar import find_absence_streaks, compute_attendance_rates
from rollbook.students.contacts import build_contact_lists, find_households
from rollbook.students.enrollment import (
    build_enrollment_spells,
    get_enrollment_as_of_attendance,
)
from rollbook.students.memberships import (
    find_overlapping_memberships,
    count_members_per_day,
)
from rollbook.students.rosters import (
    ROSTER_PARTITION_COLUMN,
    build_rosters,
    count_students,
    export_rosters,
)
from rollbook.students.rules import EnrichmentSettings


def export_school_rosters(spark: SparkSession, extract: Extract) -> DataFrame:
    """Export numbered rosters partitioned by school and read the output back."""
    rosters = build_rosters(
        **read_tables(spark, extract, ["student", "person", "school"])
    )
    output_path = f"{create_scratch_dir(spark, 'export')}/rosters"
    export_rosters(rosters, output_path)
    return (
        spark.read.schema(rosters.schema)
        .parquet(output_path)
        .drop(ROSTER_PARTITION_COLUMN)
    )


EXPORT_SCHOOL_ROSTERS_SQL = f"""
WITH {sql.STUDENT_DETAILS_CTE}
SELECT std_skl_oid AS skl_oid,
       row_number() OVER (PARTITION BY std_skl_oid
                          ORDER BY lower(rtrim(psn_legal_last, ' ')) NULLS LAST,
                                   lower(rtrim(psn_legal_first, ' ')) NULLS LAST,
                                   std_oid) AS roster_no,
       std_oid, skl_school_id AS current_school, psn_legal_last AS legal_surname,
       psn_legal_first AS legal_firstname, std_grade_level
FROM student JOIN details USING (std_oid) WHERE {sql.IS_ACTIVE}
"""


def school_headcounts(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Count active students by home school and grade, with school and district totals."""
    tables = read_tables(
        spark, extract, ["student", "person", "school", "student_school"]
    )
    return count_students(**tables, settings=settings)


SCHOOL_HEADCOUNTS_SQL = f"""
WITH {sql.STUDENT_DETAILS_CTE}, {sql.ONLINE_MEMBERSHIPS_CTE}
SELECT CASE grouping(std_skl_oid, grade) WHEN 0 THEN 'grade' WHEN 1 THEN 'school'
            ELSE 'district' END AS level,
       std_skl_oid, grade, count(*) AS n_students,
       count(*) FILTER (psn_catholic_ind) AS n_catholic, count(isidore) AS n_isidore
FROM (SELECT *, upper(rtrim(std_grade_level, ' ')) AS grade FROM student WHERE {sql.IS_ACTIVE})
LEFT JOIN details USING (std_oid) LEFT JOIN flagged USING (std_oid)
GROUP BY ROLLUP (std_skl_oid, grade)
"""


def daily_membership_counts(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Count students with an arrived membership per school and day of the school year."""
    tables = read_tables(spark, extract, ["student_school", "school"])
    return count_members_per_day(
        **tables, first_day=settings.cutoff, last_day=settings.as_of
    )


DAILY_MEMBERSHIP_COUNTS_SQL = f"""
SELECT skl_oid, day, count(DISTINCT ssk_std_oid) AS n_students
FROM (SELECT skl_oid,
             unnest(generate_series(DATE '2020-09-08', DATE '2021-06-01', INTERVAL 1 DAY))::DATE
      FROM school) calendar(skl_oid, day)
LEFT JOIN (FROM student_school WHERE {sql.HAS_ARRIVED})
       ON ssk_skl_oid = skl_oid AND day BETWEEN ssk_start_date AND ssk_end_date
GROUP BY ALL
"""


def overlapping_memberships(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return each student's overlapping membership pairs and the date range of each overlap."""
    return find_overlapping_memberships(read_table(spark, extract, "student_school"))


OVERLAPPING_MEMBERSHIPS_SQL = f"""
WITH memberships AS (
    SELECT DISTINCT * FROM student_school
    WHERE {sql.HAS_ARRIVED} AND ssk_skl_oid IS NOT NULL AND ssk_start_date <= ssk_end_date
)
SELECT a.ssk_oid AS ssk_oid_a, b.ssk_oid AS ssk_oid_b, ssk_std_oid,
       greatest(a.ssk_start_date, b.ssk_start_date) AS overlap_start,
       least(a.ssk_end_date, b.ssk_end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS n_days,
       a.ssk_skl_oid = b.ssk_skl_oid AS same_school
FROM memberships a JOIN memberships b USING (ssk_std_oid)
WHERE a.ssk_oid < b.ssk_oid AND overlap_start <= overlap_end
"""


def enrollment_spells(spark: SparkSession, extract: Extract) -> DataFrame:
    """Convert enrollment events into entry-to-exit date ranges per student and school."""
    return build_enrollment_spells(read_table(spark, extract, "student_enrollment"))


ENROLLMENT_SPELLS_SQL = """
WITH events AS (
    SELECT DISTINCT *, lower(rtrim(enr_type, ' ')) AS kind FROM student_enrollment
    WHERE enr_std_oid IS NOT NULL AND enr_skl_oid IS NOT NULL AND enr_date IS NOT NULL
      AND kind IN ('e', 'w')
),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY enr_std_oid, enr_skl_oid, kind
                                 ORDER BY enr_date, enr_oid)::INT AS spell_no
    FROM (FROM events QUALIFY kind <> lag(kind, 1, 'w') OVER (
              PARTITION BY enr_std_oid, enr_skl_oid ORDER BY enr_date, enr_oid))
)
SELECT enr_std_oid, enr_skl_oid, spell_no, entries.enr_date AS entry_date,
       exits.enr_date AS exit_date, exits.enr_code AS exit_code
FROM (FROM turns WHERE kind = 'e') entries
LEFT JOIN (FROM turns WHERE kind = 'w') exits USING (enr_std_oid, enr_skl_oid, spell_no)
"""


def attendance_as_of_enrollment(spark: SparkSession, extract: Extract) -> DataFrame:
    """Match each attendance record to the enrollment in effect on its date (as-of join)."""
    tables = read_tables(spark, extract, ["student_attendance", "student_enrollment"])
    return get_enrollment_as_of_attendance(*tables.values())


ATTENDANCE_AS_OF_ENROLLMENT_SQL = """
SELECT att_oid, enr_oid, enr_date, enr_arrival_status AS arrival_status,
       coalesce(lower(rtrim(enr_type, ' ')) = 'w', false) AS withdrawn
FROM student_attendance LEFT JOIN student_enrollment
  ON enr_std_oid = att_std_oid AND enr_skl_oid = att_skl_oid AND enr_date <= att_date
QUALIFY row_number() OVER (PARTITION BY att_oid ORDER BY enr_date DESC, enr_oid DESC) = 1
"""


def monthly_absence_by_membership(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Count monthly absences by home school and online-school membership on the absence date."""
    table_names = ["student_attendance", "student", "student_school", "school"]
    return count_absences_by_month(
        *read_tables(spark, extract, table_names).values(), settings.school_pattern
    )


MONTHLY_ABSENCE_BY_MEMBERSHIP_SQL = f"""
WITH {sql.ONLINE_MEMBERSHIPS_CTE},
latest AS (
    FROM student_attendance WHERE att_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY att_std_oid, att_date
                               ORDER BY att_last_modified DESC NULLS LAST, att_oid DESC) = 1
),
absences AS (
    SELECT *, EXISTS (FROM online WHERE ssk_std_oid = att_std_oid
                      AND att_date BETWEEN ssk_start_date AND ssk_end_date) AS isidore
    FROM latest WHERE att_absent_ind
)
SELECT std_skl_oid, strftime(att_date, '%Y-%m') AS month, isidore,
       count(DISTINCT std_oid) AS n_students, count(*) AS n_absences,
       coalesce(sum(att_portion_absent), 0)::DECIMAL(20, 4) AS days_absent
FROM absences JOIN student ON std_oid = att_std_oid GROUP BY ALL
"""


def attendance_rates(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Compute attendance rates per student and school, from the cutoff to the last full day."""
    table_names = ["school_calendar", "student_school", "student_attendance"]
    last_day = settings.as_of - timedelta(1)
    return compute_attendance_rates(
        *read_tables(spark, extract, table_names).values(), settings.cutoff, last_day
    )


ATTENDANCE_RATES_SQL = f"""
WITH {sql.SESSIONS_AND_ABSENCES_CTES},
member_days AS (
    SELECT DISTINCT ssk_std_oid AS std_oid, skl_oid, day
    FROM student_school JOIN sessions
      ON skl_oid = ssk_skl_oid AND day BETWEEN ssk_start_date AND ssk_end_date
    WHERE {sql.HAS_ARRIVED} AND ssk_std_oid IS NOT NULL
      AND day BETWEEN '2020-09-08' AND '2021-05-31'
)
SELECT std_oid, skl_oid, count(*)::INT AS days_member,
       coalesce(sum(att_portion_absent), 0)::DECIMAL(20, 4) AS days_absent,
       (days_member - days_absent)::DOUBLE / days_member AS attendance_rate,
       10 * days_absent >= days_member AS chronic
FROM member_days LEFT JOIN absences ON att_std_oid = std_oid AND att_date = day
GROUP BY std_oid, skl_oid
"""


def consecutive_absence_runs(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return absence streaks of three or more consecutive school days, for follow-up."""
    tables = read_tables(spark, extract, ["school_calendar", "student_attendance"])
    return find_absence_streaks(*tables.values())


CONSECUTIVE_ABSENCE_RUNS_SQL = f"""
WITH {sql.SESSIONS_AND_ABSENCES_CTES},
missed AS (
    SELECT *, day_before IS DISTINCT FROM
              lag(day) OVER (PARTITION BY att_std_oid, att_skl_oid ORDER BY day) AS starts_run
    FROM (SELECT *, lag(day) OVER (PARTITION BY skl_oid ORDER BY day) AS day_before FROM sessions)
    JOIN absences ON att_skl_oid = skl_oid AND att_date = day
)
SELECT att_std_oid, att_skl_oid, min(day) AS first_day, max(day) AS last_day,
       count(*)::INT AS n_days, (count(*) FILTER (att_excused_ind IS NOT TRUE))::INT AS n_unexcused
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY att_std_oid, att_skl_oid ORDER BY day) run
      FROM missed)
GROUP BY att_std_oid, att_skl_oid, run HAVING count(*) >= 3
"""


def attendance_corrections(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return attendance corrections per student and date, with the columns that changed."""
    return find_corrections(read_table(spark, extract, "student_attendance"))


_CORRECTED_COLUMNS = ", ".join(
    f"if(original.{name} IS DISTINCT FROM final.{name}, '{name}', NULL)"
    for name in CORRECTABLE_COLUMNS
)
ATTENDANCE_CORRECTIONS_SQL = f"""
WITH records AS (
    SELECT *, count(*) OVER same_day AS n_records,
           row_number() OVER (same_day ORDER BY att_last_modified NULLS FIRST, att_oid) AS entry_no
    FROM (SELECT DISTINCT * FROM student_attendance)
    WINDOW same_day AS (PARTITION BY att_std_oid, att_date)
)
SELECT att_std_oid, att_date, original.att_oid AS first_att_oid, final.att_oid AS last_att_oid,
       final.att_last_modified AS corrected_at,
       concat_ws(',', {_CORRECTED_COLUMNS}) AS changed_columns
FROM (FROM records WHERE entry_no = 1 AND n_records > 1) original
JOIN (FROM records WHERE entry_no = n_records) final USING (att_std_oid, att_date)
"""


def student_contact_lists(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return each student's primary contact and contact email list."""
    tables = read_tables(spark, extract, ["student", "student_contact", "person"])
    return build_contact_lists(**tables)


STUDENT_CONTACT_LISTS_SQL = """
WITH contacts AS (
    SELECT ctj_std_oid AS std_oid, psn_oid, nullif(lower(trim(psn_email_01, ' ')), '') AS email,
           row_number() OVER (PARTITION BY ctj_std_oid
                              ORDER BY min(ctj_priority) NULLS LAST, psn_oid) AS place
    FROM student_contact JOIN person ON psn_oid = ctj_psn_oid
    GROUP BY ctj_std_oid, psn_oid, psn_email_01
)
SELECT std_oid, count(psn_oid) AS n_contacts, arg_min(psn_oid, place) AS first_psn_oid,
       coalesce(string_agg(email, ',' ORDER BY place) FILTER (is_first), '') AS emails
FROM student
LEFT JOIN (SELECT *, place = min(place) OVER (PARTITION BY std_oid, email) AS is_first
           FROM contacts) USING (std_oid)
GROUP BY std_oid
"""


def contact_households(spark: SparkSession, extract: Extract) -> DataFrame:
    """Group students into households based on the adults they live with."""
    return find_households(
        **read_tables(spark, extract, ["student", "student_contact"])
    )


CONTACT_HOUSEHOLDS_SQL = """
WITH RECURSIVE
links AS (
    SELECT DISTINCT std_oid AS member, ctj_psn_oid AS adult
    FROM student_contact JOIN student ON std_oid = ctj_std_oid
    WHERE ctj_lives_with_ind AND ctj_psn_oid IS NOT NULL
),
reached AS (
    SELECT std_oid, std_oid AS member FROM student
    UNION
    SELECT std_oid, other.member
    FROM reached JOIN links own USING (member) JOIN links other ON other.adult = own.adult
)
SELECT std_oid, min(member) AS household_id, count(DISTINCT member) AS n_students,
       count(DISTINCT adult) AS n_adults
FROM reached LEFT JOIN links USING (member) GROUP BY std_oid
"""
