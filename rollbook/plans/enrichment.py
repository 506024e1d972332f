"""Student enrichment plans and audits of their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.frames import select_columns
from rollbook.operators.changes import apply_changes
from rollbook.operators.shape import BINARY_COLLATION, normalize_collation
from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import (
    EXTRACT_TIME,
    SETTINGS,
    Extract,
    read_student_tables,
    read_table,
    read_tables,
    create_temp_loader,
    create_temp_store,
)
from rollbook.replication.replica import read_with_source_names
from rollbook.students.audit import (
    find_enrichment_gaps,
    find_home_school_conflicts,
    build_online_flag_history,
)
from rollbook.students.enrichment import ENRICHED_TABLE, enrich_students, update_details
from rollbook.students.nightly import build_student_store
from rollbook.students.rules import EnrichmentSettings
from rollbook.students.tables import PERSON_CHANGES
from rollbook.students.view import COPIED_COLUMNS, EXTRACTED_AT, build_student_view

# Maps report column names to stored column names where they differ by more than case.
_STORED_AS = {
    "catholic": "Catholic?",
    "status_in_canada": "Status in Canada",
    "current_school": "CurrentSchool",
    "extracted_at": EXTRACTED_AT,
}


def student_report(students: DataFrame, columns: str) -> DataFrame:
    """Select the student key and space-separated `columns`, with report names and binary collation."""
    names = ["std_oid", *columns.split()]
    selected_df = select_columns(
        students, [_STORED_AS.get(name, name) for name in names]
    )
    return normalize_collation(selected_df.toDF(*names), BINARY_COLLATION)


def student_layout(spark: SparkSession, extract: Extract) -> DataFrame:
    """Project students onto the store's schema: copied columns, placeholders and extraction time."""
    return build_student_view(read_table(spark, extract, "student"), EXTRACT_TIME)


STUDENT_LAYOUT_SQL = f"""
SELECT {", ".join(COPIED_COLUMNS)},
       NULL::VARCHAR AS Legal_Surname, NULL::VARCHAR AS Legal_Firstname,
       NULL::VARCHAR AS psn_email_01, NULL::VARCHAR AS psn_gender_code, NULL::DATE AS psn_dob,
       NULL::BOOLEAN AS "Catholic?", NULL::VARCHAR AS "Status in Canada",
       NULL::VARCHAR AS CurrentSchool, NULL::VARCHAR AS Arrival_Status, NULL::VARCHAR AS Surname,
       NULL::VARCHAR AS Firstname, NULL::INT AS Isidore, TIMESTAMP '2021-06-01' AS "timestamp",
       NULL::VARCHAR AS "Delivery Model", NULL::VARCHAR AS Extended
FROM student
"""


def enriched_students(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Enrich and write the full student table, then return the enriched columns."""
    tables = read_student_tables(spark, extract)
    store = create_temp_store(spark)
    store.write_table(ENRICHED_TABLE, enrich_students(tables, settings))
    return student_report(
        store.read(ENRICHED_TABLE),
        "legal_surname legal_firstname psn_email_01 psn_gender_code psn_dob catholic"
        " status_in_canada current_school arrival_status surname firstname isidore",
    )


ENRICHED_STUDENTS_SQL = f"""
WITH {sql.STUDENT_DETAILS_CTE}, {sql.ONLINE_MEMBERSHIPS_CTE}, {sql.ARRIVAL_STATUS_CTES}
SELECT std_oid, psn_legal_last AS legal_surname, psn_legal_first AS legal_firstname, psn_email_01,
       psn_gender_code, psn_dob, psn_catholic_ind AS catholic,
       psn_status_canada AS status_in_canada, skl_school_id AS current_school, arrival_status,
       psn_name_last AS surname, psn_name_first AS firstname, isidore
FROM student
LEFT JOIN details USING (std_oid)
LEFT JOIN flagged USING (std_oid)
LEFT JOIN arrivals USING (std_oid)
"""


def nightly_student_store(spark: SparkSession, extract: Extract) -> DataFrame:
    """Run the full nightly pipeline and return the published students."""
    loader = create_temp_loader(spark, extract)
    build_student_store(loader, SETTINGS, EXTRACT_TIME)
    return student_report(
        read_with_source_names(loader.store, ENRICHED_TABLE),
        "legal_surname legal_firstname catholic current_school isidore arrival_status extracted_at",
    )


NIGHTLY_STUDENT_STORE_SQL = f"""
SELECT std_oid, legal_surname, legal_firstname, catholic, current_school, isidore, arrival_status,
       TIMESTAMP '2021-06-01 00:00:00' AS extracted_at
FROM ({ENRICHED_STUDENTS_SQL})
"""


def reenrich_after_person_changes(spark: SparkSession, extract: Extract) -> DataFrame:
    """Update stored student details before and after applying the person change log.

    `last_update` is the last update (1 or 2) that matched the student, or 0 if neither did.
    """
    student, person, changes, school = read_tables(
        spark, extract, ["student", "person", "person_change", "school"]
    ).values()
    store = create_temp_store(spark)
    students = student.withColumn("last_update", lit(0))
    for update_no, persons in enumerate(
        [person, apply_changes(person, changes, PERSON_CHANGES)], 1
    ):
        updated_df = update_details(
            students, persons, school, constants={"last_update": update_no}
        )
        students = store.read(store.write_table(ENRICHED_TABLE, updated_df))
    return student_report(
        students,
        "surname legal_surname psn_email_01 status_in_canada current_school last_update",
    )


REENRICH_AFTER_PERSON_CHANGES_SQL = f"""
WITH {sql.CURRENT_PERSON_CTES},
matches AS (
    SELECT std_oid, persons.*, skl_school_id
    FROM (SELECT *, 1 AS update_no FROM person
          UNION ALL SELECT * EXCLUDE last_seq, 2 FROM person_now) persons
    JOIN student ON std_psn_oid = psn_oid JOIN school ON skl_oid = std_skl_oid
    QUALIFY row_number() OVER (PARTITION BY std_oid ORDER BY update_no DESC) = 1
)
SELECT std_oid, psn_name_last AS surname, psn_legal_last AS legal_surname, psn_email_01,
       psn_status_canada AS status_in_canada, skl_school_id AS current_school,
       coalesce(update_no, 0) AS last_update
FROM student LEFT JOIN matches USING (std_oid)
"""


def flag_members_over_daily_runs(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Compute each student's online-school flag after a school year of daily updates."""
    return build_online_flag_history(
        **read_tables(spark, extract, ["student", "student_school", "school"]),
        first_day=settings.cutoff,
        last_day=settings.as_of,
        school_pattern=settings.school_pattern,
    )


FLAG_MEMBERS_OVER_DAILY_RUNS_SQL = f"""
WITH {sql.ONLINE_MEMBERSHIPS_CTE},
qualified AS (
    SELECT ssk_std_oid AS std_oid, 1 AS isidore,
           min(day)::DATE AS first_day, max(day)::DATE AS last_day
    FROM generate_series(DATE '2020-09-08', DATE '2021-06-01', INTERVAL 1 DAY) days(day)
    JOIN online ON day BETWEEN ssk_start_date AND ssk_end_date GROUP BY ALL
)
SELECT std_oid, isidore, first_day, last_day, coalesce(last_day < DATE '2021-06-01', false) AS stale
FROM student LEFT JOIN qualified USING (std_oid)
"""


def enrichment_gaps(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Return the students skipped by enrichment, with the reason for each."""
    return find_enrichment_gaps(read_student_tables(spark, extract), settings)


ENRICHMENT_GAPS_SQL = f"""
WITH {sql.ONLINE_MEMBERSHIPS_CTE}, {sql.ARRIVAL_STATUS_CTES},
begun AS (FROM online WHERE ssk_start_date <= DATE '2021-06-01')
SELECT std_oid, if(std_psn_oid IS NULL, 'no_person_key', 'person_not_found') AS reason
FROM student ANTI JOIN person ON psn_oid = std_psn_oid
UNION ALL
SELECT std_oid, if(std_skl_oid IS NULL, 'no_school_key', 'school_not_found')
FROM student ANTI JOIN school ON skl_oid = std_skl_oid
UNION ALL
SELECT std_oid, 'no_enrollment' FROM student ANTI JOIN candidates USING (std_oid)
WHERE {sql.IS_ACTIVE}
UNION ALL
SELECT std_oid, 'open_ended_membership' FROM student
WHERE EXISTS (FROM begun WHERE ssk_std_oid = std_oid AND ssk_end_date IS NULL)
  AND NOT EXISTS (FROM begun WHERE ssk_std_oid = std_oid AND ssk_end_date >= DATE '2021-06-01')
"""


def home_school_conflicts(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Find active students missing a current enrollment or membership at their home school."""
    tables = read_tables(
        spark, extract, ["student", "student_school", "student_enrollment"]
    )
    return find_home_school_conflicts(*tables.values(), settings.as_of)


HOME_SCHOOL_CONFLICTS_SQL = f"""
FROM (
    SELECT std_oid, std_skl_oid,
           coalesce((SELECT arg_max(lower(rtrim(enr_type, ' ')), (enr_date, enr_oid)) = 'e'
                     FROM student_enrollment
                     WHERE enr_std_oid = std_oid AND enr_skl_oid = std_skl_oid
                       AND enr_date <= DATE '2021-06-01'
                       AND lower(rtrim(enr_type, ' ')) IN ('e', 'w')), false) AS enrolled,
           EXISTS (FROM student_school
                   WHERE ssk_std_oid = std_oid AND ssk_skl_oid = std_skl_oid
                     AND ssk_start_date <= DATE '2021-06-01'
                     AND coalesce(ssk_end_date >= DATE '2021-06-01', true)) AS member
    FROM student WHERE {sql.IS_ACTIVE})
WHERE NOT (enrolled AND member)
"""
