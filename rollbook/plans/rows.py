"""Plans for filtering and numbering rows, and for exploding and aggregating lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from rollbook.operators.filters import filter_active_on, build_text_predicate
from rollbook.operators.lists import (
    normalize_list,
    aggregate_sorted_list,
    explode_list_column,
)
from rollbook.operators.ordering import number_rows
from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import EXTRACT_DAY, Extract, read_table

TEXT_TESTS = {
    "equal": ("std_enrollment_status", "=", "Active"),
    "not_equal": ("std_enrollment_status", "<>", "Active"),
    "ends_with": ("std_enrollment_status", "like", "%tive"),
    "contains": ("std_name_view", "like", "%É%"),
    "not_contains": ("std_alert_view", "not like", "%medical%"),
}


def filter_text_ignore_case(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return the students matching each case-insensitive predicate, with the matched value."""
    match_exprs = [
        when(
            build_text_predicate(*spec),
            struct(lit(name).alias("test"), col(spec[0]).alias("value")),
        )
        for name, spec in TEXT_TESTS.items()
    ]
    matches = inline(array_compact(array(*match_exprs)))
    student = read_table(spark, extract, "student")
    return student.select("std_oid", matches).select("test", "std_oid", "value")


FILTER_TEXT_IGNORE_CASE_SQL = f"""
SELECT 'equal' AS test, std_oid, std_enrollment_status AS value FROM student WHERE {sql.IS_ACTIVE}
UNION ALL
SELECT 'not_equal', std_oid, std_enrollment_status FROM student WHERE NOT {sql.IS_ACTIVE}
UNION ALL
SELECT 'ends_with', std_oid, std_enrollment_status FROM student
WHERE ends_with(lower(std_enrollment_status), 'tive')
UNION ALL
SELECT 'contains', std_oid, std_name_view FROM student WHERE contains(lower(std_name_view), 'é')
UNION ALL
SELECT 'not_contains', std_oid, std_alert_view FROM student
WHERE NOT contains(lower(std_alert_view), 'medical')
"""


def memberships_active_on(
    spark: SparkSession, extract: Extract, day: date | None = EXTRACT_DAY
) -> DataFrame:
    """Return the school memberships active on `day`."""
    memberships = read_table(spark, extract, "student_school")
    date_columns = ["ssk_start_date", "ssk_end_date"]
    return filter_active_on(memberships, *date_columns, day).select(
        "ssk_oid", "ssk_std_oid", "ssk_skl_oid", "ssk_arrival_status", *date_columns
    )


MEMBERSHIPS_ACTIVE_ON_SQL = """
SELECT ssk_oid, ssk_std_oid, ssk_skl_oid, ssk_arrival_status, ssk_start_date, ssk_end_date
FROM student_school WHERE DATE '2021-06-01' BETWEEN ssk_start_date AND ssk_end_date
"""


def number_rows_global(spark: SparkSession, extract: Extract) -> DataFrame:
    """Assign global row numbers to attendance records, ordered by date and key."""
    columns = ["att_oid", "att_std_oid", "att_date"]
    attendance = read_table(spark, extract, "student_attendance").select(columns)
    return number_rows(attendance, ["att_date", "att_oid"]).select("row_no", *columns)


NUMBER_ROWS_GLOBAL_SQL = """
SELECT row_number() OVER (ORDER BY att_date NULLS FIRST, att_oid) AS row_no,
       att_oid, att_std_oid, att_date
FROM student_attendance
"""


def number_rows_per_school(spark: SparkSession, extract: Extract) -> DataFrame:
    """Number attendance records within each school, most recently modified first."""
    columns = ["att_oid", "att_last_modified"]
    attendance = read_table(spark, extract, "student_attendance").select(
        "att_skl_oid", *columns
    )
    order_by = [desc("att_last_modified"), desc("att_oid")]
    numbered_df = number_rows(attendance, order_by, partition_by=["att_skl_oid"])
    return numbered_df.select("att_skl_oid", "row_no", *columns)


NUMBER_ROWS_PER_SCHOOL_SQL = """
SELECT att_skl_oid,
       row_number() OVER (PARTITION BY att_skl_oid
                          ORDER BY att_last_modified DESC NULLS LAST, att_oid DESC) AS row_no,
       att_oid, att_last_modified
FROM student_attendance
"""


def split_code_lists(spark: SparkSession, extract: Extract) -> DataFrame:
    """Explode each attendance record's `att_other_codes` list into one row per code."""
    attendance = read_table(spark, extract, "student_attendance")
    return explode_list_column(
        attendance.select("att_oid", "att_other_codes"), "att_other_codes"
    )


SPLIT_CODE_LISTS_SQL = """
SELECT att_oid, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS value
FROM (SELECT att_oid, string_split(regexp_replace(att_other_codes, ',$', ''), ',') AS items
      FROM student_attendance)
"""


def ordered_reason_lists(spark: SparkSession, extract: Extract) -> DataFrame:
    """Aggregate each student's attendance reason codes into a sorted list."""
    attendance = read_table(spark, extract, "student_attendance").dropna(
        subset="att_std_oid"
    )
    reason_lists = aggregate_sorted_list(
        attendance, "att_reason_code", by=["att_std_oid"]
    )
    return reason_lists.toDF("att_std_oid", "reasons", "n_reasons")


ORDERED_REASON_LISTS_SQL = """
SELECT att_std_oid, coalesce(string_agg(reason, ',' ORDER BY reason), '') AS reasons,
       count(reason) AS n_reasons
FROM (SELECT att_std_oid, upper(att_reason_code) AS reason FROM student_attendance)
WHERE att_std_oid IS NOT NULL GROUP BY att_std_oid
"""


def normalize_alert_lists(spark: SparkSession, extract: Extract) -> DataFrame:
    """Trim, uppercase, deduplicate and sort each student's manually entered alerts."""
    alerts = (
        read_table(spark, extract, "student")
        .select("std_oid", "std_alert_view")
        .dropna()
    )
    normalized_df = normalize_list(alerts, "std_alert_view")
    return normalized_df.toDF("std_oid", "alerts", "n_alerts", "n_repeats")


NORMALIZE_ALERT_LISTS_SQL = """
SELECT std_oid, coalesce(string_agg(DISTINCT alert, ',' ORDER BY alert), '') AS alerts,
       count(DISTINCT alert)::INT AS n_alerts,
       (count(alert) - count(DISTINCT alert))::INT AS n_repeats
FROM (SELECT std_oid, nullif(upper(trim(item, ' ')), '') AS alert
      FROM (SELECT std_oid, unnest(string_split(std_alert_view, ',')) AS item FROM student))
GROUP BY std_oid
"""
