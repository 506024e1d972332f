"""Data quality checks and profiling for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import Extract, read_dictionary, read_table, read_tables
from rollbook.quality.drift import compare_with_dictionary, find_untracked_changes
from rollbook.quality.estimates import (
    compute_key_ranges,
    estimate_cardinality,
    estimate_lag_percentiles,
    find_frequent_values,
)
from rollbook.quality.keys import check_key_uniqueness, find_orphan_keys
from rollbook.quality.profiles import find_spelling_variants, profile_text
from rollbook.students.tables import REFERENCES

HAND_TYPED_COLUMNS = {
    "person": ["psn_name_last", "psn_status_canada"],
    "student": ["std_enrollment_status"],
    "student_enrollment": ["enr_arrival_status"],
    "student_attendance": ["att_reason_code"],
}
JOIN_COLUMNS = {
    "student_attendance": ["att_skl_oid", "att_std_oid"],
    "student_enrollment": ["enr_skl_oid"],
    "student_school": ["ssk_skl_oid"],
    "person": ["psn_email_01"],
    "person_change": ["psn_oid"],
}


def dictionary_drift(spark: SparkSession, extract: Extract) -> DataFrame:
    """Report schema drift from the data dictionary, including data that a load would skip."""
    return compare_with_dictionary(
        read_tables(spark, extract), read_dictionary(spark, extract)
    )


DICTIONARY_DRIFT_SQL = f"""
WITH {sql.SOURCE_COLUMNS}, {sql.CONFIGS}
SELECT table_name, source_column AS column_name,
       CASE WHEN position IS NULL THEN 'not_in_source' WHEN active IS NULL THEN 'undescribed'
            WHEN active THEN 'active' ELSE 'inactive' END AS state,
       n_filled
FROM source_columns
FULL JOIN (SELECT table_name, source_column, bool_or(active) AS active
           FROM configs WHERE source_column <> '' AND table_name IN ({sql.SOURCE_NAMES})
           GROUP BY ALL) USING (table_name, source_column)
"""


def profile_text_columns(spark: SparkSession, extract: Extract) -> DataFrame:
    """Profile each string column: null, blank, padded and non-ASCII counts, and maximum length."""
    return profile_text(read_tables(spark, extract))


PROFILE_TEXT_COLUMNS_SQL = f"""
WITH {sql.SOURCE_COLUMNS}
SELECT table_name, source_column AS column_name, n_rows, n_rows - count(value) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS n_padded,
       count(*) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS n_non_ascii,
       max(length(value))::INT AS max_length
FROM source_columns LEFT JOIN cells USING (table_name, source_column)
WHERE data_type = 'VARCHAR' GROUP BY table_name, source_column, n_rows
"""


def orphan_references(spark: SparkSession, extract: Extract) -> DataFrame:
    """Find foreign keys that reference missing students, schools or persons."""
    return find_orphan_keys(read_tables(spark, extract), REFERENCES)


ORPHAN_REFERENCES_SQL = "UNION ALL".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS missing_key, '{target.upper()}' AS target_table,
           count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM {table})
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {target}) GROUP BY {column}
    """
    for target, foreign_keys in REFERENCES.items()
    for table, column in foreign_keys.items()
)


def key_integrity(spark: SparkSession, extract: Extract) -> DataFrame:
    """Count duplicate keys and case-insensitive key collisions in each table."""
    return check_key_uniqueness(read_tables(spark, extract))


KEY_INTEGRITY_SQL = sql.build_union_sql("""
SELECT '{TABLE}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS n_keys,
       count(*) FILTER (copies > 1) AS n_repeated_keys, coalesce(max(copies), 0) AS max_copies,
       count(DISTINCT folded) AS n_keys_ignoring_case,
       count(*) FILTER (spellings > 1) AS n_colliding_keys
FROM (SELECT count(*) AS copies, lower(rtrim(key, ' ')) AS folded,
             count(*) OVER (PARTITION BY lower(rtrim(key, ' '))) AS spellings
      FROM (SELECT #1 AS key FROM {table}) GROUP BY key)
""")


def spelling_variants(spark: SparkSession, extract: Extract) -> DataFrame:
    """Find variants that are equal under the store's collation, with the most frequent spelling."""
    tables = read_tables(spark, extract, HAND_TYPED_COLUMNS)
    return find_spelling_variants(tables, HAND_TYPED_COLUMNS)


SPELLING_VARIANTS_SQL = f"""
WITH {sql.SOURCE_COLUMNS}
SELECT source_column AS column_name, lower(rtrim(value, ' ')) AS folded, count(*) AS n_spellings,
       sum(n)::BIGINT AS n_rows, first(value ORDER BY n DESC, value) AS usual_spelling
FROM (SELECT source_column, value, count(DISTINCT row_key) AS n FROM cells
      WHERE source_column IN {tuple(sum(HAND_TYPED_COLUMNS.values(), []))} GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""


def approx_column_cardinality(spark: SparkSession, extract: Extract) -> DataFrame:
    """Estimate the distinct count of each column in the widest and largest tables."""
    tables = read_tables(spark, extract, ["student", "person", "student_attendance"])
    return estimate_cardinality(tables)


def approx_entry_lag(spark: SparkSession, extract: Extract) -> DataFrame:
    """Estimate percentiles of attendance data entry lag for each school."""
    attendance = read_table(spark, extract, "student_attendance")
    return estimate_lag_percentiles(
        attendance, day="att_date", entered="att_last_modified", by="att_skl_oid"
    )


def balanced_key_ranges(
    spark: SparkSession, extract: Extract, n_ranges: int = 16
) -> DataFrame:
    """Split attendance keys into ranges of roughly equal size for partitioned extraction."""
    return compute_key_ranges(
        read_table(spark, extract, "student_attendance"), "att_oid", n_ranges
    )


def frequent_join_values(spark: SparkSession, extract: Extract) -> DataFrame:
    """Find skewed join keys: values that make up at least 1% of a join column."""
    return find_frequent_values(read_tables(spark, extract, JOIN_COLUMNS), JOIN_COLUMNS)


def silent_attendance_changes(spark: SparkSession, extract: Extract) -> DataFrame:
    """Find attendance rows deleted, or updated without a new timestamp, between two extracts."""
    tables = read_tables(
        spark, extract, ["student_attendance_later", "student_attendance"]
    )
    return find_untracked_changes(
        *tables.values(), key="att_oid", stamp="att_last_modified"
    )


SILENT_ATTENDANCE_CHANGES_SQL = """
WITH earlier AS (SELECT DISTINCT * FROM student_attendance),
later AS (SELECT DISTINCT * FROM student_attendance_later)
SELECT att_oid, 'removed' AS change, NULL AS changed_columns
FROM earlier ANTI JOIN later USING (att_oid)
UNION ALL
SELECT att_oid, 'changed', array_to_string(
    [name FOR name IN json_keys(was) IF (was ->> name) IS DISTINCT FROM (became ->> name)], ','
)
FROM (
    SELECT att_oid, to_json(earlier) AS was, to_json(later) AS became
    FROM earlier JOIN later USING (att_oid)
    WHERE earlier.att_last_modified IS NOT DISTINCT FROM later.att_last_modified
)
WHERE was::VARCHAR <> became::VARCHAR
"""
