"""Common table expressions (CTEs) shared by the plans' DuckDB queries."""

from collections.abc import Iterable

from rollbook.students.tables import SOURCE_TABLES


def build_union_sql(template: str, tables: Iterable[str] = SOURCE_TABLES) -> str:
    """Render `template` for each table, substituting {table} and {TABLE}, and union the queries."""
    return "\nUNION ALL\n".join(
        template.format(table=t, TABLE=t.upper()) for t in tables
    )


SOURCE_NAMES = ", ".join(f"'{table.upper()}'" for table in SOURCE_TABLES)

_ROW_COUNT_SQL = "SELECT '{TABLE}' AS table_name, count(*) AS n_rows FROM {table}"
_UNPIVOT_SQL = """
    SELECT '{TABLE}' AS table_name, * FROM (
        UNPIVOT (SELECT #1 AS row_key, COLUMNS(*)::VARCHAR FROM {table})
        ON COLUMNS(* EXCLUDE row_key) INTO NAME source_column VALUE value)"""

# cells: non-null source values, unpivoted as strings. source_columns: per-column statistics.
SOURCE_COLUMNS = f"""
cells AS ({build_union_sql(_UNPIVOT_SQL)}),
source_columns AS (
    SELECT table_name, position, source_column, data_type, n_rows,
           coalesce(n_filled, 0) AS n_filled,
           CASE WHEN data_type = 'VARCHAR' THEN coalesce(n_chars, 0)::BIGINT END AS n_chars
    FROM (SELECT DISTINCT upper(table_name) AS table_name, ordinal_position::INT AS position,
                 column_name AS source_column, data_type
          FROM information_schema.columns)
    JOIN ({build_union_sql(_ROW_COUNT_SQL)}) USING (table_name)
    LEFT JOIN (SELECT table_name, source_column, count(*) AS n_filled, sum(length(value)) AS n_chars
               FROM cells GROUP BY ALL) USING (table_name, source_column)
)"""

# configs: the join of the three data dictionary tables.
CONFIGS = """
configs AS (
    SELECT *, upper(rtrim(tbl_database_name, ' ')) AS table_name,
           lower(rtrim(fld_database_name, ' ')) AS source_column,
           fdd_user_name_short AS label,
           CASE WHEN label LIKE '%?' THEN 'IS_' || label[:-2]
                ELSE replace(label, ' ', '_') END AS clean_name,
           coalesce(fld_system_use_only_ind = 1 OR fdd_enabled_ind = 1, false) AS active,
           coalesce(active AND lower(rtrim(label, ' ')) NOT IN ('', 'id')
                    AND NOT regexp_matches(lower(label), '^field|oid'), false) AS renamable
    FROM data_table
    JOIN data_field ON fld_tbl_oid = tbl_oid
    LEFT JOIN data_field_config ON fdd_fld_oid = fld_oid
)"""

# planned: every source column, whether it is replicated, and its target name.
# replicas: row, column and non-null value counts for each replica.
REPLICAS = f"""{SOURCE_COLUMNS}, {CONFIGS},
wishes AS (
    SELECT s.*, coalesce(active, false) AS active,
           CASE WHEN NOT EXISTS (
               SELECT 1 FROM source_columns other
               WHERE other.table_name = s.table_name AND other.position <> s.position
                 AND lower(other.source_column) = lower(rtrim(wish, ' '))) THEN wish END AS wish
    FROM source_columns s
    LEFT JOIN (SELECT table_name, source_column, bool_or(active) AS active,
                      arg_min(clean_name, label) FILTER (renamable) AS wish
               FROM configs GROUP BY ALL) USING (table_name, source_column)
),
planned AS (
    SELECT *,
           position = 1 OR active OR NOT EXISTS (
               SELECT 1 FROM data_table
               WHERE upper(rtrim(tbl_database_name, ' ')) = table_name) AS kept,
           CASE WHEN position = min(position) OVER (
                         PARTITION BY table_name, lower(rtrim(wish, ' ')))
                THEN coalesce(wish, source_column) ELSE source_column END AS column_name
    FROM wishes
),
replicas AS (
    SELECT table_name, n_rows, count(*)::INT AS n_columns, sum(n_filled)::BIGINT AS n_values
    FROM planned WHERE kept GROUP BY ALL
)"""

# registered: each distinct table name in the registry, with its hourly and daily schedule flags.
REGISTERED = """
registered AS (
    SELECT upper(rtrim(r.table_name, ' ')) AS table_name,
           coalesce(bool_or(hourly), false) AS hourly, coalesce(bool_or(daily), false) AS daily
    FROM replication_registry r WHERE rtrim(r.table_name, ' ') <> '' GROUP BY 1
)"""

LOAD_STATUS_EXPR = "CASE WHEN n_rows IS NULL THEN 'missing' ELSE 'loaded' END"
IS_ACTIVE = "lower(rtrim(std_enrollment_status, ' ')) = 'active'"
HAS_ARRIVED = "lower(rtrim(ssk_arrival_status, ' ')) = 'arrived'"

# online: arrived memberships of online schools. flagged: students with one on the extract date.
ONLINE_MEMBERSHIPS_CTE = f"""
online AS (
    SELECT student_school.* FROM student_school JOIN school ON skl_oid = ssk_skl_oid
    WHERE {HAS_ARRIVED} AND contains(lower(skl_school_name), 'isidore')
),
flagged AS (
    SELECT DISTINCT ssk_std_oid AS std_oid, 1 AS isidore FROM online
    WHERE DATE '2021-06-01' BETWEEN ssk_start_date AND ssk_end_date
)"""

# candidates: active students' home-school enrollments this year. arrivals: the latest per student.
ARRIVAL_STATUS_CTES = f"""
candidates AS (
    SELECT DISTINCT std_oid, enr_oid, enr_date, enr_arrival_status AS arrival_status
    FROM student JOIN student_enrollment ON enr_std_oid = std_oid AND enr_skl_oid = std_skl_oid
    WHERE {IS_ACTIVE} AND enr_date >= DATE '2020-09-08'
),
arrivals AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY std_oid ORDER BY enr_date DESC, enr_oid DESC) = 1
)"""

# details: the person record and home school of each student who has both.
STUDENT_DETAILS_CTE = """
details AS (
    SELECT DISTINCT std_oid, person.*, skl_school_id
    FROM student JOIN person ON psn_oid = std_psn_oid JOIN school ON skl_oid = std_skl_oid
)"""

# last_changes: the latest change per person. person_now: the person table after all changes.
CURRENT_PERSON_CTES = """
last_changes AS (
    SELECT * FROM person_change
    QUALIFY row_number() OVER (PARTITION BY psn_oid ORDER BY chg_seq DESC) = 1
),
person_now AS (
    SELECT COLUMNS('^psn_'), chg_seq AS last_seq FROM last_changes WHERE chg_op <> 'D'
    UNION
    SELECT *, NULL FROM person ANTI JOIN last_changes USING (psn_oid)
)"""

# sessions: each school's days in session. absences: student days whose latest record is an absence.
SESSIONS_AND_ABSENCES_CTES = """
sessions AS (
    SELECT DISTINCT cal_skl_oid AS skl_oid, cal_date AS day FROM school_calendar
    WHERE cal_in_session_ind AND cal_date IS NOT NULL
),
absences AS (
    FROM student_attendance WHERE att_std_oid IS NOT NULL
    QUALIFY att_absent_ind AND 1 = row_number() OVER (
        PARTITION BY att_std_oid, att_date ORDER BY att_last_modified DESC NULLS LAST, att_oid DESC)
)"""
