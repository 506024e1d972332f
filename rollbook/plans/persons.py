"""Change tracking and entity resolution plans for person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.frames import union_all
from rollbook.models.match_accuracy import compare_with_reviews
from rollbook.models.person_matching import propose_duplicates
from rollbook.operators.changes import net_changes, version_history
from rollbook.operators.joins import lookup_join
from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import Extract, read_table, read_tables, create_temp_store
from rollbook.students.merges import remap_to_survivors, trace_merges
from rollbook.students.persons import (
    cluster_duplicates,
    find_survivors,
    match_display_names,
)
from rollbook.students.tables import PERSON_CHANGES, REFERENCES

TRACKED_COLUMNS = ("psn_legal_last", "psn_email_01", "psn_status_canada")


def person_refresh_diff(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return the persons added, removed or updated by the change log, with the changed columns."""
    person, changes = read_tables(spark, extract, ["person", "person_change"]).values()
    diff_df = net_changes(person, changes, PERSON_CHANGES)
    return diff_df.select("psn_oid", "change", "changed_columns")


PERSON_REFRESH_DIFF_SQL = f"""
WITH {sql.CURRENT_PERSON_CTES},
cells AS (
    UNPIVOT (SELECT DISTINCT 'old' AS side, psn_oid AS person, COLUMNS('^psn_')::VARCHAR FROM person
             UNION ALL SELECT 'new', psn_oid, COLUMNS('^psn_')::VARCHAR FROM person_now)
    ON COLUMNS('^psn_') INTO NAME column_name VALUE value
),
differences AS (
    SELECT person, column_name, any_value(side) AS side
    FROM (FROM cells QUALIFY count(*) OVER (PARTITION BY person, column_name, value) = 1)
    GROUP BY ALL
)
SELECT person AS psn_oid,
       CASE any_value(side) FILTER (column_name = 'psn_oid')
            WHEN 'new' THEN 'added' WHEN 'old' THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed'
            THEN string_agg(column_name, ',' ORDER BY ordinal_position) END AS changed_columns
FROM differences
JOIN (SELECT DISTINCT column_name, ordinal_position FROM information_schema.columns
      WHERE table_name = 'person') USING (column_name)
GROUP BY person
"""


def person_version_history(spark: SparkSession, extract: Extract) -> DataFrame:
    """Write the SCD Type 2 history of each person's legal surname, email and residency status."""
    person, changes = read_tables(spark, extract, ["person", "person_change"]).values()
    store = create_temp_store(spark)
    history = version_history(person, changes, PERSON_CHANGES, TRACKED_COLUMNS)
    return store.read(store.write_table("person_history", history))


PERSON_VERSION_HISTORY_SQL = """
WITH events AS (
    SELECT psn_oid, NULL AS chg_seq, NULL AS chg_time,
           [psn_legal_last, psn_email_01, psn_status_canada] AS state FROM person
    UNION
    SELECT psn_oid, chg_seq, chg_time,
           if(chg_op = 'D', NULL, [psn_legal_last, psn_email_01, psn_status_canada])
    FROM person_change
),
turns AS (
    SELECT *, lead(chg_time) OVER (PARTITION BY psn_oid ORDER BY chg_seq NULLS FIRST) AS valid_to
    FROM (FROM events QUALIFY state IS DISTINCT FROM
              lag(state) OVER (PARTITION BY psn_oid ORDER BY chg_seq NULLS FIRST))
)
SELECT psn_oid,
       row_number() OVER (PARTITION BY psn_oid ORDER BY chg_seq NULLS FIRST)::INT AS version,
       state[1] AS psn_legal_last, state[2] AS psn_email_01, state[3] AS psn_status_canada,
       chg_time AS valid_from, valid_to
FROM turns WHERE state IS NOT NULL
"""


def display_name_matches(spark: SparkSession, extract: Extract) -> DataFrame:
    """Match student display names against all person names, case-insensitively."""
    return match_display_names(**read_tables(spark, extract, ["student", "person"]))


DISPLAY_NAME_MATCHES_SQL = """
SELECT std_oid, std_name_view, count(DISTINCT psn_oid) AS n_matches, min(psn_oid) AS first_psn_oid,
       coalesce(bool_or(psn_oid = std_psn_oid), false) AS own_person_matches
FROM student LEFT JOIN person
  ON lower(rtrim(std_name_view, ' ')) = lower(rtrim(psn_name_last || ', ' || psn_name_first, ' '))
GROUP BY ALL
"""


def resolve_merged_persons(spark: SparkSession, extract: Extract) -> DataFrame:
    """Resolve each merged person to the surviving record."""
    return find_survivors(read_table(spark, extract, "person"))


RESOLVE_MERGED_PERSONS_SQL = """
WITH RECURSIVE
merged AS (SELECT DISTINCT psn_oid, psn_merged_oid FROM person WHERE psn_merged_oid IS NOT NULL),
paths AS (
    SELECT psn_oid, psn_merged_oid AS last_oid, 1 AS hops FROM merged
    WHERE psn_merged_oid NOT IN (SELECT psn_oid FROM merged)
    UNION ALL
    SELECT merged.psn_oid, last_oid, hops + 1
    FROM merged JOIN paths ON merged.psn_merged_oid = paths.psn_oid
)
SELECT merged.psn_oid,
       CASE WHEN last_oid IS NULL THEN 'loop' WHEN survivor.psn_oid IS NULL THEN 'dangling'
            ELSE 'resolved' END AS outcome,
       survivor.psn_oid AS survivor_oid, CASE WHEN outcome = 'resolved' THEN hops END AS hops
FROM merged LEFT JOIN paths USING (psn_oid)
LEFT JOIN (SELECT DISTINCT psn_oid FROM person) survivor ON survivor.psn_oid = last_oid
"""


def apply_person_merges(spark: SparkSession, extract: Extract) -> DataFrame:
    """Write students and contacts remapped to surviving persons, and return the key mappings."""
    tables = read_tables(
        spark, extract, ["person", "person_review", *REFERENCES["person"]]
    )
    merges = trace_merges(tables["person"], tables["person_review"])
    store = create_temp_store(spark)
    key_mappings = []
    for table, foreign_key in REFERENCES["person"].items():
        source_df = tables[table]
        remapped_df = store.read(
            store.write_table(table, remap_to_survivors(source_df, foreign_key, merges))
        )
        old_keys_df, new_keys_df = (
            df.select(df.columns[0], foreign_key).toDF("row_key", alias).distinct()
            for df, alias in ((source_df, "old_psn_oid"), (remapped_df, "new_psn_oid"))
        )
        table_name = lit(table.upper()).alias("table_name")
        key_mappings.append(
            old_keys_df.join(new_keys_df, "row_key").select(table_name, "*")
        )
    person_details = tables["person"].select(
        "psn_oid", col("psn_legal_last").alias("legal_surname"), "psn_email_01"
    )
    return (
        union_all(key_mappings)
        .transform(lookup_join, merges.drop("survivor_oid"), {"old_psn_oid": "psn_oid"})
        .transform(lookup_join, person_details.distinct(), {"new_psn_oid": "psn_oid"})
        .fillna({"outcome": "no_person"})
    )


APPLY_PERSON_MERGES_SQL = """
WITH RECURSIVE
persons AS (
    SELECT DISTINCT psn_oid, psn_legal_last, psn_email_01,
           coalesce((SELECT arg_max(rvw_other_oid, rvw_id) FROM person_review
                     WHERE rvw_psn_oid = psn_oid AND rvw_same_ind AND rvw_other_oid IS NOT NULL),
                    psn_merged_oid) AS successor
    FROM person
),
paths AS (
    SELECT psn_oid AS first_oid, psn_oid AS last_oid FROM persons WHERE successor IS NULL
    UNION ALL
    SELECT psn_oid, NULL FROM persons WHERE successor NOT IN (SELECT psn_oid FROM persons)
),
ends AS (
    FROM paths UNION ALL SELECT psn_oid, last_oid FROM persons JOIN ends ON successor = first_oid
),
refs(table_name, row_key, old_psn_oid) AS (
    SELECT 'STUDENT', std_oid, std_psn_oid FROM student
    UNION SELECT 'STUDENT_CONTACT', ctj_oid, ctj_psn_oid FROM student_contact
)
SELECT refs.*, coalesce(last_oid, old_psn_oid) AS new_psn_oid,
       CASE WHEN psn_oid IS NULL THEN 'no_person' WHEN first_oid IS NULL THEN 'loop'
            WHEN last_oid IS NULL THEN 'dangling' WHEN last_oid = first_oid THEN 'unchanged'
            ELSE 'repointed' END AS outcome,
       psn_legal_last AS legal_surname, psn_email_01
FROM refs LEFT JOIN ends ON first_oid = old_psn_oid
LEFT JOIN persons ON psn_oid = coalesce(last_oid, old_psn_oid)
"""


def duplicate_person_clusters(spark: SparkSession, extract: Extract) -> DataFrame:
    """Group duplicate person records into clusters."""
    return cluster_duplicates(read_table(spark, extract, "person"))


DUPLICATE_PERSON_CLUSTERS_SQL = """
WITH RECURSIVE
folded AS (
    SELECT DISTINCT psn_oid, psn_dob, nullif(lower(rtrim(psn_email_01, ' ')), '') AS email,
           nullif(lower(rtrim(psn_name_last, ' ')), '') AS surname,
           nullif(lower(rtrim(psn_name_first, ' ')), '') AS given_name
    FROM person
),
matches AS (
    SELECT a.psn_oid AS a, b.psn_oid AS b FROM folded a JOIN folded b USING (psn_dob)
    WHERE a.email = b.email OR (a.surname = b.surname AND a.given_name = b.given_name)
),
reached AS (
    SELECT a, b FROM matches
    UNION SELECT reached.a, matches.b FROM reached JOIN matches ON matches.a = reached.b
)
SELECT a AS psn_oid, min(b) AS cluster_id, count(*) AS n_persons
FROM reached GROUP BY a HAVING count(*) > 1
"""


def match_similar_persons(spark: SparkSession, extract: Extract) -> DataFrame:
    """Find likely duplicates among unmerged persons for manual review."""
    return propose_duplicates(read_table(spark, extract, "person"))


def duplicate_proposal_accuracy(spark: SparkSession, extract: Extract) -> DataFrame:
    """Evaluate scored pairs against manual reviews, which are held out from the model."""
    person, reviews = read_tables(spark, extract, ["person", "person_review"]).values()
    return compare_with_reviews(propose_duplicates(person, min_probability=0), reviews)
