"""Plans that apply the data dictionary and the store's collation to replicated tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.concurrency import for_each_table
from rollbook.operators.shape import unpivot_non_null
from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import (
    Extract,
    as_source,
    read_dictionary,
    read_student_tables,
    read_table,
    create_temp_loader,
    create_temp_store,
)
from rollbook.quality.profiles import (
    column_totals,
    profile_each_table,
    profile_collation,
)
from rollbook.replication.dictionary import resolve_dictionary
from rollbook.replication.loader import ALL_COLUMNS
from rollbook.replication.replica import convert_stored_collation, list_stored_columns
from rollbook.replication.validation import list_failures, validate_tables
from rollbook.students.custom_fields import read_custom_fields
from rollbook.students.sample import (
    compute_sample_coverage,
    sample_students,
    write_tables,
)
from rollbook.students.tables import SOURCE_TABLES, StudentTables

VALIDATED_TABLES = (
    "person",
    "student",
    "student_school",
    "student_enrollment",
    "student_attendance",
)


def dictionary_fields(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return the source tables' data dictionary fields, with cleaned labels and load flags."""
    fields = resolve_dictionary(read_dictionary(spark, extract), SOURCE_TABLES)
    return fields.drop("enabled", "required", "value_type", "max_length")


DICTIONARY_FIELDS_SQL = f"""
WITH {sql.CONFIGS}
SELECT fld_oid, fdd_oid, table_name, upper(source_column) AS field_name, label, clean_name,
       active, renamable
FROM configs WHERE table_name IN ({sql.SOURCE_NAMES})
"""


def replicate_person(spark: SparkSession, extract: Extract) -> DataFrame:
    """Replicate the person table and unpivot its non-null values, using dictionary column names."""
    loader = create_temp_loader(spark, extract)
    loader.load("person")
    replica = loader.store.read("person")
    value_columns = replica.columns[1:]
    return unpivot_non_null(
        replica.toDF("psn_oid", *value_columns), value_columns, keys=["psn_oid"]
    )


REPLICATE_PERSON_SQL = f"""
WITH {sql.REPLICAS}
SELECT row_key AS psn_oid, column_name, value
FROM cells JOIN planned USING (table_name, source_column)
WHERE table_name = 'PERSON' AND kept AND position > 1
"""


def rename_replica_columns(spark: SparkSession, extract: Extract) -> DataFrame:
    """Replicate all columns of the source tables and list each column's source and stored names."""
    loader = create_temp_loader(
        spark, extract, keep=dict.fromkeys(SOURCE_TABLES, [ALL_COLUMNS])
    )
    loader.load_tables(SOURCE_TABLES)
    totals = profile_each_table(
        {table: loader.store.read(table) for table in SOURCE_TABLES}, column_totals
    )
    join_keys = ["table_name", "position"]
    return list_stored_columns(loader.store).join(
        totals.select(*join_keys, "n_filled"), join_keys
    )


RENAME_REPLICA_COLUMNS_SQL = f"""
WITH {sql.REPLICAS}
SELECT table_name, position, source_column, column_name, n_filled FROM planned
"""


def convert_text_collation(spark: SparkSession, extract: Extract) -> DataFrame:
    """Write two tables unchanged, convert their collation twice, and profile the result."""
    store = create_temp_store(spark)

    def write_and_convert(table: str) -> DataFrame:
        store.write_table(table, read_table(spark, extract, table))
        convert_stored_collation(store, table)
        convert_stored_collation(store, table)
        return store.read(table)

    tables = ["person", "student_enrollment"]
    return profile_collation(for_each_table(spark, tables, write_and_convert))


CONVERT_TEXT_COLLATION_SQL = f"""
WITH {sql.SOURCE_COLUMNS},
text_columns AS (
    SELECT *, source_column NOT ILIKE '%oid%' AS ignores_case FROM source_columns
    WHERE data_type = 'VARCHAR' AND table_name IN ('PERSON', 'STUDENT_ENROLLMENT')
)
SELECT table_name, source_column AS column_name, ignores_case, count(value) AS n_filled,
       count(DISTINCT value) AS n_spellings,
       count(DISTINCT rtrim(if(ignores_case, lower(value), value), ' ')) AS n_distinct
FROM text_columns LEFT JOIN cells USING (table_name, source_column) GROUP BY ALL
"""


def validate_and_quarantine(spark: SparkSession, extract: Extract) -> DataFrame:
    """Validate five tables against the data dictionary and list why rows were quarantined."""
    store = create_temp_store(spark)
    source = as_source(spark, extract)
    dictionary = read_dictionary(spark, extract)
    validate_tables(source, store, dictionary, VALIDATED_TABLES)
    return list_failures(store, VALIDATED_TABLES)


_KEYS_OF_TABLE = "SELECT '{TABLE}' AS table_name, #1 AS row_key FROM {table}"
VALIDATE_AND_QUARANTINE_SQL = f"""
WITH {sql.SOURCE_COLUMNS}, {sql.CONFIGS},
rules AS (
    SELECT table_name, source_column, data_type, bool_or(fdd_required_ind = 1) AS required,
           min(fld_database_length) AS max_length
    FROM source_columns JOIN configs USING (table_name, source_column)
    WHERE lower(table_name) IN {VALIDATED_TABLES} GROUP BY ALL
)
SELECT table_name, row_key, source_column, 'required' AS rule
FROM ({sql.build_union_sql(_KEYS_OF_TABLE)})
JOIN (FROM rules WHERE required) USING (table_name)
LEFT JOIN cells USING (table_name, row_key, source_column)
WHERE coalesce(rtrim(value, ' '), '') = ''
UNION
SELECT table_name, row_key, source_column, 'too_long'
FROM cells JOIN rules USING (table_name, source_column)
WHERE data_type = 'VARCHAR' AND length(value) > max_length
"""


def typed_custom_fields(spark: SparkSession, extract: Extract) -> DataFrame:
    """Parse student custom fields into labelled, typed values."""
    student = read_table(spark, extract, "student")
    return read_custom_fields(student, read_dictionary(spark, extract))


TYPED_CUSTOM_FIELDS_SQL = rf"""
WITH {sql.SOURCE_COLUMNS}, {sql.CONFIGS},
custom AS (
    SELECT table_name, source_column, label, lower(rtrim(fdd_user_type, ' ')) AS kind FROM configs
    WHERE table_name = 'STUDENT' AND starts_with(source_column, 'std_field') AND fdd_enabled_ind = 1
    QUALIFY row_number() OVER (PARTITION BY source_column ORDER BY fdd_oid) = 1
)
SELECT row_key AS std_oid, source_column, label, value,
       CASE WHEN kind = 'date' AND regexp_full_match(text, '\d{{4}}-\d\d-\d\d') AND text >= '1900'
            THEN try_cast(text AS DATE) END AS date_value,
       CASE WHEN kind = 'number' AND regexp_full_match(text, '-?\d{{1,12}}(\.\d{{1,4}})?')
            THEN try_cast(text AS DECIMAL(16, 4)) END AS number_value,
       CASE WHEN kind = 'logical' AND text IN ('0', '1') THEN text = '1' END AS flag_value,
       CASE kind WHEN 'date' THEN date_value IS NOT NULL WHEN 'number' THEN number_value IS NOT NULL
                 WHEN 'logical' THEN flag_value IS NOT NULL ELSE true END AS valid
FROM (SELECT *, trim(value, ' ') AS text FROM cells) JOIN custom USING (table_name, source_column)
"""


def load_linked_sample(
    spark: SparkSession, extract: Extract, share: float = 0.1
) -> DataFrame:
    """Write a student sample (10% by default) to a temporary store and count rows per student."""
    tables = read_student_tables(spark, extract)
    store = create_temp_store(spark)
    write_tables(sample_students(tables, share), store)
    return compute_sample_coverage(tables.student, StudentTables.read(store.read))
