"""Plans for store initialization, load modes and refresh cadences."""

import re
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from rollbook.frames import create_local_dataframe
from rollbook.functions.text import strip_collation
from rollbook.plans import sql_parts as sql
from rollbook.plans.extract import (
    Extract,
    read_table,
    create_registered_loader,
    create_temp_loader,
)
from rollbook.quality.profiles import column_totals, count_rows, profile_each_table
from rollbook.replication.registry import (
    REGISTRY_TABLE,
    StoreExistsError,
    init_store,
    list_registered_tables,
    build_table_lists,
)
from rollbook.replication.replica import read_replicas
from rollbook.scratch import create_scratch_dir

TABLE_LIST = "school,district_school_year_context,person,,Student_Enrollment,PERSON,"
GROUPS = {
    "reporting": ["student", "student_school", "student_attendance", "student_contact"]
}


def set_up_store(spark: SparkSession, extract: Extract) -> DataFrame:
    """Initialize a store, attempt a duplicate init, then overwrite it and return its registry."""
    location = create_scratch_dir(spark, "store")
    registry_df = read_table(spark, extract, REGISTRY_TABLE)
    init_store(spark, location, registry_df)
    with suppress(StoreExistsError):
        init_store(spark, location, registry_df)
    return init_store(spark, location, registry_df, overwrite=True).read(REGISTRY_TABLE)


SET_UP_STORE_SQL = (
    "SELECT id, table_name, half, hourly, daily FROM replication_registry"
)


def load_full(spark: SparkSession, extract: Extract) -> DataFrame:
    """Replicate every registered table and report the size of each replica."""
    report = create_registered_loader(spark, extract, count_values=True).load("FULL")
    return report.select("table_name", "status", "n_rows", "n_columns", "n_values")


LOAD_FULL_SQL = f"""
WITH {sql.REPLICAS}, {sql.REGISTERED}
SELECT table_name, {sql.LOAD_STATUS_EXPR} AS status, n_rows, n_columns, n_values
FROM registered LEFT JOIN replicas USING (table_name)
"""


def load_schema_only(spark: SparkSession, extract: Extract) -> DataFrame:
    """Create an empty replica of every registered table and list the resulting columns."""
    loader = create_registered_loader(spark, extract)
    loader.load("init")
    replicas = read_replicas(loader.store)
    columns = [
        (table, position, field.name, _type_family(field.dataType))
        for table, replica in replicas.items()
        for position, field in enumerate(replica.schema, start=1)
    ]
    schema = "table_name string, position int, source_column string, data_type string"
    if not replicas:
        return create_local_dataframe(spark, [], f"{schema}, n_rows bigint")
    return create_local_dataframe(spark, columns, schema).join(
        count_rows(replicas), "table_name"
    )


def _type_family(data_type: DataType) -> str:
    """Return the base type name, without collation, precision or time zone suffix."""
    return re.match("[a-z]+", data_type.simpleString())[0]


LOAD_SCHEMA_ONLY_SQL = f"""
WITH {sql.REPLICAS}, {sql.REGISTERED}
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY position)::INT AS position,
       source_column,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(data_type, '(', 1)) END AS data_type,
       0::BIGINT AS n_rows
FROM planned JOIN registered USING (table_name) WHERE kept
"""


def load_top_ten(spark: SparkSession, extract: Extract) -> DataFrame:
    """Load up to ten rows of every registered table and list the stored keys."""
    loader = create_registered_loader(spark, extract)
    loader.load("TOP10")
    replicas = read_replicas(loader.store)
    if not replicas:
        schema = "table_name string, row_no int, row_key string, n_columns int"
        return create_local_dataframe(spark, [], schema)
    keys_df = profile_each_table(
        replicas,
        lambda df: df.select(
            strip_collation(df.columns[0]).alias("row_key"),
            lit(len(df.columns)).alias("n_columns"),
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy("row_key")
    )
    return keys_df.select(
        "table_name", row_number.alias("row_no"), "row_key", "n_columns"
    )


def load_named_tables(
    spark: SparkSession, extract: Extract, tables: str = TABLE_LIST
) -> DataFrame:
    """Replicate a comma-separated list of tables, reporting any missing from the source."""
    report = create_temp_loader(spark, extract, count_values=True).load(tables)
    return report.select("table_name", "status", "n_rows", "n_columns", "n_values")


LOAD_NAMED_TABLES_SQL = f"""
WITH {sql.REPLICAS},
named AS (SELECT DISTINCT upper(unnest(string_split('{TABLE_LIST}', ','))) AS table_name)
SELECT table_name, {sql.LOAD_STATUS_EXPR} AS status, n_rows, n_columns, n_values
FROM named LEFT JOIN replicas USING (table_name) WHERE table_name <> ''
"""


def load_table_group(spark: SparkSession, extract: Extract) -> DataFrame:
    """Load the reporting table group and return row, non-null and character counts per column."""
    loader = create_temp_loader(spark, extract, groups=GROUPS)
    loader.load("Reporting")
    totals = profile_each_table(
        read_replicas(loader.store), partial(column_totals, with_lengths=True)
    )
    return totals.drop("position").withColumnRenamed("column_name", "source_column")


LOAD_TABLE_GROUP_SQL = f"""
WITH {sql.REPLICAS}
SELECT table_name, source_column, n_rows, n_filled, n_chars
FROM planned WHERE kept AND lower(table_name) IN {tuple(GROUPS["reporting"])}
"""


def refresh_hourly(spark: SparkSession, extract: Extract) -> DataFrame:
    """Refresh empty replicas at the default cadence and return each table's status and row count."""
    loader = create_registered_loader(spark, extract)
    loader.load("init")
    report = loader.refresh_cadence()
    table_names = [
        (name,) for name in list_registered_tables(loader.store.read(REGISTRY_TABLE))
    ]
    statuses = (
        create_local_dataframe(spark, table_names, "table_name string")
        .join(report.select("table_name", "status"), "table_name", "left")
        .fillna({"status": "not_due"})
    )
    if replicas := read_replicas(loader.store):
        return statuses.join(count_rows(replicas), "table_name", "left")
    return statuses.withColumn("n_rows", lit(None).cast("long"))


REFRESH_HOURLY_SQL = f"""
WITH {sql.REPLICAS}, {sql.REGISTERED}
SELECT table_name, CASE WHEN hourly THEN {sql.LOAD_STATUS_EXPR} ELSE 'not_due' END AS status,
       n_rows * hourly::INT AS n_rows
FROM registered LEFT JOIN replicas USING (table_name)
"""


def refresh_daily(spark: SparkSession, extract: Extract) -> DataFrame:
    """Run the daily refresh twice on one store to simulate two days, and report the second run."""
    loader = create_registered_loader(spark, extract)
    loader.refresh_cadence("daily")
    report = loader.refresh_cadence("daily")
    return report.select("table_name", "list_no", "status", "n_rows", "n_columns")


REFRESH_DAILY_SQL = f"""
WITH {sql.REPLICAS}, {sql.REGISTERED}
SELECT table_name, row_number() OVER (ORDER BY table_name)::INT AS list_no,
       {sql.LOAD_STATUS_EXPR} AS status, n_rows, n_columns
FROM registered LEFT JOIN replicas USING (table_name) WHERE daily
"""


def cadence_work_lists(spark: SparkSession, extract: Extract) -> DataFrame:
    """Return the list of tables to load for each refresh cadence."""
    return build_table_lists(read_table(spark, extract, REGISTRY_TABLE))


CADENCE_WORK_LISTS_SQL = """
SELECT cadence,
       coalesce(string_agg(upper(table_name), ',' ORDER BY upper(table_name)), '') AS table_list,
       count(table_name) AS n_listed,
       count(DISTINCT nullif(lower(rtrim(table_name, ' ')), '')) AS n_tables
FROM (VALUES ('half'), ('hourly'), ('daily')) cadences(cadence)
LEFT JOIN replication_registry
       ON CASE cadence WHEN 'half' THEN half WHEN 'hourly' THEN hourly ELSE daily END
GROUP BY cadence
"""
