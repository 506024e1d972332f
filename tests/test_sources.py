import os
import uuid
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import coalesce, inline, lit, spark_partition_id
from pyspark.sql.types import StructType

from rollbook.replication.validation import load_delimited
from rollbook.sources import (
    DatabaseSource,
    MissingTableError,
    ParquetSource,
    open_source,
    read_source,
)
from rollbook.sources.base import resolve_name
from rollbook.sources.delimited import RAW_RECORD, read_delimited, write_delimited
from rollbook.store.quarantine import REASONS, quarantine_table_name
from tests.helpers import multiset, rows

# Synthetic strings that readers and writers commonly corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    " padded ",
    "it's",
    'a "quoted", text',
    '"',
    '""',
    'zero\0"\0',
    "back\\slash\\",
    "one\ntwo\r\nthree\rfour\n",
    "# no comment",
    "\tÉcole 霧谷 👍",
    "long" * 10_000,
]


@pytest.fixture
def awkward(frame):
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    records = [
        (
            f"k'{n % 5}",
            text,
            date(2021, 6, 1 + n),
            timestamp,
            Decimal("0.5000"),
            n % 2 == 0,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = "K string, NOTE string, D date, T timestamp_ntz, SHARE decimal(5,4), FLAG boolean"
    return frame(schema, *records, records[0], (None,) * 6)


@pytest.fixture
def database(spark) -> str:
    """Return the JDBC URL of an embedded, in-memory Derby database."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_resolve_name_ignores_case_and_trailing_spaces_unless_ambiguous():
    assert resolve_name("person ", ["PERSON", "school"]) == "PERSON"
    assert resolve_name("Person", ["PERSON", "Person"]) == "Person"
    with pytest.raises(ValueError, match="could be any"):
        resolve_name("person", ["PERSON", "Person"])
    with pytest.raises(MissingTableError):
        resolve_name(" person", ["person"])


def test_parquet_source(spark, small_extract, tmp_path):
    assert read_source(spark, small_extract, "SCHOOL ").columns[0] == "skl_oid"
    assert ParquetSource(spark, small_extract).only(
        ["Person", "other"]
    ).table_names() == ["person"]
    with pytest.raises(FileNotFoundError):
        ParquetSource(spark, str(tmp_path / "mistyped"))


def test_catalog_source_excludes_views(spark):
    spark.sql("CREATE DATABASE sis")
    spark.range(3).write.saveAsTable("sis.pupil")
    spark.sql("CREATE VIEW sis.pupil_view AS SELECT * FROM sis.pupil")
    source = open_source(spark, "catalog:sis")
    assert source.table_names() == ["pupil"]
    assert source.read("PUPIL").count() == 3


@pytest.mark.parametrize("slices", [1, 3, 50])
def test_partitioned_jdbc_read_returns_each_row_once(spark, database, awkward, slices):
    # Spark cannot write a null to a Derby VARCHAR column, so the null key is set in SQL.
    filled_df = awkward.withColumn("K", coalesce("K", lit("none")))
    filled_df.write.option("createTableColumnTypes", "K VARCHAR(9)").jdbc(
        database, "NOTES"
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(database)
    connection.createStatement().execute("ALTER TABLE NOTES ALTER COLUMN K NULL")
    connection.createStatement().execute("UPDATE NOTES SET K = NULL WHERE K = 'none'")
    connection.createStatement().execute(
        "CREATE VIEW NOTES_VIEW AS SELECT K FROM NOTES"
    )
    connection.close()

    source = DatabaseSource(spark, database, slices=slices)
    assert source.table_names() == ["NOTES"]
    df = source.read("notes")
    assert df.dtypes == awkward.dtypes
    assert rows(df) == rows(awkward)


def test_jdbc_partitions_are_balanced_with_skewed_keys(spark, database):
    skewed_df = spark.range(400).selectExpr(
        "DATE'2021-06-01' AS D", "id * id * id AS N"
    )
    skewed_df.write.jdbc(database, "T")
    source = DatabaseSource(spark, database, slices=4, slice_columns={"t": "n"})
    partition_sizes = source.read("t").groupBy(spark_partition_id()).count()
    assert [row["count"] for row in partition_sizes.collect()] == [100] * 4


def test_database_source_resolves_tables_across_schemas(spark, database):
    spark.range(1).write.jdbc(database, "DBO.T")
    spark.range(2).write.jdbc(database, "TMP.T")
    source = DatabaseSource(spark, database)
    assert [source.read(name).count() for name in ("t", "dbo.t", "tmp.t")] == [1, 1, 2]


def test_standard_sql_queries_run_on_duckdb(spark, monkeypatch):
    with duckdb.connect() as connection:
        connection.execute("CREATE SCHEMA tmp")
        connection.execute("CREATE TABLE pupil AS SELECT range AS id FROM range(100)")
        connection.execute("CREATE TABLE tmp.pupil (id INT)")
        connection.execute("CREATE VIEW pupils AS FROM pupil")
        source = DatabaseSource(spark, "jdbc:other:", slices=4, default_schema="MAIN")
        monkeypatch.setattr(
            source, "_ask", lambda query: connection.execute(query).fetchall()
        )
        assert sorted(source.table_names()) == ["pupil", "tmp.pupil"]
        assert source._find_cuts("pupil", spark.range(0).schema["id"]) == [24, 49, 74]


def test_database_source_reads_empty_table(spark, database):
    spark.range(0).write.jdbc(database, "T")
    assert read_source(spark, database, "t").count() == 0
    assert DatabaseSource(spark, database, schema="other").table_names() == []


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_delimited_files_round_trip(store, awkward, tmp_path, delimiter):
    write_delimited(awkward.repartition(2), str(tmp_path / "files"), delimiter)
    load_delimited(
        store, "notes", str(tmp_path / "files"), awkward.schema, delimiter=delimiter
    )
    assert rows(store.read("notes")) == rows(awkward)
    assert store.read(quarantine_table_name("notes")).count() == 0


def test_malformed_records_are_quarantined_with_raw_values(store, tmp_path):
    # Synthetic data: one valid record and three malformed ones.
    lines = [
        "id,day,n",
        "a,2021-06-01,1",
        "b,unknown,one",
        "c,2021-06-01",
        "d,,4,extra",
    ]
    (tmp_path / "extract.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    schema = StructType.fromDDL("id string, day date, n int")
    load_delimited(store, "t", str(tmp_path / "extract.csv"), schema, line_end="\r\n")

    assert rows(store.read("t")) == multiset(("a", date(2021, 6, 1), 1))
    quarantine = store.read(quarantine_table_name("t"))
    failures = quarantine.select(
        f"{RAW_RECORD}.id", f"{RAW_RECORD}.day", inline(REASONS)
    )
    assert rows(failures) == multiset(
        ("b", "unknown", "day", "unreadable"),
        ("b", "unknown", "n", "unreadable"),
        ("c", "2021-06-01", None, "wrong_field_count"),
        ("d", None, None, "wrong_field_count"),
    )


def test_read_delimited_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("b,a\n1,2\n")
    records = read_delimited(spark, str(tmp_path), StructType.fromDDL("a int, b int"))
    with pytest.raises(Py4JJavaError, match="header"):
        records.collect()
