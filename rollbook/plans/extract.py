"""Shared helpers for plans: extract readers, temporary stores and the assumed extract date."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.concurrency import for_each_table
from rollbook.replication.dictionary import DataDictionary
from rollbook.replication.loader import Loader
from rollbook.replication.registry import REGISTRY_TABLE, init_store
from rollbook.scratch import create_scratch_dir
from rollbook.sources import Source, open_source
from rollbook.store import Store
from rollbook.students.rules import EnrichmentSettings
from rollbook.students.tables import SOURCE_TABLES, StudentTables

EXTRACT_TIME = datetime(2021, 6, 1)
EXTRACT_DAY = EXTRACT_TIME.date()
SETTINGS = EnrichmentSettings(as_of=EXTRACT_DAY)

# A plan's input: a Source, or a source location such as a directory path.
Extract = Source | str


def as_source(spark: SparkSession, extract: Extract) -> Source:
    return extract if isinstance(extract, Source) else open_source(spark, str(extract))


def read_table(spark: SparkSession, extract: Extract, table: str) -> DataFrame:
    return as_source(spark, extract).read(table)


def read_tables(
    spark: SparkSession, extract: Extract, tables: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    return for_each_table(spark, list(tables), as_source(spark, extract).read)


def read_student_tables(spark: SparkSession, extract: Extract) -> StudentTables:
    return StudentTables(**read_tables(spark, extract, StudentTables._fields))


def read_dictionary(spark: SparkSession, extract: Extract) -> DataDictionary:
    return DataDictionary.read(as_source(spark, extract))


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store scoped to the lifetime of the Spark application."""
    return Store(spark, create_scratch_dir(spark, "store"))


def create_temp_loader(spark: SparkSession, extract: Extract, **options) -> Loader:
    """Create a loader that replicates the extract's source tables into a temporary store."""
    source = as_source(spark, extract)
    dictionary = DataDictionary.read(source)
    return Loader(
        source.only(SOURCE_TABLES), create_temp_store(spark), dictionary, **options
    )


def create_registered_loader(
    spark: SparkSession, extract: Extract, **options
) -> Loader:
    """Create a loader whose temporary store is initialized with the extract's registry."""
    loader = create_temp_loader(spark, extract, **options)
    init_store(
        spark, loader.store.folder.location, read_table(spark, extract, REGISTRY_TABLE)
    )
    return loader
