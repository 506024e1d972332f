"""Replication sources: a JDBC database, a directory of Parquet extracts or a Spark catalog."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.base import MissingTableError, Source
from rollbook.sources.catalog import CatalogSource
from rollbook.sources.database import DatabaseSource
from rollbook.sources.frames import FrameSource
from rollbook.sources.parquet import ParquetSource

__all__ = [
    "CatalogSource",
    "DatabaseSource",
    "FrameSource",
    "MissingTableError",
    "ParquetSource",
    "Source",
    "open_source",
    "read_source",
]


def open_source(spark: SparkSession, uri: str, **database_settings) -> Source:
    """Open the source at `uri`: `jdbc:<url>`, `catalog:<database>` or a Parquet directory.

    `database_settings` are passed to `DatabaseSource` and apply only to JDBC sources.
    """
    if uri.startswith("jdbc:"):
        return DatabaseSource(spark, uri, **database_settings)
    if uri.startswith("catalog:"):
        return CatalogSource(spark, uri.removeprefix("catalog:"))
    return ParquetSource(spark, uri)


def read_source(spark: SparkSession, uri: str, table: str) -> DataFrame:
    """Read one table from the source at `uri`, matching its name case-insensitively."""
    return open_source(spark, uri).read(table)
