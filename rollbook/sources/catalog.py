"""Source for tables registered in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.names import quote_identifier
from rollbook.sources.base import Source


class CatalogSource(Source):
    """The tables of one catalog database. Views are not replicated."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark = spark
        self._database = self.default_schema = database

    def table_names(self) -> list[str]:
        tables = self._spark.catalog.listTables(self._database)
        return [t.name for t in tables if not t.isTemporary and t.tableType != "VIEW"]

    def _scan(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._database}.{quote_identifier(name)}")
