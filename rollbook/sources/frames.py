"""Source backed by caller-provided DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rollbook.sources.base import Source


class FrameSource(Source):
    """DataFrames keyed by table name, so the loader can replicate anything Spark can read."""

    def __init__(
        self, tables: Mapping[str, DataFrame] | None = None, **kwargs: DataFrame
    ) -> None:
        self.tables = {**(tables or {}), **kwargs}

    def table_names(self) -> list[str]:
        return list(self.tables)

    def _scan(self, name: str) -> DataFrame:
        return self.tables[name]
