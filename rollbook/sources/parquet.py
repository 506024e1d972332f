"""Source for Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.files import Folder
from rollbook.sources.base import Source

_SUFFIX = ".parquet"


class ParquetSource(Source):
    """A directory containing one `<table>.parquet` file or subdirectory per table.

    Tables outside the default schema are named `<schema>.<table>.parquet`. The directory is listed
    once, when the source is opened.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no folder {self._folder.location}.")
        self._names = [
            n.removesuffix(_SUFFIX) for n in self._folder.names() if n.endswith(_SUFFIX)
        ]

    def table_names(self) -> list[str]:
        return self._names

    def _scan(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._folder.url(name + _SUFFIX))
