"""Small helpers for building and projecting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from rollbook.functions.names import quote


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as table or column names.

    Using Arrow gives Spark exact size statistics and requires no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, which may contain dots, spaces and backticks."""
    return df.selectExpr(*map(quote, names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns, regardless of collation."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
