"""Schema and reshaping transformations that preserve existing values and require no shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.frames import select_columns
from rollbook.functions.names import KEY_MARKER, is_key_name, quote, string_literal
from rollbook.functions.times import timestamp_ntz_literal

# The only Spark collation that is case-insensitive, accent-sensitive and supports LIKE.
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE"
BINARY_COLLATION = "UTF8_BINARY"


def normalize_collation(
    df: DataFrame,
    collation: str = CASE_INSENSITIVE_COLLATION,
    key_marker: str = KEY_MARKER,
) -> DataFrame:
    """Apply `collation`, case-insensitive by default, to non-key string columns.

    Key columns are left unchanged because many keys differ only by case.
    """

    def apply_collation(field: StructField) -> StructField:
        if not isinstance(field.dataType, StringType) or is_key_name(
            field.name, key_marker
        ):
            return field
        return StructField(
            field.name, StringType(collation), field.nullable, field.metadata
        )

    return df.to(StructType([apply_collation(field) for field in df.schema]))


def add_placeholders(df: DataFrame, placeholders: StructType) -> DataFrame:
    """Add a typed null column for each placeholder field missing from `df`."""
    existing_names = {name.lower() for name in df.columns}
    missing = [
        field for field in placeholders if field.name.lower() not in existing_names
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def project_with_placeholders(
    df: DataFrame, columns: Sequence[str], placeholders: StructType
) -> DataFrame:
    """Select `columns` and append null placeholder columns for a later update to populate."""
    return add_placeholders(select_columns(df, columns), placeholders)


def add_load_timestamp(
    df: DataFrame, load_time: datetime | None = None, name: str = "timestamp"
) -> DataFrame:
    """Add the local extraction timestamp: `load_time` if given, otherwise the query start time."""
    return df.withColumn(
        name, timestamp_ntz_literal(load_time) if load_time else localtimestamp()
    )


def unpivot_non_null(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `keys`, `column_name` and a string `value`, skipping nulls."""
    names_sql = (
        f"cast(array({', '.join(map(string_literal, columns))}) AS array<string>)"
    )
    values_sql = ", ".join(f"cast({quote(name)} AS string)" for name in columns)
    quoted_keys = [quote(key) for key in keys]
    return (
        df.selectExpr(
            *quoted_keys,
            f"posexplode(cast(array({values_sql}) AS array<string>)) AS (_pos, value)",
        )
        .where(col("value").isNotNull())
        .selectExpr(*quoted_keys, f"{names_sql}[_pos] AS column_name", "value")
    )
