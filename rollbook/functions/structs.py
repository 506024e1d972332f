"""Column expressions for comparing row structs and hashing rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, sha2, to_json, unhex, when
from pyspark.sql.types import AtomicType, BinaryType, StructField, StructType

from rollbook.functions.names import as_column


def differing_fields(a: Column, b: Column, fields: Iterable[str]) -> Column:
    """Compare two structs null-safely and list the differing `fields` in order, comma-separated."""
    return concat_ws(
        ",", *(when(~a[name].eqNullSafe(b[name]), name) for name in fields)
    )


def row_digest(schema: StructType) -> Column:
    """Compute a SHA-256 row hash that distinguishes nulls, empty values and column positions."""

    def serialize_field(field: StructField) -> Column:
        value = as_column(field.name)
        if isinstance(field.dataType, BinaryType):
            return F.hex(value)
        if isinstance(field.dataType, AtomicType):
            return value.cast("string")
        return to_json(array(value))

    return unhex(sha2(to_json(array(*map(serialize_field, schema))), 256))
