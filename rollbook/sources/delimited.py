"""Read and write extracts as delimited text files.

Files are UTF-8 with a header row and RFC 4180 quoting. An empty field is null and `""` is the
empty string; no literal, including NULL, is treated specially. Dates and timestamps use ISO format.
Fields may contain line breaks, so files are not splittable: deliver large tables as multiple files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.names import as_column
from rollbook.functions.parsing import parse_strictly
from rollbook.store.quarantine import REASONS, Check, with_quarantine_reasons

RAW_RECORD = "raw_record"
_MALFORMED = "malformed_text"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    delimiter: str = ",",
    line_end: str = "\n",
) -> DataFrame:
    """Read all records and parse them with `schema`. Headers must match its columns, in order.

    Adds two columns that are null unless a record fails to parse: `REASONS` identifies the invalid
    fields, and `RAW_RECORD` preserves the original text of every field.
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, _MALFORMED)]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=raw_schema,
        sep=delimiter,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_MALFORMED,
        # With the default nullValue, Spark would also read a quoted empty string as null.
        nullValue=uuid.uuid4().hex,
    )
    parsed_cols = {
        field.name: parse_strictly(as_column(field.name), field.dataType)
        for field in schema
    }
    checks = [
        Check(name, "unreadable", as_column(name).isNotNull() & parsed_col.isNull())
        for name, parsed_col in parsed_cols.items()
        if not isinstance(schema[name].dataType, StringType)
    ]
    checks.append(Check(None, "wrong_field_count", col(_MALFORMED).isNotNull()))
    raw_record = struct(*map(as_column, raw_schema.names))
    return with_quarantine_reasons(raw_df, checks).select(
        *(parsed_col.alias(name) for name, parsed_col in parsed_cols.items()),
        when(col(REASONS).isNotNull(), raw_record).alias(RAW_RECORD),
        REASONS,
    )


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write `df` to a new directory in a format that `read_delimited` reads back losslessly."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(
        path,
        sep=delimiter,
        lineSep="\n",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    )
