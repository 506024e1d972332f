"""Parse the student table's custom text fields using the data dictionary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DateType, DecimalType

from rollbook.functions.names import canonical_name, canonical_name_column
from rollbook.functions.parsing import parse_flag, parse_strictly
from rollbook.operators.shape import unpivot_non_null
from rollbook.replication.dictionary import DataDictionary, resolve_dictionary

CUSTOM_FIELD_PREFIX = "std_field"
NUMBER_TYPE = DecimalType(16, 4)
EARLIEST_DATE = date(1900, 1, 1)


def read_custom_fields(student: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Return one row per student and enabled, non-null custom field, with its label and typed value.

    If a field has several enabled configs, the one with the minimum key is used. A value is `valid`
    unless it belongs to a date, number or boolean field and fails to parse as that type.
    """
    columns = [
        name for name in student.columns if name.lower().startswith(CUSTOM_FIELD_PREFIX)
    ]
    configs = (
        resolve_dictionary(dictionary, ["student"])
        .where(
            col("enabled")
            & col("field_name").isin([canonical_name(c) for c in columns])
        )
        .groupBy("field_name")
        .agg(min_by(struct("label", "value_type"), "fdd_oid").alias("config"))
    )
    # Safe to broadcast: there is at most one config per column.
    field_values = unpivot_non_null(student, columns, ["std_oid"]).join(
        broadcast(configs), canonical_name_column("column_name") == col("field_name")
    )

    text = trim("value")
    parsed_date = parse_strictly(text, DateType())
    parsed_by_type = {
        "DATE": ("date_value", when(parsed_date >= EARLIEST_DATE, parsed_date)),
        "NUMBER": ("number_value", parse_strictly(text, NUMBER_TYPE)),
        "LOGICAL": ("flag_value", parse_flag(text)),
    }
    value_type = col("config.value_type")
    typed_columns = {
        name: when(value_type == kind, value)
        for kind, (name, value) in parsed_by_type.items()
    }
    validity_checks = [
        when(value_type == kind, col(name).isNotNull())
        for kind, (name, _) in parsed_by_type.items()
    ]
    is_valid = coalesce(*validity_checks, lit(True))
    return field_values.withColumns(typed_columns).select(
        "std_oid",
        col("column_name").alias("source_column"),
        "config.label",
        "value",
        *typed_columns,
        is_valid.alias("valid"),
    )
