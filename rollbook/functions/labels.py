"""Conversion of the source system's display labels to column names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, left, length, lit, translate, when

from rollbook.functions.names import KEY_MARKER, as_column
from rollbook.functions.text import fold

# A label ending in a question mark denotes a boolean column.
BOOLEAN_PREFIX = "IS_"
# Unnamed custom fields have placeholder labels such as "FieldA 004".
GENERIC_LABEL_PREFIX = "field"
# Labels that are less descriptive than the physical column name.
UNINFORMATIVE_LABELS = ("", "id")


def clean_label(label: Column | str) -> Column:
    """Convert a display label to a column name.

    `Legal Last Name` becomes `Legal_Last_Name`. Labels ending in `?` keep their spaces because
    existing reports depend on those names: `Came Late?` becomes `IS_Came Late`.
    """
    label = as_column(label)
    boolean_name = concat(lit(BOOLEAN_PREFIX), left(label, length(label) - 1))
    return when(label.endswith("?"), boolean_name).otherwise(translate(label, " ", "_"))


def is_descriptive(label: Column | str) -> Column:
    """Check whether a label is a useful column name. Keys are not renamed. Never returns null."""
    normalized_label = fold(label)
    is_excluded = (
        normalized_label.isin(*UNINFORMATIVE_LABELS)
        | normalized_label.startswith(GENERIC_LABEL_PREFIX)
        | normalized_label.contains(KEY_MARKER)
    )
    return coalesce(~is_excluded, lit(False))
