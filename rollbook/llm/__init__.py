"""Operators that turn a raw text corpus into training data for a language model.

Unless its docstring says otherwise, an operator follows these rules:

- It reads the columns `doc_id` and `text`, and returns every input row with result columns added.
- Result columns overwrite input columns of the same name. All other columns pass through.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Null ids are valid and sort last.
- Rows with the same id and text count as a single document, and each row receives its result.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
