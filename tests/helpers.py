"""Test helpers for inspecting DataFrame results and query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rollbook.operators.hot_groups import MIN_ROWS_SETTING

# Settings that make small inputs exercise the code paths used for large tables.
LARGE_DATA_SETTINGS = {
    MIN_ROWS_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def rows(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(tuple(row) for row in df.collect())


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    collected = df.collect()
    rows_by_key = {row[0]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in the extract registered as a view."""
    connection = duckdb.connect()
    for path in Path(extract_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection
