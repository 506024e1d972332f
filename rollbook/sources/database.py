"""JDBC source that reads directly from the source system's relational database."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from rollbook.functions.names import canonical_name
from rollbook.sources.base import Source

Key = str | int | Decimal

# Queries for the schema and name of each user table. Derby has no INFORMATION_SCHEMA.
_STANDARD_USER_TABLES = (
    "SELECT TABLE_SCHEMA, TABLE_NAME FROM INFORMATION_SCHEMA.TABLES"
    " WHERE TABLE_TYPE = 'BASE TABLE'"
)
_DERBY_USER_TABLES = (
    "SELECT s.SCHEMANAME, t.TABLENAME FROM SYS.SYSTABLES t"
    " JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID WHERE t.TABLETYPE = 'T'"
)

_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


class DatabaseSource(Source):
    """The user tables of a database, optionally restricted to one `schema`.

    Unqualified names resolve to `default_schema`. It defaults to the only schema that contains
    tables, if there is exactly one, and to `dbo` otherwise.

    Each table is read in up to `slices` partitions, with one connection per partition. Reads are
    range-partitioned on the first column, or on the text or numeric column set in `slice_columns`.
    The partition column should be an indexed key. Boundaries are computed in the database, so
    partitions are balanced and respect its collation. `options`, such as `user` and `password`,
    are passed to Spark's JDBC reader.

    Each partition is read in a separate transaction. For a consistent copy of a table with
    concurrent writes, read from a database snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        slices: int = 8,
        slice_columns: Mapping[str, str] | None = None,
        default_schema: str | None = None,
    ) -> None:
        self._spark = spark
        self._url = url
        self._options = {**_DEFAULT_OPTIONS, **(options or {})}
        self._schema = schema
        self._slices = slices
        self._slice_columns = slice_columns or {}
        self._default_schema = default_schema

    @cached_property
    def default_schema(self) -> str:
        schemas = {schema for schema, _ in self._user_tables}
        inferred_schema = schemas.pop() if len(schemas) == 1 else Source.default_schema
        return self._default_schema or inferred_schema

    def table_names(self) -> list[str]:
        default = canonical_name(self.default_schema)
        return [
            table if canonical_name(schema) == default else f"{schema}.{table}"
            for schema, table in self._user_tables
        ]

    def _scan(self, name: str) -> DataFrame:
        table = ".".join(
            map(_quote_identifier, self._user_tables[self.table_names().index(name)])
        )
        df = self._spark.read.jdbc(self._url, table, properties=self._options)
        partition_columns = {
            self.replica_name(t): c for t, c in self._slice_columns.items()
        }
        column_name = partition_columns.get(self.replica_name(name), df.columns[0])
        column = {canonical_name(f.name): f for f in df.schema}[
            canonical_name(column_name)
        ]
        boundaries = self._find_cuts(table, column)
        if not boundaries:
            return df
        predicates = build_partition_predicates(
            _quote_identifier(column.name), boundaries
        )
        return self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    @cached_property
    def _user_tables(self) -> list[Row]:
        is_derby = self._url.startswith("jdbc:derby:")
        tables = self._ask(_DERBY_USER_TABLES if is_derby else _STANDARD_USER_TABLES)
        if self._schema is None:
            return tables
        return [
            t for t in tables if canonical_name(t[0]) == canonical_name(self._schema)
        ]

    def _find_cuts(self, table: str, column: StructField) -> list[Key]:
        """Find boundaries for evenly sized partitions in one pass over the column's index."""
        if self._slices < 2:
            return []
        if not isinstance(column.dataType, StringType | IntegralType | DecimalType):
            raise ValueError(
                f"Name a text or numeric column of {table} in slice_columns."
            )
        key = _quote_identifier(column.name)
        [(n_rows,)] = self._ask(f"SELECT SUM(CAST(1 AS BIGINT)) AS N FROM {table}")
        rows_per_partition = max((n_rows or 0) // self._slices, 1)
        bounds: list[Key] = []
        while len(bounds) < self._slices - 1:
            predicate = (
                f"{key} > {_sql_literal(bounds[-1])}"
                if bounds
                else f"{key} IS NOT NULL"
            )
            rows = self._ask(
                f"SELECT {key} FROM {table} WHERE {predicate} ORDER BY {key}"
                f" OFFSET {rows_per_partition - 1} ROWS FETCH NEXT 1 ROWS ONLY"
            )
            if not rows:
                break
            bounds.append(rows[0][0])
        return bounds

    def _ask(self, query: str) -> list[Row]:
        """Run a query in the database and collect the result, which must be small."""
        reader = self._spark.read.format("jdbc").options(**self._options)
        return reader.options(url=self._url, query=query).load().collect()


def build_partition_predicates(key: str, boundaries: Sequence[Key]) -> list[str]:
    """Build disjoint SQL predicates covering all rows, given one or more ascending boundaries."""
    literals = [_sql_literal(boundary) for boundary in boundaries]
    return [
        f"({key} <= {literals[0]} OR {key} IS NULL)",
        *(f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(literals)),
        f"{key} > {literals[-1]}",
    ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(value: Key) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )
