"""Base class and table name resolution for sources."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from rollbook.functions.names import canonical_name, split_table_name


class MissingTableError(LookupError):
    """Raised when a table is not found in a source or store."""


class Source(ABC):
    """A collection of tables. Name lookups ignore case and trailing spaces.

    Names may be qualified as `schema.table`. Unqualified names resolve to `default_schema`.
    """

    default_schema = "dbo"

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the table names exactly as they appear in the source."""

    @abstractmethod
    def _scan(self, name: str) -> DataFrame:
        """Read a table by its exact name in the source."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table, preserving the source schema."""
        return self._scan(resolve_name(table, self.table_names(), self.replica_name))

    def replica_name(self, table: str) -> str:
        """Return the canonical name of a table's replica, omitting the default schema."""
        schema, name = split_table_name(table)
        return (
            name
            if schema in ("", canonical_name(self.default_schema))
            else f"{schema}.{name}"
        )

    def only(self, tables: Iterable[str]) -> "Source":
        """Return a source that exposes only the given tables."""
        return _SubsetSource(self, set(map(self.replica_name, tables)))


class _SubsetSource(Source):
    def __init__(self, source: Source, tables: set[str]) -> None:
        self._source = source
        self._tables = tables
        self.default_schema = source.default_schema

    def table_names(self) -> list[str]:
        return [
            n
            for n in self._source.table_names()
            if self.replica_name(n) in self._tables
        ]

    def _scan(self, name: str) -> DataFrame:
        return self._source.read(name)


def resolve_name(
    requested: str,
    names: Iterable[str],
    normalize: Callable[[str], str] = canonical_name,
) -> str:
    """Return the name matching `requested` once normalized. Ambiguous names must match exactly."""
    matches = [name for name in names if normalize(name) == normalize(requested)]
    if not matches:
        raise MissingTableError(f"There is no table {requested!r}.")
    if len(matches) == 1:
        return matches[0]
    if matches.count(requested) == 1:
        return requested
    raise ValueError(f"{requested!r} could be any of the tables {matches}.")
