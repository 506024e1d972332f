"""Full table loads from a source into the store.

Each table takes one scan, one projection and one write. Executors copy rows from the source to the
store and count them in the same pass. Only keyed and month-partitioned tables are shuffled.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from rollbook.concurrency import DEFAULT_MAX_CONCURRENT_TABLES, for_each_table
from rollbook.frames import create_local_dataframe
from rollbook.functions.names import as_column, canonical_name, quote, split_table_name
from rollbook.replication.dictionary import DataDictionary, TableRules, collect_rules
from rollbook.replication.incremental import IS_TRIAL, stage_replica
from rollbook.replication.layout import Layout, RefreshStrategy, View
from rollbook.replication.registry import (
    DEFAULT_CADENCE,
    REGISTRY_TABLE,
    list_registered_tables,
)
from rollbook.replication.replica import Replica, build_replica, source_columns
from rollbook.sources import MissingTableError, Source
from rollbook.store import Snapshot, Store

REPORT_SCHEMA = (
    "table_name string, list_no int, status string,"
    " n_rows bigint, n_columns int, n_values bigint, attempt int"
)

ALL_COLUMNS = "*"

Transform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class _LoadResult(NamedTuple):
    status: str
    replica: Snapshot | None = None


@dataclass(frozen=True)
class Loader:
    """Replicates tables from `source` into `store`.

    The `dictionary` selects and renames columns; without one, all columns are copied. `groups`
    defines named sets of tables. `keep` maps a table to the columns to copy regardless of the
    dictionary, or `ALL_COLUMNS`. `views` maps a table to a projection to copy instead of its active
    columns, timestamped with `extracted_at` (the load time by default). Table names may be
    qualified as `schema.table`.

    The store persists each table's view, `keep` columns and refresh strategy, so a later load that
    omits them stays compatible with downstream jobs. Streamed tables are skipped.

    Every load returns a report with one row per table, sorted by name, giving its `status` and its
    replica's row and column counts. The status is `loaded`, `missing` if the table is not in the
    source, or `kept` if the existing replica did not need reloading. `count_values` adds the number
    of non-null values, which makes loading a wide table about a third slower.

    A load with a `run_id` can be resumed after a crash. It skips the replicas that the run has
    already published, and `attempt` records which attempt wrote each one.
    """

    source: Source
    store: Store
    dictionary: DataDictionary | None = None
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    keep: Mapping[str, Sequence[str]] = field(default_factory=dict)
    views: Mapping[str, View] = field(default_factory=dict)
    extracted_at: datetime | None = None
    count_values: bool = False
    tables_at_once: int = DEFAULT_MAX_CONCURRENT_TABLES

    def load(self, request: str, run_id: str | None = None) -> DataFrame:
        """Load by mode (`FULL`, `init`, `TOP10`), by group name, or by comma-separated list."""
        match canonical_name(request):
            case "FULL":
                return self.load_full(run_id)
            case "INIT":
                return self.load_schema_only()
            case "TOP10":
                return self.load_top_n(10)
            case name if _lookup_by_name(self.groups, name) is not None:
                return self.load_group(name, run_id)
        return self.load_tables(request.split(","), run_id)

    def load_full(self, run_id: str | None = None) -> DataFrame:
        """Load every registered table, regardless of cadence."""
        return self.load_tables(self._registered(), run_id)

    def load_schema_only(self) -> DataFrame:
        """Write every registered table with its final schema and no rows."""
        return self.load_top_n(0)

    def load_top_n(self, n: int = 10, by_key: bool = False) -> DataFrame:
        """Load `n` rows of every registered table as a trial of the full load.

        `by_key` selects the rows with the smallest keys, which is deterministic but requires full
        table scans.
        """

        def limit_rows(df: DataFrame) -> DataFrame:
            if by_key:
                return df.orderBy(as_column(df.columns[0])).limit(n)
            # Scan partitions sequentially up to the limit; a plain limit would open them all.
            return df.coalesce(1).limit(n)

        return self._run(self._registered(), trial_rows=limit_rows)

    def load_group(self, name: str, run_id: str | None = None) -> DataFrame:
        """Load the tables in the named group."""
        tables = _lookup_by_name(self.groups, name)
        if tables is None:
            raise ValueError(f"Unknown group {name!r}.")
        return self.load_tables(tables, run_id)

    def refresh_cadence(
        self, cadence: str = DEFAULT_CADENCE, run_id: str | None = None
    ) -> DataFrame:
        """Reload the tables currently registered for `cadence`."""
        return self.load_tables(self._registered(cadence), run_id)

    def load_tables(
        self, tables: Iterable[str], run_id: str | None = None
    ) -> DataFrame:
        """Load the given tables, skipping duplicate and blank names."""
        return self._run(tables, run_id=run_id)

    def reload_changed_columns(self, tables: Iterable[str]) -> DataFrame:
        """Reload only the tables whose column selection in the dictionary has changed."""
        return self._run(tables, only_changed_columns=True)

    def _registered(self, cadence: str | None = None) -> list[str]:
        return list_registered_tables(self.store.read(REGISTRY_TABLE), cadence)

    def _run(
        self,
        tables: Iterable[str],
        run_id: str | None = None,
        trial_rows: Transform | None = None,
        only_changed_columns: bool = False,
    ) -> DataFrame:
        table_names = sorted(
            {self.source.replica_name(table) for table in tables} - {""}
        )
        unqualified_names = {name: split_table_name(name)[1] for name in table_names}
        rules = collect_rules(self.dictionary, list(unqualified_names.values()))
        published = self._published_by(run_id, table_names)
        attempt = 1 + max(
            (snapshot.notes["attempt"] for snapshot in published.values()), default=0
        )

        def load_table(table: str) -> _LoadResult:
            if table in published:
                return _LoadResult("kept", published[table])
            snapshot = self.store.find(table)
            layout = self._layout(table, snapshot)
            if layout.upkeep == RefreshStrategy.STREAMED:
                return _LoadResult("kept", snapshot)
            try:
                replica = self._plan(table, rules.get(unqualified_names[table]), layout)
            except MissingTableError:
                _log.warning("%s is not in the source", table)
                return _LoadResult("missing")
            columns = {*replica.source_columns, *layout.bookkeeping}
            if (
                only_changed_columns
                and snapshot
                and set(source_columns(snapshot)) == columns
            ):
                return _LoadResult("kept", snapshot)
            if trial_rows:
                replica = replica._replace(rows=trial_rows(replica.rows))
            metadata = {
                "run_id": run_id,
                "attempt": attempt,
                IS_TRIAL: trial_rows is not None,
            }
            return _LoadResult("loaded", self._write(table, replica, layout, metadata))

        results = for_each_table(
            self.store.spark, table_names, load_table, self.tables_at_once
        )
        return self._report(results)

    def _published_by(
        self, run_id: str | None, tables: Sequence[str]
    ) -> dict[str, Snapshot]:
        if run_id is None:
            return {}
        snapshots = filter(None, map(self.store.find, tables))
        return {s.table: s for s in snapshots if s.notes.get("run_id") == run_id}

    def _layout(self, table: str, snapshot: Snapshot | None) -> Layout:
        layout = Layout.of(snapshot)
        keep = sorted({*layout.keep, *(_lookup_by_name(self.keep, table) or ())})
        return replace(
            layout, keep=keep, view=_lookup_by_name(self.views, table) or layout.view
        )

    def _plan(self, table: str, rules: TableRules, layout: Layout) -> Replica:
        df = self.source.read(table)
        if layout.view:
            df = layout.view.apply(df, self.extracted_at)
        if layout.view or ALL_COLUMNS in layout.keep:
            return build_replica(df, rules, keep=df.columns)
        return build_replica(df, rules, keep=filter(None, [*layout.keep, layout.by]))

    def _write(
        self, table: str, replica: Replica, layout: Layout, metadata: dict[str, Any]
    ) -> Snapshot:
        count_args = (
            ["*", *map(quote, replica.rows.columns)] if self.count_values else ["*"]
        )
        counts = expr(
            f"array({', '.join(f'count({arg})' for arg in count_args)}) AS counts"
        )
        observation = Observation()
        staged = stage_replica(
            self.store,
            table,
            replica,
            layout,
            lambda df: df.observe(observation, counts),
        )
        n_rows, *non_null_counts = observation.get["counts"]
        metrics = {
            "n_rows": n_rows,
            "n_values": sum(non_null_counts) if self.count_values else None,
        }
        _log.info("%s: %d rows", table, n_rows)
        return self.store.publish(staged.with_notes(metadata | metrics))

    def _report(self, results: Mapping[str, _LoadResult]) -> DataFrame:
        rows = []
        for position, (table, (status, snapshot)) in enumerate(
            results.items(), start=1
        ):
            metadata, n_columns = (
                (snapshot.notes, len(snapshot.schema)) if snapshot else ({}, None)
            )
            counts = (metadata.get("n_rows"), n_columns, metadata.get("n_values"))
            rows.append((table, position, status, *counts, metadata.get("attempt")))
        return create_local_dataframe(self.store.spark, rows, REPORT_SCHEMA)


def _lookup_by_name(mapping: Mapping[str, Any], name: str) -> Any:
    """Look up `name` in `mapping`, ignoring case and trailing spaces."""
    return {canonical_name(key): value for key, value in mapping.items()}.get(
        canonical_name(name)
    )
