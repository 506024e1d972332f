"""Command-line interface for manual and scheduled runs: `python -m rollbook --help`."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.lists import create_split_function
from rollbook.plans.publishing import REPORTS, publish_report
from rollbook.replication.dictionary import DataDictionary
from rollbook.replication.loader import Loader
from rollbook.replication.registry import (
    CADENCES,
    DEFAULT_CADENCE,
    init_store,
    register_table,
)
from rollbook.replication.replica import (
    ReplicaSource,
    convert_stored_collation,
    rename_stored_columns,
)
from rollbook.session import build_session
from rollbook.sources import MissingTableError, Source, open_source
from rollbook.store import Store
from rollbook.students.nightly import (
    build_student_store,
    publish_enriched_students,
    refresh_store,
)
from rollbook.students.rosters import build_rosters, export_rosters
from rollbook.students.rules import EnrichmentSettings

_SHOWN_ROWS = 1000


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.run(Store(spark or build_session(), args.store), args)
    except (
        MissingTableError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _init(store: Store, args: argparse.Namespace) -> None:
    """set up a store with its registry"""
    preload_df = store.spark.read.parquet(args.preload) if args.preload else None
    init_store(store.spark, args.store, preload_df, args.overwrite)


def _register(store: Store, args: argparse.Namespace) -> None:
    """add a table to the registry"""
    register_table(store, args.table, args.cadence)


def _load(store: Store, args: argparse.Namespace) -> None:
    """replicate tables by mode, group or list"""
    _show(_build_loader(store, args).load(args.request, args.run_id))


def _refresh(store: Store, args: argparse.Namespace) -> None:
    """reload the tables that are due at a cadence, and enrich students again"""
    _show(
        refresh_store(
            _build_loader(store, args), _build_settings(args), args.cadence, args.run_id
        )
    )


def _enrich(store: Store, args: argparse.Namespace) -> None:
    """publish enriched students from the stored replicas"""
    publish_enriched_students(store, _build_settings(args))


def _nightly(store: Store, args: argparse.Namespace) -> None:
    """replicate the student tables and then enrich students"""
    _show(
        build_student_store(
            _build_loader(store, args), _build_settings(args), run_id=args.run_id
        )
    )


def _report(store: Store, args: argparse.Namespace) -> None:
    """publish a report or check as a table, from the replicas or from --source"""
    source = _source(store, args) if args.source else ReplicaSource(store)
    publish_report(args.name, source, store, _build_settings(args))


def _rosters(store: Store, args: argparse.Namespace) -> None:
    """publish each school's roster from the replicas, and list the folders"""
    rosters = build_rosters(
        *map(ReplicaSource(store).read, ("student", "person", "school"))
    )
    for folder in export_rosters(rosters, args.destination):
        print(folder)


def _rename(store: Store, args: argparse.Namespace) -> None:
    """give a stored table's columns their dictionary names"""
    rename_stored_columns(store, args.table, DataDictionary.read(_source(store, args)))


def _collate(store: Store, args: argparse.Namespace) -> None:
    """make a stored table's non-key text ignore case"""
    convert_stored_collation(store, args.table)


def _tables(store: Store, _: argparse.Namespace) -> None:
    """list the stored tables and when each was last published"""
    for snapshot in store.snapshots():
        print(
            snapshot.table,
            f"version {snapshot.version}",
            snapshot.published_at,
            sep="\t",
        )


def _list_unused_folders(store: Store, _: argparse.Namespace) -> None:
    """list the data folders that no current table needs"""
    for folder in store.unused_folders():
        print(folder)


def _sql(store: Store, args: argparse.Namespace) -> None:
    """query the stored tables by name, and show the first rows or store them all"""
    store.create_views()
    create_split_function(store.spark)
    result_df = store.spark.sql(args.query)
    if args.into:
        store.write_table(args.into, result_df)
    else:
        _show(result_df)


def _source(store: Store, args: argparse.Namespace) -> Source:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
    return open_source(
        store.spark,
        args.source,
        options=options,
        schema=args.jdbc_schema,
        default_schema=args.jdbc_default_schema,
        slices=args.jdbc_slices,
        slice_columns=dict(args.jdbc_slice_column),
    )


def _build_loader(store: Store, args: argparse.Namespace) -> Loader:
    source = _source(store, args)
    dictionary = None if args.no_dictionary else DataDictionary.read(source)
    groups = {name: tables.split(",") for name, tables in args.group}
    return Loader(source, store, dictionary, groups)


def _build_settings(args: argparse.Namespace) -> EnrichmentSettings:
    return EnrichmentSettings(args.as_of, args.cutoff, args.school_pattern)


def _show(df: DataFrame) -> None:
    df.show(_SHOWN_ROWS, truncate=False)


def _build_source_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--source", required=required, help="folder, jdbc:<url> or catalog:<name>"
    )
    parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    parser.add_argument("--jdbc-schema", help="look for tables in this schema only")
    parser.add_argument(
        "--jdbc-slices", type=int, default=8, help="connections per table"
    )
    parser.add_argument(
        "--jdbc-default-schema", help="the schema of tables named without one"
    )
    parser.add_argument(
        "--jdbc-slice-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help="slice this table by another column than its first",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument("table")

    source_parser = _build_source_parser(required=True)
    load_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    load_parser.add_argument(
        "--run-id", help="repeat a run under the same id to resume it"
    )
    load_parser.add_argument(
        "--group", nargs=2, action="append", default=[], metavar=("NAME", "LIST")
    )
    load_parser.add_argument(
        "--no-dictionary", action="store_true", help="copy all columns, unrenamed"
    )

    defaults = EnrichmentSettings()
    enrich_parser = argparse.ArgumentParser(add_help=False)
    enrich_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=defaults.as_of
    )
    enrich_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="default: first school day"
    )
    enrich_parser.add_argument("--school-pattern", default=defaults.school_pattern)

    parser = argparse.ArgumentParser(prog="rollbook")
    parser.add_argument("--store", required=True, help="the store's folder")
    parser.add_argument(
        "--verbose", action="store_true", help="log each table as it is loaded"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    init_parser = add_command("init", _init)
    init_parser.add_argument(
        "--preload", help="parquet file with the registry's first rows"
    )
    init_parser.add_argument(
        "--overwrite", action="store_true", help="replace an existing store"
    )
    add_command("register", _register, table_parser).add_argument(
        "--cadence", action="append", default=[], type=str.lower, choices=CADENCES
    )
    add_command("load", _load, load_parser).add_argument(
        "request",
        help="FULL, init, TOP10, a group's name, or tables separated by commas",
    )
    add_command("refresh", _refresh, load_parser, enrich_parser).add_argument(
        "cadence", nargs="?", default=DEFAULT_CADENCE, type=str.lower, choices=CADENCES
    )
    add_command("enrich", _enrich, enrich_parser)
    add_command("nightly", _nightly, load_parser, enrich_parser)
    add_command(
        "report", _report, _build_source_parser(required=False), enrich_parser
    ).add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    add_command("rosters", _rosters).add_argument(
        "destination", help="the export's folder"
    )
    add_command("rename", _rename, table_parser, source_parser)
    add_command("collate", _collate, table_parser)
    add_command("tables", _tables)
    add_command("unused", _list_unused_folders)
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--into", metavar="TABLE", help="store the whole result as this table"
    )
    return parser
