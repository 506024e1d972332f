"""Scheduled jobs that replicate the source tables and publish the enriched student table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.functions.names import canonical_name
from rollbook.replication.loader import Loader
from rollbook.replication.registry import DEFAULT_CADENCE
from rollbook.replication.replica import (
    SOURCE_COLUMNS,
    read_with_source_names,
    source_columns,
)
from rollbook.sources import MissingTableError
from rollbook.store import Snapshot, Store
from rollbook.students.enrichment import ENRICHED_TABLE, INPUT_COLUMNS, enrich_students
from rollbook.students.rules import EnrichmentSettings
from rollbook.students.tables import StudentTables
from rollbook.students.view import STUDENT_VIEW

# Snapshot metadata key for the student replica version that the enriched table was built from.
_STUDENT_VERSION = "student_version"


def configure_enrichment_loader(
    loader: Loader, extracted_at: datetime | None = None
) -> Loader:
    """Return a loader that applies the fixed student schema and retains enrichment input columns."""
    keep_columns = {
        canonical_name(table): list(columns) for table, columns in loader.keep.items()
    }
    for table, columns in INPUT_COLUMNS.items():
        keep_columns.setdefault(canonical_name(table), []).extend(columns)
    views = {**loader.views, "student": STUDENT_VIEW}
    return replace(
        loader,
        keep=keep_columns,
        views=views,
        extracted_at=extracted_at or loader.extracted_at,
    )


def publish_enriched_students(
    store: Store, settings: EnrichmentSettings, keep_values: bool = False
) -> Snapshot:
    """Enrich students from the stored replicas and publish them with the replica's column names.

    The result is a separate table, so reloading the replica never exposes unenriched rows to
    readers. It is only as fresh as the five replicas. With `keep_values`, students who no longer
    match retain their previous values, unless the student replica has since been reloaded.
    """
    replicas = {table: store.snapshot(table) for table in StudentTables._fields}
    tables = StudentTables.read(
        lambda table: read_with_source_names(store, replicas[table])
    )
    version = replicas["student"].version
    previous = store.find(ENRICHED_TABLE)
    if keep_values and previous and previous.notes.get(_STUDENT_VERSION) == version:
        tables = tables._replace(student=read_with_source_names(store, previous))
    enriched = enrich_students(tables, settings)
    column_mapping = dict(
        zip(source_columns(replicas["student"]), replicas["student"].schema.names)
    )
    renamed = enriched.toDF(
        *(column_mapping.get(name, name) for name in enriched.columns)
    )
    staged = store.stage(ENRICHED_TABLE, renamed)
    metadata = {SOURCE_COLUMNS: enriched.columns, _STUDENT_VERSION: version}
    return store.publish(staged.with_notes(metadata))


def build_student_store(
    loader: Loader,
    settings: EnrichmentSettings,
    extracted_at: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replicate the five input tables and publish the enriched students once all have loaded.

    Returns the loader's report.
    """
    report = configure_enrichment_loader(loader, extracted_at).load_tables(
        StudentTables._fields, run_id
    )
    if missing := report.where(col("status") == "missing").collect():
        raise MissingTableError(
            f"The source lacks {[row.table_name for row in missing]}."
        )
    publish_enriched_students(loader.store, settings)
    return report


def refresh_store(
    loader: Loader,
    settings: EnrichmentSettings,
    cadence: str = DEFAULT_CADENCE,
    run_id: str | None = None,
) -> DataFrame:
    """Reload the tables due for refresh, then republish the enriched student table if it exists.

    Returns the loader's report. Missing source tables are reported without failing the run. If a
    table fails to load, the enriched table is left unchanged.
    """
    report = loader.refresh_cadence(cadence, run_id)
    if loader.store.find(ENRICHED_TABLE):
        publish_enriched_students(loader.store, settings, keep_values=True)
    return report
