"""Check that reports from relabelled, case-insensitive replicas match those from the source."""

import inspect
from collections import Counter

import pytest

from rollbook.concurrency import for_each_table
from rollbook.plans.extract import SETTINGS, create_temp_loader
from rollbook.plans.publishing import REPORTS, publish_report
from rollbook.replication.replica import ReplicaSource
from rollbook.students.tables import SOURCE_TABLES
from tests.helpers import connect_duckdb, rows

# These reports read tables that are not replicated here, or describe columns that replicas omit.
SOURCE_ONLY_REPORTS = {
    "attendance_rates",
    "consecutive_absence_runs",
    "dictionary_drift",
    "duplicate_proposal_accuracy",
    "frequent_join_values",
    "person_refresh_diff",
    "profile_text_columns",
    "silent_attendance_changes",
    "typed_custom_fields",
}
REPLICA_REPORTS = sorted(REPORTS.keys() - SOURCE_ONLY_REPORTS)


@pytest.fixture(scope="module")
def published(spark, small_extract):
    loader = create_temp_loader(spark, small_extract)
    loader.load_tables(SOURCE_TABLES)
    store = loader.store
    replicas = ReplicaSource(loader.store)
    for_each_table(
        spark,
        REPLICA_REPORTS,
        lambda name: publish_report(name, replicas, store, SETTINGS),
    )
    return store


@pytest.mark.parametrize("name", REPLICA_REPORTS)
def test_report_from_replicas(published, small_extract, name):
    report = rows(published.read(name))
    assert report
    if sql := getattr(inspect.getmodule(REPORTS[name]), f"{name.upper()}_SQL", None):
        assert report == Counter(connect_duckdb(small_extract).execute(sql).fetchall())
