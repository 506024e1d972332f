from dataclasses import replace
from datetime import date, datetime
from math import sqrt

import pytest
from pyspark.sql.functions import broadcast, lit

from rollbook.plans.extract import SETTINGS, read_student_tables
from rollbook.plans.replicas import load_linked_sample
from rollbook.replication.dictionary import DataDictionary
from rollbook.replication.loader import Loader
from rollbook.sources import MissingTableError, ParquetSource
from rollbook.students.audit import audit_arrival_status
from rollbook.students.enrichment import (
    ARRIVAL_STATUS,
    ENRICHED_TABLE,
    enrich_students,
    update_arrival_status,
)
from rollbook.students.nightly import build_student_store
from rollbook.students.rosters import build_rosters, count_students, export_rosters
from rollbook.students.rules import EnrichmentSettings
from rollbook.students.sample import sample_students
from rollbook.students.view import build_student_view
from tests.helpers import multiset, by_key, connect_duckdb, get_physical_plan, rows


@pytest.fixture(scope="module")
def tables(spark, small_extract):
    return read_student_tables(spark, small_extract)


def test_enrichment_preserves_source_columns(tables):
    enriched = enrich_students(tables, SETTINGS)
    assert rows(enriched.select(tables.student.columns)) == rows(tables.student)


def test_enrichment_rerun_keeps_existing_values_for_unmatched_rows(tables, store):
    enriched = store.read(store.write_table("first", enrich_students(tables, SETTINGS)))
    assert enriched.where(
        "Isidore = 1 AND Arrival_Status IS NOT NULL AND Surname IS NOT NULL"
    ).count()
    no_match_settings = EnrichmentSettings(date(1950, 1, 1), cutoff=date(2100, 1, 1))
    rerun_tables = tables._replace(student=enriched, person=tables.person.limit(0))
    assert rows(enrich_students(rerun_tables, no_match_settings)) == rows(enriched)


def test_arrival_status_audit_matches_update(tables):
    inputs = (
        tables.student.withColumn(ARRIVAL_STATUS, lit("old")),
        tables.student_enrollment,
    )
    updated = update_arrival_status(*inputs, SETTINGS.cutoff).select(
        "std_oid", ARRIVAL_STATUS
    )
    audited = audit_arrival_status(*inputs, SETTINGS.cutoff).select(
        "std_oid", "arrival_status"
    )
    assert rows(audited) == rows(updated)


def test_student_view_excludes_only_deprecated_and_technical_columns(tables):
    deprecated = {
        "std_fielda_069",
        "std_fielda_070",
        "std_fieldb_013",
        "std_fieldd_001",
    }
    expected = [
        name
        for name in tables.student.columns
        if name not in {*deprecated, "std_sync_batch"}
    ]
    assert build_student_view(tables.student).columns[:-15] == expected


def test_school_pattern_is_configurable(tables):
    def count_flagged(pattern: str) -> int:
        settings = replace(SETTINGS, school_pattern=pattern)
        return enrich_students(tables, settings).where("Isidore = 1").count()

    assert (
        count_flagged("no such school")
        == 0
        < count_flagged("%ISIDORE%")
        < count_flagged("%")
    )


@pytest.mark.usefixtures("as_if_large")
def test_enrichment_pushes_down_filters_and_shuffles_wide_rows_once(tables):
    plan_nodes = get_physical_plan(enrich_students(tables, SETTINGS)).split("\n\n")[1:]
    wide_shuffles = [
        node for node in plan_nodes if ") Exchange" in node and "std_org_oid_1" in node
    ]
    assert len(wide_shuffles) == 1
    pushed_filters = "".join(node.partition("PushedFilters")[2] for node in plan_nodes)
    assert "GreaterThanOrEqual(enr_date,2020-09-08)" in pushed_filters
    assert "LessThanOrEqual(ssk_start_date,2021-06-01)" in pushed_filters
    assert not any("psn_notes" in node or "Python" in node for node in plan_nodes)


def test_nightly_run_is_idempotent(spark, store, small_extract):
    source = ParquetSource(spark, small_extract)
    loader = Loader(source, store, DataDictionary.read(source))
    published = []
    for _ in range(2):
        build_student_store(loader, SETTINGS, datetime(2021, 6, 1))
        published.append(store.read(ENRICHED_TABLE))
    assert rows(published[0]) == rows(published[1])
    assert published[1].dtypes == store.read("student").dtypes
    assert len(published[1].columns) == 191
    assert published[1].where("EnrStatus = 'aCtIvE'").count() > 0


def test_missing_source_table_prevents_enrichment(spark, store, small_extract):
    loader = Loader(ParquetSource(spark, small_extract).only(["school"]), store)
    with pytest.raises(MissingTableError, match="PERSON"):
        build_student_store(loader, SETTINGS)
    assert store.table_names() == ["SCHOOL"]


def test_export_rosters_partitions_by_school_and_overwrites_on_rerun(
    spark, tables, tmp_path
):
    destination = str(tmp_path / "rosters")
    rosters = build_rosters(tables.student, tables.person, tables.school)
    first, second = sorted(
        {row.skl_oid for row in rosters.where("roster_no > 1").collect()}
    )[:2]
    folders = export_rosters(
        rosters.where(rosters.skl_oid.isin(first, second)), destination
    )
    for school, folder in zip((first, second), folders, strict=True):
        assert folder.endswith(f"school={school}")
        exported_rows = spark.read.parquet(folder).collect()
        assert (
            exported_rows
            == rosters.where(rosters.skl_oid == school).orderBy("roster_no").collect()
        )

    remaining = rosters.where(rosters.skl_oid == second)
    assert export_rosters(remaining, destination) == folders[1:]
    assert rows(spark.read.parquet(destination).drop("school")) == rows(remaining)
    assert len(list(tmp_path.glob("rosters.previous/*/school=*"))) == 2
    with pytest.raises(FileExistsError, match="other than rosters"):
        export_rosters(remaining, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_enrichment_uses_at_most_nine_shuffles_when_only_school_is_broadcast(tables):
    plan = get_physical_plan(
        enrich_students(tables._replace(school=broadcast(tables.school)), SETTINGS)
    )
    assert plan.count(") Exchange") <= 9


@pytest.mark.parametrize(
    ("day", "cutoff"),
    [
        ("2021-06-01", "2020-09-08"),
        ("2025-09-01", "2024-09-03"),
        ("2025-09-02", "2025-09-02"),
    ],
)
def test_default_cutoff_is_derived_from_as_of_date(day, cutoff):
    assert str(EnrichmentSettings(date.fromisoformat(day)).cutoff) == cutoff


def test_count_students_returns_zero_total_for_empty_district(tables):
    counts = count_students(
        tables.student.limit(0),
        tables.person,
        tables.school,
        tables.student_school,
        SETTINGS,
    )
    assert rows(counts) == multiset(("district", None, None, 0, 0, 0))


@pytest.mark.parametrize("folder_fixture", ["extract", "rough_extract"])
def test_linked_sample_includes_all_related_rows(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    source_counts = connect_duckdb(folder).execute("""
        SELECT std_oid,
               (SELECT count(DISTINCT psn_oid) FROM person WHERE psn_oid = std_psn_oid),
               (SELECT count(DISTINCT ssk_oid) FROM student_school WHERE ssk_std_oid = std_oid),
               (SELECT count(DISTINCT enr_oid) FROM student_enrollment WHERE enr_std_oid = std_oid)
        FROM student
        """)
    coverage = by_key(load_linked_sample(spark, folder))
    for student, *counts in source_counts.fetchall():
        assert list(coverage[student][2:]) == (
            counts if coverage[student].sampled else [0, 0, 0]
        )
    n_sampled = sum(row.sampled for row in coverage.values())
    assert abs(n_sampled - len(coverage) / 10) <= 1.2 * sqrt(len(coverage)) + 1


def test_sample_is_deterministic_and_consistent_with_full_enrichment(tables):
    sample = sample_students(tables, 0.3)
    repartitioned = tables._replace(student=tables.student.repartition(3, "std_guid"))
    assert rows(sample_students(repartitioned, 0.3).student) == rows(sample.student)
    assert rows(enrich_students(sample, SETTINGS)) < rows(
        enrich_students(tables, SETTINGS)
    )
