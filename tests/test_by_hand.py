"""Test reports and data quality checks on synthetic rows against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.frames import create_local_dataframe
from rollbook.plans import enrichment, persons, quality, reports
from rollbook.plans.extract import read_tables
from rollbook.sources import FrameSource
from tests.extracts import TABLES_WITH_DUPLICATES, UNIQUE_TABLES
from tests.helpers import multiset, rows

JAN, FEB, MAR, JUN, DEC = (date(2021, month, 1) for month in (1, 2, 3, 6, 12))
EARLY = datetime(2021, 5, 1)
LATE = datetime(2021, 5, 2)
HALF, WHOLE = Decimal("0.5"), Decimal(1)
SCHOOLS = ("skl_oid skl_school_name", ("web", "St. ISIDORE"), ("home", "Hillside"))
MEMBERSHIP_COLUMNS = (
    "ssk_std_oid ssk_skl_oid ssk_arrival_status ssk_start_date ssk_end_date"
)
ATTENDANCE_COLUMNS = (
    "att_oid att_std_oid att_date att_last_modified att_absent_ind att_portion_absent"
)


@pytest.fixture(scope="module")
def district(spark, small_extract):
    """Return a factory that builds a source from each table's column names and rows.

    Omitted columns are null and omitted tables are empty.
    """
    samples = read_tables(spark, small_extract, UNIQUE_TABLES + TABLES_WITH_DUPLICATES)

    def build_table(name: str, columns: str, *records: tuple):
        types = dict(samples[name].dtypes)
        schema = ", ".join(f"{column} {types[column]}" for column in columns.split())
        return create_local_dataframe(spark, records, schema).to(samples[name].schema)

    def build_source(**tables: tuple) -> FrameSource:
        empty_tables = {name: sample.limit(0) for name, sample in samples.items()}
        return FrameSource(
            empty_tables
            | {name: build_table(name, *spec) for name, spec in tables.items()}
        )

    return build_source


def test_enrichment_gaps(spark, district):
    source = district(
        school=SCHOOLS,
        person=("psn_oid", ("p",)),
        student=(
            "std_oid std_psn_oid std_skl_oid std_enrollment_status",
            *[
                ("a", None, "HOME", None),
                ("b", "P", None, "active "),
                ("c", "p", "home", "Active"),
            ],
        ),
        student_enrollment=("enr_std_oid enr_skl_oid enr_date", ("c", "home", JAN)),
        student_school=(MEMBERSHIP_COLUMNS, ("c", "web", "Arrived", JAN, None)),
    )
    assert rows(enrichment.enrichment_gaps(spark, source)) == multiset(
        *[
            ("a", "no_person_key"),
            ("a", "school_not_found"),
            ("c", "open_ended_membership"),
        ],
        *[("b", "person_not_found"), ("b", "no_school_key"), ("b", "no_enrollment")],
    )


def test_flags_over_daily_runs_and_home_school_conflicts(spark, district):
    source = district(
        school=SCHOOLS,
        student=(
            "std_oid std_skl_oid std_enrollment_status",
            *((key, "web", "Active") for key in "abc"),
        ),
        student_school=(
            MEMBERSHIP_COLUMNS,
            ("a", "web", "Arrived", date(2019, 1, 1), FEB),
            ("b", "web", "ARRIVED", MAR, DEC),
            ("c", "home", "Arrived", JAN, DEC),
        ),
        student_enrollment=(
            "enr_oid enr_std_oid enr_skl_oid enr_type enr_date",
            *((key, key, "web", "E", JAN) for key in "abc"),
            ("d", "c", "web", "W", FEB),
        ),
    )
    assert rows(enrichment.flag_members_over_daily_runs(spark, source)) == multiset(
        ("a", 1, date(2020, 9, 8), FEB, True),
        ("b", 1, MAR, JUN, False),
        ("c", None, None, None, False),
    )
    assert rows(enrichment.home_school_conflicts(spark, source)) == multiset(
        ("a", "web", True, False), ("c", "web", False, False)
    )


def test_attendance_corrections_and_monthly_absences(spark, district):
    source = district(
        school=SCHOOLS,
        student=("std_oid std_skl_oid", ("a", "home")),
        student_school=(MEMBERSHIP_COLUMNS, *[("a", "web", "Arrived", FEB, FEB)] * 2),
        student_attendance=(
            ATTENDANCE_COLUMNS,
            ("2", "a", JAN, EARLY, True, WHOLE),
            ("1", "a", JAN, LATE, False, WHOLE),
            *[("3", "a", FEB, None, True, HALF)] * 2,
            ("4", "a", date(2021, 2, 2), None, True, None),
            ("5", "unknown", FEB, None, True, WHOLE),
        ),
    )
    assert rows(reports.attendance_corrections(spark, source)) == multiset(
        ("a", JAN, "2", "1", LATE, "att_absent_ind")
    )
    assert rows(reports.monthly_absence_by_membership(spark, source)) == multiset(
        ("home", "2021-02", True, 1, 1, HALF), ("home", "2021-02", False, 1, 1, 0)
    )


def test_membership_reports_handle_skewed_student_key(spark, district):
    days = [date(1950, 1, 1) + timedelta(n) for n in range(50_000)]
    source = district(
        school=SCHOOLS,
        student=("std_oid", ("a",)),
        student_school=(
            f"ssk_oid {MEMBERSHIP_COLUMNS}",
            *((str(day), "a", "web", "Arrived", day, day) for day in days),
            ("long", "a", "home", "Arrived", JAN, FEB),
        ),
        student_attendance=(
            ATTENDANCE_COLUMNS,
            *((str(d), "a", d, None, True, HALF) for d in days[::100]),
        ),
    )
    overlaps = reports.overlapping_memberships(spark, source)
    assert rows(overlaps.groupBy("ssk_oid_b", "n_days").count()) == multiset(
        ("long", 1, 32)
    )
    monthly = reports.monthly_absence_by_membership(spark, source)
    assert rows(monthly.groupBy("isidore").agg(F.sum("days_absent"))) == multiset(
        (True, 250)
    )


def test_attendance_rates_and_absence_runs_use_school_calendar(spark, district):
    days = [MAR + timedelta(n) for n in range(8)]
    source = district(
        school_calendar=(
            "cal_skl_oid cal_date cal_in_session_ind",
            *(("home", day, day != days[2]) for day in days * 2),
        ),
        student_school=(
            MEMBERSHIP_COLUMNS,
            *(("a", "home", "Arrived", JAN, end) for end in (MAR, DEC)),
        ),
        student_attendance=(
            f"{ATTENDANCE_COLUMNS} att_skl_oid att_excused_ind",
            *(
                (str(n), "a", days[n], None, True, HALF, "home", n == 0)
                for n in (0, 1, 2, 3, 5, 6)
            ),
        ),
    )
    assert rows(reports.attendance_rates(spark, source)) == multiset(
        ("a", "home", 7, 2.5, 4.5 / 7, True)
    )
    assert rows(reports.consecutive_absence_runs(spark, source)) == multiset(
        ("a", "home", MAR, days[3], 3, 2)
    )


def test_contact_lists_and_households(spark, district):
    source = district(
        student=("std_oid", *zip("abcd")),
        person=(
            "psn_oid psn_email_01",
            ("p", " X@a.test"),
            ("q", "y@a.test"),
            ("r", "x@a.test"),
        ),
        student_contact=(
            "ctj_std_oid ctj_psn_oid ctj_priority ctj_lives_with_ind",
            *[("a", "p", None, True), ("a", "q", 2, False), ("a", "r", 3, False)],
            *[
                ("b", "p", 1, True),
                ("b", "unknown", 0, True),
                ("c", "unknown", 1, True),
            ],
        ),
    )
    assert rows(reports.student_contact_lists(spark, source)) == multiset(
        ("a", 3, "q", "y@a.test,x@a.test"),
        ("b", 1, "p", "x@a.test"),
        *((key, 0, None, "") for key in "cd"),
    )
    assert rows(reports.contact_households(spark, source)) == multiset(
        *((key, "a", 3, 2) for key in "abc"), ("d", "d", 1, 0)
    )


def test_name_matches_duplicate_clusters_and_spelling_variants(spark, district):
    source = district(
        student=(
            "std_oid std_name_view std_psn_oid",
            ("a", "ROY, éva ", "q"),
            ("b", "Roy, Eva", "p"),
        ),
        person=(
            "psn_oid psn_name_last psn_name_first psn_dob psn_email_01",
            *[("p", "roy", "Éva", JAN, None)] * 3,
            ("q", "Roy", "éva", JAN, "e@a.test"),
            ("r", "Roy", None, JAN, "E@a.test"),
            ("s", " Roy", "Éva", JAN, None),
        ),
    )
    assert rows(persons.display_name_matches(spark, source)) == multiset(
        ("a", "ROY, éva ", 2, "p", True), ("b", "Roy, Eva", 0, None, False)
    )
    assert rows(persons.duplicate_person_clusters(spark, source)) == multiset(
        *((key, "p", 3) for key in "pqr")
    )
    assert rows(quality.spelling_variants(spark, source)) == multiset(
        ("psn_name_last", "roy", 2, 3, "Roy")
    )


def test_person_merges_resolve_transitively(spark, district):
    source = district(
        student=("std_oid std_psn_oid", *zip("abcde", "prstP")),
        person=("psn_oid psn_merged_oid", *zip("pqst", "srsx"), ("r", None)),
        person_review=(
            "rvw_id rvw_psn_oid rvw_other_oid rvw_same_ind",
            *[(1, "p", "t", True), (2, "p", "q", True), (3, "p", "s", False)],
        ),
    )
    merged_df = persons.apply_person_merges(spark, source).select(
        "row_key", "new_psn_oid", "outcome"
    )
    outcomes = ["repointed", "unchanged", "loop", "dangling", "no_person"]
    assert rows(merged_df) == multiset(*zip("abcde", "rrstP", outcomes))


def test_key_integrity_orphan_references_text_profiles_and_dictionary_drift(
    spark, district
):
    source = district(
        student=("std_oid", ("a",)),
        student_contact=(
            "ctj_oid ctj_std_oid ctj_relationship_code",
            *[
                ("k", "A", "Mère "),
                ("k", "A", "Mère "),
                ("K", "a", "  "),
                ("m", None, None),
            ],
        ),
        data_table=("tbl_oid tbl_database_name", ("t", "Student_Contact ")),
        data_field=(
            "fld_oid fld_tbl_oid fld_database_name fld_system_use_only_ind",
            *[
                ("1", "t", "CTJ_OID", 1),
                ("2", "t", "ctj_std_oid", 0),
                ("3", "t", "gone_oid", 1),
            ],
        ),
    )

    def collect_contact_results(plan, condition: str = "true"):
        result = plan(spark, source).where(
            f"table_name = 'STUDENT_CONTACT' AND {condition}"
        )
        return rows(result.drop("table_name"))

    assert rows(quality.orphan_references(spark, source)) == multiset(
        ("ctj_std_oid", "A", "STUDENT", 1)
    )
    assert collect_contact_results(quality.key_integrity) == multiset(
        (4, 3, 1, 2, 2, 2)
    )
    assert collect_contact_results(
        quality.profile_text_columns, "column_name LIKE '%code'"
    ) == multiset(("ctj_relationship_code", 4, 1, 1, 2, 2, 5))
    assert collect_contact_results(
        quality.dictionary_drift, "column_name LIKE '%oid'"
    ) == multiset(
        ("ctj_oid", "active", 4),
        ("ctj_std_oid", "inactive", 3),
        ("ctj_psn_oid", "undescribed", 0),
        ("gone_oid", "not_in_source", None),
    )
