"""Denormalize related attributes into the student table so that reports need fewer joins.

Each update changes only matched students, so unmatched students keep their existing values when
it runs on an already enriched table. Missing target columns are added automatically.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollbook.frames import select_columns
from rollbook.operators.shape import add_placeholders
from rollbook.operators.updates import (
    Lookup,
    flag_membership,
    update_from_history,
    update_from_lookups,
)
from rollbook.students.rules import (
    EnrichmentSettings,
    get_current_online_memberships,
    is_active_student,
)
from rollbook.students.tables import StudentTables
from rollbook.students.view import ADDED_COLUMNS

ENRICHED_TABLE = "student_enriched"

# Target student columns mapped to their source columns in the person and home school records.
PERSON_DETAILS = {
    "Legal_Surname": "psn_legal_last",
    "Legal_Firstname": "psn_legal_first",
    "psn_email_01": "psn_email_01",
    "psn_gender_code": "psn_gender_code",
    "psn_dob": "psn_dob",
    "Catholic?": "psn_catholic_ind",
    "Status in Canada": "psn_status_canada",
    "Surname": "psn_name_last",
    "Firstname": "psn_name_first",
}
SCHOOL_DETAILS = {"CurrentSchool": "skl_school_id"}
ONLINE_FLAG = "Isidore"
ARRIVAL_STATUS = "Arrival_Status"

# Columns that enrichment reads, in addition to each table's primary key.
INPUT_COLUMNS = {
    "student": ("std_psn_oid", "std_skl_oid", "std_enrollment_status"),
    "person": tuple(PERSON_DETAILS.values()),
    "school": (*SCHOOL_DETAILS.values(), "skl_school_name"),
    "student_school": (
        "ssk_std_oid",
        "ssk_skl_oid",
        "ssk_arrival_status",
        "ssk_start_date",
        "ssk_end_date",
    ),
    "student_enrollment": (
        "enr_std_oid",
        "enr_skl_oid",
        "enr_date",
        "enr_arrival_status",
    ),
}


def enrich_students(tables: StudentTables, settings: EnrichmentSettings) -> DataFrame:
    """Apply all three updates, returning one row per student with all other columns unchanged.

    The updates use different join keys, so they run on a narrow projection. The remaining columns
    are shuffled only once, to join the result back. The flag update runs last because its output
    is already partitioned on the final join key.
    """
    target_columns = [*PERSON_DETAILS, *SCHOOL_DETAILS, ONLINE_FLAG, ARRIVAL_STATUS]
    student = _with_placeholder_columns(tables.student, target_columns)
    updated = (
        select_columns(student, ["std_oid", *INPUT_COLUMNS["student"], *target_columns])
        .transform(update_details, tables.person, tables.school)
        .transform(update_arrival_status, tables.student_enrollment, settings.cutoff)
        .transform(flag_online_members, tables.student_school, tables.school, settings)
    )
    joined = student.drop(*target_columns).join(
        select_columns(updated, ["std_oid", *target_columns]), "std_oid", "left"
    )
    return select_columns(joined, student.columns)


def update_details(
    student: DataFrame,
    person: DataFrame,
    school: DataFrame,
    details: Mapping[str, str] = PERSON_DETAILS,
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Copy personal details and the school code to students who match both a person and a school.

    `details` maps target student columns to source person columns. `constants` assigns literal
    values to additional columns of the matched students.
    """
    return update_from_lookups(
        _with_placeholder_columns(student, [*details, *SCHOOL_DETAILS]),
        [
            Lookup(school, {"std_skl_oid": "skl_oid"}, SCHOOL_DETAILS),
            Lookup(person, {"std_psn_oid": "psn_oid"}, details),
        ],
        constants,
    )


def select_person_details(*names: str) -> dict[str, str]:
    """Return a subset of `PERSON_DETAILS`, so that jobs shuffle only the columns they need."""
    return {name: PERSON_DETAILS[name] for name in names}


def flag_online_members(
    student: DataFrame,
    student_school: DataFrame,
    school: DataFrame,
    settings: EnrichmentSettings,
) -> DataFrame:
    """Set the online-school flag to 1 for current, arrived members of any online school."""
    return flag_membership(
        _with_placeholder_columns(student, [ONLINE_FLAG]),
        get_current_online_memberships(student_school, school, settings),
        on={"std_oid": "ssk_std_oid"},
        flag=ONLINE_FLAG,
        one_to_one=True,
    )


def update_arrival_status(
    student: DataFrame, enrollment: DataFrame, cutoff: date
) -> DataFrame:
    """Set active students' arrival status from their latest home-school enrollment since `cutoff`."""
    return update_from_history(
        _with_placeholder_columns(student, [ARRIVAL_STATUS]),
        Lookup(
            enrollment,
            on={"std_oid": "enr_std_oid", "std_skl_oid": "enr_skl_oid"},
            assign={ARRIVAL_STATUS: "enr_arrival_status"},
            one_to_one=True,
        ),
        date_column="enr_date",
        cutoff=cutoff,
        tiebreak="enr_oid",
        where=is_active_student(),
    )


def _with_placeholder_columns(student: DataFrame, names: Iterable[str]) -> DataFrame:
    required = set(names)
    return add_placeholders(
        student, StructType([f for f in ADDED_COLUMNS if f.name in required])
    )
