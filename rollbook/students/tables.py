"""Source system tables and their foreign key relationships."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.operators.changes import ChangeLog

SOURCE_TABLES = (
    "school",
    "person",
    "student",
    "student_school",
    "student_enrollment",
    "student_attendance",
    "student_contact",
)

# Maps each parent table to its child tables and their foreign key columns.
REFERENCES = {
    "student": {
        "student_school": "ssk_std_oid",
        "student_enrollment": "enr_std_oid",
        "student_attendance": "att_std_oid",
        "student_contact": "ctj_std_oid",
    },
    "school": {
        "student": "std_skl_oid",
        "student_school": "ssk_skl_oid",
        "student_enrollment": "enr_skl_oid",
        "student_attendance": "att_skl_oid",
    },
    "person": {"student": "std_psn_oid", "student_contact": "ctj_psn_oid"},
}

PERSON_CHANGES = ChangeLog(key="psn_oid")


class StudentTables(NamedTuple):
    """The student table and the four tables that enrich it."""

    student: DataFrame
    person: DataFrame
    school: DataFrame
    student_school: DataFrame
    student_enrollment: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> StudentTables:
        return cls(*map(read_table, cls._fields))
