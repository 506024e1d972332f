"""Sample the student tables for a test store, preserving referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64

from rollbook.concurrency import for_each_table
from rollbook.operators.joins import lookup_join, mark_matches
from rollbook.store import Store
from rollbook.students.tables import StudentTables


def sample_students(
    tables: StudentTables, fraction: float, seed: int = 0
) -> StudentTables:
    """Sample a `fraction` of the students with their deduplicated related rows and all schools.

    Sampling hashes the student key, so it is deterministic, and the memberships and enrollments of
    unsampled students are filtered out during the scan, before any shuffle.
    """

    def sample_by_key(df: DataFrame, student_key: str) -> DataFrame:
        normalized_hash = (
            shiftrightunsigned(xxhash64(lit(seed), student_key), 11) / 2**53
        )
        return df.where(normalized_hash < fraction)

    students = sample_by_key(tables.student, "std_oid")

    def filter_related(df: DataFrame, column: str, student_column: str) -> DataFrame:
        sampled_keys = students.select(student_column).distinct()
        return lookup_join(
            df, sampled_keys, {column: student_column}, "left_semi"
        ).distinct()

    return StudentTables(
        students,
        filter_related(tables.person, "psn_oid", "std_psn_oid"),
        tables.school,
        filter_related(
            sample_by_key(tables.student_school, "ssk_std_oid"),
            "ssk_std_oid",
            "std_oid",
        ),
        filter_related(
            sample_by_key(tables.student_enrollment, "enr_std_oid"),
            "enr_std_oid",
            "std_oid",
        ),
    )


def write_tables(tables: StudentTables, store: Store) -> None:
    for_each_table(
        store.spark,
        tables._fields,
        lambda name: store.write_table(name, getattr(tables, name)),
    )


def compute_sample_coverage(student: DataFrame, sample: StudentTables) -> DataFrame:
    """Return whether each source student was sampled, with their related row counts in the sample."""

    def count_per_student(df: DataFrame, key: str, count_column: str) -> DataFrame:
        return df.groupBy(col(key).alias("std_oid")).agg(count("*").alias(count_column))

    sampled = mark_matches(
        sample.student.select("std_oid", "std_psn_oid"),
        sample.person,
        {"std_psn_oid": "psn_oid"},
        "n_persons",
    ).select("std_oid", lit(True).alias("sampled"), col("n_persons").cast("long"))
    membership_counts = count_per_student(
        sample.student_school, "ssk_std_oid", "n_memberships"
    )
    enrollment_counts = count_per_student(
        sample.student_enrollment, "enr_std_oid", "n_enrollments"
    )
    return (
        student.select("std_oid")
        .join(sampled, "std_oid", "left")
        .join(membership_counts, "std_oid", "left")
        .join(enrollment_counts, "std_oid", "left")
        .fillna(
            {"sampled": False, "n_persons": 0, "n_memberships": 0, "n_enrollments": 0}
        )
    )
