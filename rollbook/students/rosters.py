"""Roster exports and headcount reports for schools."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    grouping,
    lit,
    rtrim,
    upper,
    when,
    zeroifnull,
)

from rollbook.files import Folder
from rollbook.frames import create_local_dataframe
from rollbook.functions.names import as_column
from rollbook.functions.text import strip_collation, fold
from rollbook.operators.ordering import number_rows
from rollbook.scratch import materialize
from rollbook.session import get_shuffle_partitions
from rollbook.students.enrichment import (
    ONLINE_FLAG,
    flag_online_members,
    select_person_details,
    update_details,
)
from rollbook.students.rules import EnrichmentSettings, is_active_student

ROSTER_PARTITION_COLUMN = "school"
STUDENTS_PER_FILE = 1_000_000


def build_rosters(
    student: DataFrame, person: DataFrame, school: DataFrame
) -> DataFrame:
    """Return each school's active students with a person record, numbered in legal name order."""
    active = _get_active_students(student).withColumn("matched", lit(False))
    legal_names = select_person_details("Legal_Surname", "Legal_Firstname")
    matched = (
        update_details(active, person, school, legal_names, constants={"matched": True})
        .where("matched")
        .select(
            col("std_skl_oid").alias("skl_oid"),
            "std_oid",
            col("CurrentSchool").alias("current_school"),
            col("Legal_Surname").alias("legal_surname"),
            col("Legal_Firstname").alias("legal_firstname"),
            "std_grade_level",
        )
    )
    name_order = [
        fold(name).asc_nulls_last() for name in ("legal_surname", "legal_firstname")
    ]
    # Numbering reads its input more than once, so materialize it to avoid recomputing the joins.
    numbered = number_rows(
        materialize(matched), [*name_order, "std_oid"], ["skl_oid"], "roster_no"
    )
    return numbered.select("skl_oid", "roster_no", *matched.columns[1:])


def export_rosters(rosters: DataFrame, destination: str) -> list[str]:
    """Replace `destination` with one `school=<key>` partition per school and return their paths.

    The export is written to a sibling staging directory and then moved into place, so a failed write
    leaves the previous export intact. Previous exports are archived under `<destination>.previous`;
    nothing is deleted. Raises `FileExistsError` if the destination contains anything but an export.
    """
    spark = rosters.sparkSession
    export_dir = Folder(spark, destination)

    def list_entries() -> list[str]:
        return [name for name in export_dir.names() if name != "_SUCCESS"]

    if not all(
        name.startswith(f"{ROSTER_PARTITION_COLUMN}=") for name in list_entries()
    ):
        raise FileExistsError(
            f"{export_dir.location} holds something other than rosters."
        )
    parent_path, _, name = export_dir.location.rpartition("/")
    parent_dir = Folder(spark, f"{parent_path}/")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging_name = f"{name}.draft-{run_id}"

    file_no = floor((col("roster_no") - 1) / STUDENTS_PER_FILE)
    repartitioned = rosters.repartition(
        get_shuffle_partitions(spark), "skl_oid", file_no
    )
    with_partition_key = repartitioned.withColumn(
        ROSTER_PARTITION_COLUMN, col("skl_oid")
    )
    sorted_rosters = with_partition_key.sortWithinPartitions(
        ROSTER_PARTITION_COLUMN, "roster_no"
    )
    sorted_rosters.write.parquet(
        parent_dir.url(staging_name), partitionBy=ROSTER_PARTITION_COLUMN
    )
    if export_dir.exists():
        parent_dir.move(name, f"{name}.previous/{run_id}")
    parent_dir.move(staging_name, name)
    return [export_dir.url(name) for name in list_entries()]


def count_students(
    student: DataFrame,
    person: DataFrame,
    school: DataFrame,
    student_school: DataFrame,
    settings: EnrichmentSettings,
) -> DataFrame:
    """Count active, Catholic and online students per `level`: `grade`, `school` and `district`."""
    metrics = {
        "n_students": lit(True),
        "n_catholic": as_column("Catholic?"),
        "n_isidore": col(ONLINE_FLAG) == 1,
    }
    per_grade = (
        _get_active_students(student)
        .transform(flag_online_members, student_school, school, settings)
        .transform(update_details, person, school, select_person_details("Catholic?"))
        .groupBy(
            "std_skl_oid",
            upper(rtrim(strip_collation("std_grade_level"))).alias("grade"),
        )
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    # A rollup of empty input has no grand total, so add a zero-count row to guarantee one.
    zero_row = create_local_dataframe(student.sparkSession, [(0,)], "n_students bigint")
    level = (
        when(grouping("std_skl_oid") == 1, "district")
        .when(grouping("grade") == 1, "school")
        .otherwise("grade")
    )
    return (
        per_grade.unionByName(zero_row, allowMissingColumns=True)
        .rollup("std_skl_oid", "grade")
        .agg(
            level.alias("level"),
            *(zeroifnull(F.sum(name)).alias(name) for name in metrics),
        )
        .where((col("n_students") > 0) | (col("level") == "district"))
        .select("level", "std_skl_oid", "grade", *metrics)
    )


def _get_active_students(student: DataFrame) -> DataFrame:
    return student.where(is_active_student()).select(
        "std_oid", "std_psn_oid", "std_skl_oid", "std_grade_level"
    )
