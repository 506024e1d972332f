"""Builders for test input data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from rollbook.frames import create_local_dataframe
from rollbook.replication.dictionary import DataDictionary

UNIQUE_TABLES = ("data_table", "data_field", "data_field_config", "school", "student")
TABLES_WITH_DUPLICATES = (
    "replication_registry",
    "person",
    "person_change",
    "student_school",
    "student_enrollment",
    "student_attendance",
    "student_contact",
    "school_calendar",
    "student_attendance_later",
    "person_review",
)
_NON_NULL_COLUMNS = {"chg_op", "chg_time", "chg_received", "psn_oid"}


def write_dirty_extract(source_dir: str, output_dir: Path) -> str:
    """Write a copy of an extract with injected nulls, key skew and duplicates.

    Values are nulled at random. To skew join keys, about a third of a table's rows are reassigned
    to one student, school or person. In tables that allow duplicates, a single row is then
    repeated until it makes up a third of the table.
    """
    rng = random.Random(7)
    tables = {
        t: pq.read_table(f"{source_dir}/{t}.parquet")
        for t in UNIQUE_TABLES + TABLES_WITH_DUPLICATES
    }
    student = next(
        row
        for row in tables["student"].to_pylist()
        if row["std_enrollment_status"] == "Active"
    )
    student_id = student["std_oid"]
    school_id = student["std_skl_oid"]
    person_id = student["std_psn_oid"]
    hot_keys = {
        "student": {"std_psn_oid": person_id, "std_skl_oid": school_id},
        "person_change": {"psn_oid": person_id},
        "student_school": {"ssk_std_oid": student_id},
        "student_enrollment": {"enr_std_oid": student_id, "enr_skl_oid": school_id},
        "student_attendance": {"att_std_oid": student_id, "att_skl_oid": school_id},
        "student_contact": {"ctj_psn_oid": person_id},
    }
    for name, table in tables.items():
        # Deduplicate before mutating, because rows that share a key must remain identical.
        records = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        nullable_columns = [
            column
            for column in table.column_names[1:]
            if column not in _NON_NULL_COLUMNS
        ]
        for record in records:
            if rng.random() < 1 / 3:
                record.update(hot_keys.get(name, {}))
            record.update(
                {column: None for column in nullable_columns if rng.random() < 0.05}
            )
        if name in TABLES_WITH_DUPLICATES:
            records += [rng.choice(records)] * (len(records) // 2)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_dictionary(
    spark: SparkSession, table_name: str, *fields: dict
) -> DataDictionary:
    """Build a one-table data dictionary. Each field gets a config row unless `config` is False."""
    field_rows, config_rows = [], []
    for index, field in enumerate(fields):
        field_id = f"F{index:03}"
        field_rows.append(
            (field_id, "T", field["name"], field.get("system", 0), field.get("length"))
        )
        if field.get("config", True):
            settings = (
                field.get("enabled", 1),
                field.get("type"),
                field.get("required"),
            )
            config_rows.append(
                (f"C{index:03}", field_id, field.get("label"), *settings)
            )
    return DataDictionary(
        create_local_dataframe(
            spark, [("T", table_name)], "tbl_oid string, tbl_database_name string"
        ),
        create_local_dataframe(
            spark,
            field_rows,
            "fld_oid string, fld_tbl_oid string, fld_database_name string,"
            " fld_system_use_only_ind int, fld_database_length int",
        ),
        create_local_dataframe(
            spark,
            config_rows,
            "fdd_oid string, fdd_fld_oid string, fdd_user_name_short string, fdd_enabled_ind int,"
            " fdd_user_type string, fdd_required_ind int",
        ),
    )
