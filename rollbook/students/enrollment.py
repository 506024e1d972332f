"""Derive enrollment spells and point-in-time status from enrollment events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rollbook.functions.text import text_equals
from rollbook.operators.history import as_of_join, state_periods

ENTRY = "E"
WITHDRAWAL = "W"


def build_enrollment_spells(enrollment: DataFrame) -> DataFrame:
    """Build enrollment spells per student and school, each from an entry to the next withdrawal.

    Entries during an open spell and withdrawals outside of one are ignored. Same-day events are
    ordered by key. The exit date and code are null for an open spell.
    """
    keys = ["enr_std_oid", "enr_skl_oid"]
    is_entry = text_equals("enr_type", ENTRY)
    events = (
        enrollment.dropna(subset=[*keys, "enr_date"])
        .where(is_entry | text_equals("enr_type", WITHDRAWAL))
        .select(
            *keys,
            "enr_date",
            "enr_oid",
            "enr_code",
            when(is_entry, True).alias("enrolled"),
        )
    )
    spells = state_periods(
        events,
        keys,
        ["enr_date", "enr_oid"],
        "enrolled",
        closing_columns=["enr_date", "enr_code"],
    )
    return spells.select(
        *keys,
        col("period_no").cast("int").alias("spell_no"),
        col("enr_date").alias("entry_date"),
        col("closing.enr_date").alias("exit_date"),
        col("closing.enr_code").alias("exit_code"),
    )


def get_enrollment_as_of_attendance(
    attendance: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """As-of join each attendance record to the latest enrollment event for its student and school.

    `withdrawn` flags attendance recorded after the student withdrew.
    """
    joined = as_of_join(
        attendance.select("att_oid", "att_std_oid", "att_skl_oid", "att_date"),
        enrollment.select(
            "enr_oid",
            "enr_std_oid",
            "enr_skl_oid",
            "enr_date",
            "enr_type",
            "enr_arrival_status",
        ),
        on={"att_std_oid": "enr_std_oid", "att_skl_oid": "enr_skl_oid"},
        row_time="att_date",
        event_time="enr_date",
        tiebreak="enr_oid",
    )
    is_withdrawn = text_equals(col("event.enr_type"), WITHDRAWAL)
    return joined.select(
        "att_oid",
        "event.enr_oid",
        "event.enr_date",
        col("event.enr_arrival_status").alias("arrival_status"),
        coalesce(is_withdrawn, lit(False)).alias("withdrawn"),
    )
