"""Fixed schema of the stored student table. Downstream reports depend on it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.replication.layout import View

# Standard student columns in source order: keys first, then attributes.
_NAMED_COLUMNS = """
    std_oid std_org_oid_1 std_org_oid_2 std_org_oid_3 std_org_oid_4 std_org_oid_5 std_psn_oid
    std_skl_oid std_skl_oid_next std_skl_oid_summer std_sca_oid std_sca_oid_next
    std_ctj_oid_1 std_ctj_oid_2 std_ctj_oid_3 std_sxa_oid_current
    std_guid std_guid_2 std_guid_3 std_name_view std_adrs_view std_id_local std_id_state std_yog
    std_grade_level std_homeroom std_homeroom_next std_hr_teacher_view std_hr_next_teacher_view
    std_locker std_enrollment_status std_enrollment_type_code std_program_of_study_code
    std_home_language_code std_calendar_code std_transfer_pending_ind std_rank_include_ind
    std_honor_roll_ind std_sped_status std_sped_type std_sped_referral
    std_sped_initial_eligibility std_sped_last_eligibility std_sped_last_review
    std_sped_next_review std_sped_last_evaluation std_sped_next_evaluation std_sped_exit_date
    std_academic_track_type_code std_id_med std_alert_view std_quick_status std_courier_ind
    std_at_risk_view std_migration_date std_graduation_history_notes
""".split()

# Custom fields used by the district, as (series, numbers), in schema order.
_CUSTOM_FIELDS = (
    ("a", (*range(1, 69), *range(89, 101))),
    ("b", (*range(1, 13), *range(14, 19), 22, *range(24, 30))),
    ("c", range(1, 11)),
    ("e", (1,)),
    ("a", (128, 131, 132, 134, 135)),
)

COPIED_COLUMNS = (
    *_NAMED_COLUMNS,
    *(
        f"std_field{series}_{number:03}"
        for series, numbers in _CUSTOM_FIELDS
        for number in numbers
    ),
)

EXTRACTED_AT = "timestamp"

# Columns added by the store. Enrichment populates all but the last two, which are reserved.
ADDED_COLUMNS = StructType(
    [
        StructField("Legal_Surname", StringType()),
        StructField("Legal_Firstname", StringType()),
        StructField("psn_email_01", StringType()),
        StructField("psn_gender_code", StringType()),
        StructField("psn_dob", DateType()),
        StructField("Catholic?", BooleanType()),
        StructField("Status in Canada", StringType()),
        StructField("CurrentSchool", StringType()),
        StructField("Arrival_Status", StringType()),
        StructField("Surname", StringType()),
        StructField("Firstname", StringType()),
        StructField("Isidore", IntegerType()),
        StructField(EXTRACTED_AT, TimestampNTZType()),
        StructField("Delivery Model", StringType()),
        StructField("Extended", StringType()),
    ]
)

STUDENT_VIEW = View(COPIED_COLUMNS, ADDED_COLUMNS, stamp=EXTRACTED_AT)


def build_student_view(
    student_df: DataFrame, extracted_at: datetime | None = None
) -> DataFrame:
    """Project students onto the 191-column schema for enrichment and set the extraction time."""
    return STUDENT_VIEW.apply(student_df, extracted_at)
