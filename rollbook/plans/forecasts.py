"""Early-warning predictions from models trained on previous school years."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.models.absences import forecast_spring_absences
from rollbook.models.no_show import score_no_shows
from rollbook.plans.extract import SETTINGS, Extract, read_tables
from rollbook.students.rules import EnrichmentSettings


def predict_no_show(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Predict the no-show probability of each enrollment in the current school year."""
    tables = read_tables(spark, extract, ["student_enrollment", "student", "school"])
    return score_no_shows(*tables.values(), settings.cutoff)


def predict_student_absences(
    spark: SparkSession, extract: Extract, settings: EnrichmentSettings = SETTINGS
) -> DataFrame:
    """Forecast each active student's days absent in spring from autumn attendance."""
    tables = read_tables(spark, extract, ["student", "student_attendance"])
    return forecast_spring_absences(*tables.values(), year=settings.cutoff.year + 1)
