"""Early-warning forecast of each student's spring absences."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from rollbook.scratch import materialize_with_metrics
from rollbook.students.rules import is_active_student

_FEATURES = ["absent", "absent_lately", "late"]
_RIDGE_PENALTY = 0.01
# The spring term is four months long and the autumn term is five.
_SPRING_TO_AUTUMN_RATIO = 4 / 5


def forecast_spring_absences(
    student: DataFrame, attendance: DataFrame, year: int
) -> DataFrame:
    """Forecast each active student's absent days from February to May of `year`.

    A linear regression is trained to predict last spring's absences from the preceding autumn
    (September to January), then applied to this year's autumn. `days_before` counts autumn
    absences. `days_actual` counts spring absences to date and does not affect `days_predicted`.

    One training example is enough to fit the model. If no student has a record from the previous
    autumn, there is no training data, so this autumn's absence rate is extrapolated instead.
    """
    attendance_stats = _aggregate_attendance_by_student(attendance, year)
    active_students = student.where(is_active_student()).select("std_oid")
    # A student with no attendance records last autumn may not have been enrolled yet.
    was_enrolled = col("last_year.recorded") > 0
    history, metrics = materialize_with_metrics(
        active_students.join(attendance_stats, "std_oid", "left"),
        "history",
        examples=count_if(was_enrolled),
    )

    def get_current_count(name: str) -> Column:
        return zeroifnull(col("this_year")[name])

    if not metrics["examples"]:
        forecast = get_current_count("absent") * _SPRING_TO_AUTUMN_RATIO
    else:
        training_df = history.where(was_enrolled).select("last_year.*")
        model = LinearRegression(
            labelCol="spring", solver="normal", regParam=_RIDGE_PENALTY
        ).fit(
            VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
                training_df
            )
        )
        terms = (
            get_current_count(name) * float(w)
            for name, w in zip(_FEATURES, model.coefficients)
        )
        forecast = sum(terms, lit(model.intercept))
    return history.select(
        "std_oid",
        get_current_count("absent").cast("int").alias("days_before"),
        get_current_count("spring").cast("int").alias("days_actual"),
        F.round(greatest(forecast, lit(0.0)), 4).alias("days_predicted"),
    )


def _aggregate_attendance_by_student(attendance: DataFrame, year: int) -> DataFrame:
    day = col("att_date")
    daily_attendance = (
        attendance.where(day.between(date(year - 2, 9, 1), date(year, 5, 31)))
        .groupBy(col("att_std_oid").alias("std_oid"), day)
        .agg(
            bool_or("att_absent_ind").alias("absent"),
            bool_or("att_tardy_ind").alias("late"),
        )
    )

    def aggregate_school_year(spring_year: int) -> Column:
        is_autumn = day.between(date(spring_year - 1, 9, 1), date(spring_year, 1, 31))
        is_late_autumn = is_autumn & (day >= date(spring_year - 1, 12, 1))
        is_spring = day.between(date(spring_year, 2, 1), date(spring_year, 5, 31))
        return struct(
            count_if(is_autumn).alias("recorded"),
            count_if(is_autumn & col("absent")).alias("absent"),
            count_if(is_late_autumn & col("absent")).alias("absent_lately"),
            count_if(is_autumn & col("late")).alias("late"),
            count_if(is_spring & col("absent")).alias("spring"),
        )

    return daily_attendance.groupBy("std_oid").agg(
        aggregate_school_year(year - 1).alias("last_year"),
        aggregate_school_year(year).alias("this_year"),
    )
