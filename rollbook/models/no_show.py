"""Prediction of the probability that an enrolled student is a no-show."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat_ws,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from rollbook.functions.text import fold, text_equals
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize_with_metrics, create_scratch_dir

# L2 regularization (prior precision) that keeps weights of rare codes and small schools near zero.
_SHRINKAGE = 20.0


def score_no_shows(
    enrollment: DataFrame,
    student: DataFrame,
    school: DataFrame,
    cutoff: date,
    n_features: int = 2**16,
) -> DataFrame:
    """Train on enrollments before `cutoff` and predict `p_no_show` for those on or after it.

    `label` is 1 for a no-show, 0 for an arrival and null otherwise. It is returned for evaluation
    and does not affect the scores. The model is a logistic regression on categorical features, so
    it is trained on distinct examples weighted by count and never iterates over the full table.
    Codes are free text with no fixed list, so every value, however rare, is hashed into one of
    `n_features` buckets.
    """
    examples = _build_examples(enrollment, student, school)
    training_df = examples.where((col("enr_date") < cutoff) & col("label").isNotNull())
    weighted_df, metrics = materialize_with_metrics(
        training_df.groupBy("traits", "label").count(),
        "examples",
        examples=zeroifnull(F.sum("count")),
        no_shows=zeroifnull(F.sum(col("count") * col("label"))),
    )
    scoring_df = examples.where(col("enr_date") >= cutoff)
    if metrics["no_shows"] in (0, metrics["examples"]):
        probability = lit((metrics["no_shows"] + 1) / (metrics["examples"] + 2))
    else:
        encoder = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=n_features
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_SHRINKAGE / metrics["examples"],
            standardization=False,
        )
        # Save and reload: a newly fitted model references its session, so it is not serializable.
        model_path = f"{create_scratch_dir(weighted_df.sparkSession, 'model')}/model"
        regression.fit(encoder.transform(weighted_df)).save(model_path)
        scoring_df = LogisticRegressionModel.load(model_path).transform(
            encoder.transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "enr_oid", "label", F.round(probability, 6).alias("p_no_show")
    )


def _build_examples(
    enrollment: DataFrame, student: DataFrame, school: DataFrame
) -> DataFrame:
    """Return one row per enrollment, with features such as `code=re-entry` in `traits`.

    Null is its own category. The student's current status is excluded to avoid target leakage.
    """
    status = "enr_arrival_status"
    label = when(text_equals(status, "No Show"), 1).when(
        text_equals(status, "Arrived"), 0
    )
    columns = [
        "enr_oid",
        "enr_std_oid",
        "enr_skl_oid",
        "enr_date",
        "enr_code",
        "enr_type",
    ]
    schools = school.select("skl_oid", "skl_level_code")
    students = student.select("std_oid", "std_yog")
    events = (
        enrollment.select(*columns, label.alias("label"))
        .distinct()
        .transform(lookup_join, schools, {"enr_skl_oid": "skl_oid"})
        .transform(lookup_join, students, {"enr_std_oid": "std_oid"})
    )
    school_year_end = year(add_months("enr_date", 6))
    features = {
        "code": fold("enr_code"),
        "type": fold("enr_type"),
        "month": month("enr_date"),
        "years_to_graduation": col("std_yog").cast("long") - school_year_end,
        "level": fold("skl_level_code"),
        "school": col("enr_skl_oid"),
    }
    feature_terms = [
        concat_ws("=", lit(name), value) for name, value in features.items()
    ]
    return events.select(
        "enr_oid", "enr_date", "label", array(*feature_terms).alias("traits")
    )
