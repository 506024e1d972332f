"""Evaluate each model on held-out data against a simple baseline."""

from datetime import date
from hashlib import sha256

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from rollbook.models.absences import forecast_spring_absences
from rollbook.models.no_show import score_no_shows
from rollbook.models.person_matching import propose_duplicates
from rollbook.plans import forecasts
from rollbook.plans.extract import SETTINGS, read_table, read_tables
from rollbook.plans.persons import match_similar_persons
from tests.helpers import connect_duckdb, rows

CODE_SHARES_SQL = """
WITH events AS (
    SELECT DISTINCT enr_oid, enr_date < DATE '2020-09-08' AS earlier,
           lower(rtrim(enr_code, ' ')) AS code,
           CASE lower(rtrim(enr_arrival_status, ' ')) WHEN 'no show' THEN 1 WHEN 'arrived' THEN 0
           END AS outcome
    FROM student_enrollment
)
SELECT enr_oid, outcome,
       coalesce(avg(outcome) FILTER (earlier) OVER (PARTITION BY code),
                avg(outcome) FILTER (earlier) OVER ()) AS baseline
FROM events QUALIFY NOT earlier
"""


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", -0.02), ("sf0.1", 0.01)])
def test_no_show_auc_against_per_code_rate_baseline(spark, data_dir, scale, margin):
    extract_dir = str(data_dir / scale)
    expected = connect_duckdb(extract_dir).execute(CODE_SHARES_SQL).df()
    scored = forecasts.predict_no_show(spark, extract_dir).toPandas()
    assert sorted(scored.enr_oid) == sorted(expected.enr_oid)
    assert scored.p_no_show.between(0, 1).all()

    labeled = scored.merge(expected).dropna(subset="outcome")
    assert (labeled.label == labeled.outcome).all() and len(
        labeled
    ) == scored.label.count()
    baseline_auc = area_under_curve(labeled.label, labeled.baseline)
    assert area_under_curve(labeled.label, labeled.p_no_show) >= baseline_auc + margin


def test_post_cutoff_statuses_do_not_leak_into_no_show_scores(spark, rough_extract):
    enrollment, *other_tables = read_tables(
        spark, rough_extract, ["student_enrollment", "student", "school"]
    ).values()
    pre_cutoff = col("enr_date") < SETTINGS.cutoff
    altered = enrollment.withColumn(
        "enr_arrival_status",
        when(pre_cutoff, col("enr_arrival_status")).otherwise("No Show"),
    )
    before, after = (
        dict(
            score_no_shows(events, *other_tables, SETTINGS.cutoff)
            .drop("label")
            .collect()
        )
        for events in (enrollment, altered)
    )
    assert after == pytest.approx(before, abs=1e-5)


def test_no_show_scores_without_training_data(spark, small_extract):
    tables = read_tables(
        spark, small_extract, ["student_enrollment", "student", "school"]
    )
    scores = score_no_shows(*tables.values(), cutoff=date(1990, 1, 1))
    assert set(rows(scores.select("p_no_show"))) == {(0.5,)}


def test_absence_forecast_beats_autumn_count_baseline(spark, extract):
    forecast = forecasts.predict_student_absences(spark, extract).toPandas()
    actual = forecast.days_actual
    assert (forecast.days_predicted >= 0).all()
    assert forecast.days_predicted.corr(actual) > forecast.days_before.corr(actual)
    assert forecast.days_predicted.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_absent_day_counts_match_duckdb(spark, rough_extract):
    expected = connect_duckdb(rough_extract).execute("""
        SELECT std_oid,
               count(DISTINCT att_date) FILTER (att_date BETWEEN '2020-09-01' AND '2021-01-31'),
               count(DISTINCT att_date) FILTER (att_date BETWEEN '2021-02-01' AND '2021-05-31')
        FROM student LEFT JOIN student_attendance ON att_std_oid = std_oid AND att_absent_ind
        WHERE lower(rtrim(std_enrollment_status, ' ')) = 'active' GROUP BY ALL
        """)
    forecast = forecasts.predict_student_absences(spark, rough_extract)
    assert rows(forecast.drop("days_predicted")).keys() == set(expected.fetchall())


@pytest.mark.parametrize("first_day", ["2019-09-01", "2020-09-01"])
def test_spring_attendance_does_not_leak_into_forecast(spark, small_extract, first_day):
    student = read_table(spark, small_extract, "student")
    attendance = read_table(spark, small_extract, "student_attendance")
    attendance = attendance.where(col("att_date") >= first_day)
    with_spring = forecast_spring_absences(student, attendance, 2021)
    no_spring = forecast_spring_absences(
        student, attendance.where("att_date < '2021-02-01'"), 2021
    )
    assert rows(with_spring.drop("days_actual")) == rows(no_spring.drop("days_actual"))


def test_duplicate_recall_on_held_out_merges(spark, data_dir):
    person = read_table(spark, str(data_dir / "sf0.1"), "person")
    is_held_out = xxhash64("psn_oid") > 0
    masked = person.withColumn(
        "psn_merged_oid", when(~is_held_out, col("psn_merged_oid"))
    )
    unmerged_ids = {
        key for (key,) in rows(masked.where("psn_merged_oid IS NULL").select("psn_oid"))
    }
    merges = rows(person.where(is_held_out).select("psn_oid", "psn_merged_oid"))
    expected_pairs = [(a, b) for a, b in merges if a != b and b in unmerged_ids]

    proposed = rows(propose_duplicates(masked).select("psn_oid_a", "psn_oid_b"))
    true_positives = [
        pair for pair in expected_pairs if tuple(sorted(pair)) in proposed
    ]
    assert len(expected_pairs) > 300
    assert len(true_positives) / len(expected_pairs) > 0.85


def test_matches_typos_but_not_relatives_or_placeholders(spark, frame, extract):
    # Synthetic records: a duplicated person, a twin, and an unrelated person with placeholder values.
    dob = date(2009, 4, 5)
    placeholder_dob = date(1901, 1, 1)
    placeholder_email = "none@office.invalid"
    synthetic = frame(
        "psn_oid string, psn_name_first string, psn_name_last string, psn_dob date,"
        " psn_email_01 string",
        ("new-1", "Marisol", "Quennell", dob, "mq@post.example"),
        ("new-2", "MARISOL ", "Quenell", dob, None),
        ("new-3", "Tobiah", "Quennell", dob, "tobiah@post.example"),
        ("new-4", "Odalys", "Brightwater", placeholder_dob, placeholder_email),
        ("new-5", "Ferelith", "Brightwater", placeholder_dob, placeholder_email),
        ("new-6", None, None, None, None),
    )
    person = read_table(spark, extract, "person").unionByName(
        synthetic, allowMissingColumns=True
    )
    proposed = propose_duplicates(person).where("psn_oid_b LIKE 'new-%'")
    assert rows(proposed.select("psn_oid_a", "psn_oid_b", "differences")).keys() == {
        ("new-1", "new-2", "last_name")
    }


def test_proposals_are_distinct_pairs_of_unmerged_records(spark, rough_extract):
    pairs = rows(
        match_similar_persons(spark, rough_extract).select("psn_oid_a", "psn_oid_b")
    )
    merged = connect_duckdb(rough_extract).execute(
        "SELECT psn_oid FROM person WHERE psn_merged_oid NOTNULL"
    )
    assert set(pairs.values()) == {1}
    assert all(a < b for a, b in pairs)
    assert not {key for pair in pairs for key in pair} & {
        key for (key,) in merged.fetchall()
    }


def test_candidates_include_all_similar_pairs_and_exclude_placeholders(
    spark, frame, extract
):
    # Synthetic records: a duplicate pair with a similarly named twin, two siblings, and many
    # people sharing placeholder values.
    dob = date(2009, 4, 5)
    placeholders = (date(1901, 1, 1), "F", "none@office.invalid", "000")
    shared_contact = ("q@post.example", "555-0100")
    synthetic = frame(
        "psn_oid string, psn_name_first string, psn_name_last string, psn_dob date,"
        " psn_gender_code string, psn_email_01 string, psn_phone_01 string",
        ("new-0", "Daniel", "Quennell", dob, "M", None, None),
        ("new-1", "Daniela", "Quennell", dob, "F", None, None),
        ("new-2", "Daniele", "Quennell", dob, "F", None, None),
        ("new-3", "Mario", "Quillon", date(1970, 1, 2), "M", *shared_contact),
        ("new-4", "Maria", "Quillon", None, "F", *shared_contact),
        *(
            (f"new-x{n}", sha256(bytes(n)).hexdigest()[:12], "Doe", *placeholders)
            for n in range(5000)
        ),
    )
    person = read_table(spark, extract, "person").unionByName(
        synthetic, allowMissingColumns=True
    )
    proposed = propose_duplicates(person, min_probability=0).where(
        "psn_oid_a LIKE 'new-%'"
    )
    probabilities = {
        (row.psn_oid_a, row.psn_oid_b): row.probability for row in proposed.collect()
    }
    assert len(probabilities) == 4
    assert probabilities["new-1", "new-2"] > max(0.5, probabilities["new-0", "new-1"])
    assert probabilities["new-3", "new-4"] < 0.5


def test_forecast_fits_labels_with_ten_training_examples(frame):
    student = frame(
        "std_oid string, std_enrollment_status string",
        *((str(n), "Active") for n in range(10)),
    )

    def predict_absent_days(spring_to_autumn_ratio: int) -> float:
        monthly_factors = {
            (2019, 10): 1,
            (2020, 3): spring_to_autumn_ratio,
            (2020, 10): 1,
        }
        attendance = frame(
            "att_std_oid string, att_date date, att_absent_ind boolean, att_tardy_ind boolean",
            *(
                (str(n), date(*month, day + 1), True, False)
                for n in range(10)
                for month, factor in monthly_factors.items()
                for day in range((n + 1) * factor)
            ),
        )
        predictions = forecast_spring_absences(student, attendance, 2021)
        return predictions.where("days_before = 10").first().days_predicted

    assert [predict_absent_days(factor) for factor in (0, 3)] == pytest.approx(
        [0, 30], abs=0.1
    )


def test_rare_code_affects_no_show_score_despite_high_cardinality(frame):
    train_date = date(2019, 10, 1)
    cutoff = date(2020, 10, 1)
    events = [
        (f"code {n // 2}", train_date, ("Arrived", "No Show")[n % 2])
        for n in range(4000)
    ]
    events += [
        ("rare", train_date, "No Show"),
        ("rare", cutoff, None),
        ("code 7", cutoff, None),
    ]
    enrollment = frame(
        "enr_oid int, enr_code string, enr_date date, enr_arrival_status string",
        *((n, *event) for n, event in enumerate(events)),
    ).withColumns(dict.fromkeys(["enr_std_oid", "enr_skl_oid", "enr_type"], lit("x")))
    student = frame("std_oid string, std_yog int")
    school = frame("skl_oid string, skl_level_code string")
    rare, typical = (
        score_no_shows(enrollment, student, school, cutoff).orderBy("enr_oid").collect()
    )
    assert rare.p_no_show > typical.p_no_show + 0.002
