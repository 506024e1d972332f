"""Student contact lists and household grouping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    ltrim,
    sort_array,
    struct,
    zeroifnull,
)

from rollbook.functions.text import strip_collation, fold_or_null
from rollbook.operators.graphs import connected_components, edges_by_shared_value
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize


def build_contact_lists(
    student: DataFrame, student_contact: DataFrame, person: DataFrame
) -> DataFrame:
    """Return each student's contact count, primary contact and ordered email addresses.

    Only contacts with a person record count. They are ranked by minimum priority value, nulls last,
    and then by key. Shared email addresses are deduplicated, keeping the first occurrence.
    """
    email = fold_or_null(ltrim(strip_collation("psn_email_01")))
    person_emails = person.select("psn_oid", email.alias("email"))
    contacts = student_contact.groupBy(
        col("ctj_std_oid").alias("std_oid"), "ctj_psn_oid"
    ).agg(F.min("ctj_priority").alias("priority"))
    rank = struct(col("priority").isNull(), "priority", "ctj_psn_oid")
    per_email = (
        lookup_join(
            contacts, person_emails.distinct(), {"ctj_psn_oid": "psn_oid"}, "inner"
        )
        .groupBy("std_oid", "email")
        .agg(F.min(rank).alias("rank"), count("*").alias("n_contacts"))
    )
    ranked_emails = sort_array(collect_list(struct("rank", "email")))
    per_student = per_email.groupBy("std_oid").agg(
        F.sum("n_contacts").alias("n_contacts"),
        F.min("rank")["ctj_psn_oid"].alias("first_psn_oid"),
        array_join(ranked_emails["email"], ",").alias("emails"),
    )
    all_students = student.select("std_oid").join(per_student, "std_oid", "left")
    return all_students.fillna({"n_contacts": 0, "emails": ""})


def find_households(student: DataFrame, student_contact: DataFrame) -> DataFrame:
    """Group students into households: connected components of those living with the same adult.

    The household ID is its minimum student key. A student with no recorded co-resident adult forms
    a single-student household.
    """
    students = student.select("std_oid")
    lives_with = student_contact.where(
        col("ctj_lives_with_ind") & col("ctj_psn_oid").isNotNull()
    ).select(col("ctj_std_oid").alias("std_oid"), col("ctj_psn_oid").alias("adult"))
    links = materialize(
        lookup_join(lives_with, students, ["std_oid"], "left_semi"), "links"
    )
    components = connected_components(edges_by_shared_value(links, "std_oid", "adult"))

    # An adult's students share a household, so assign each adult to one to avoid double counting.
    student_per_adult = links.groupBy("adult").agg(F.min("std_oid").alias("std_oid"))
    adult_counts = student_per_adult.groupBy("std_oid").count()
    members = (
        students.join(
            components.withColumnRenamed("node", "std_oid"), "std_oid", "left"
        )
        .withColumn("household_id", coalesce("component", "std_oid"))
        .select("std_oid", "household_id")
    )
    households = (
        members.join(adult_counts, "std_oid", "left")
        .groupBy("household_id")
        .agg(
            count("*").alias("n_students"), zeroifnull(F.sum("count")).alias("n_adults")
        )
    )
    return lookup_join(members, households, ["household_id"], "inner")
