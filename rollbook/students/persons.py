"""Entity resolution for person records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit, struct, when

from rollbook.functions.text import strip_collation, fold, fold_or_null
from rollbook.operators.graphs import (
    connected_components,
    drop_singleton_values,
    edges_by_shared_value,
    resolve_pointers,
)
from rollbook.operators.joins import join_ignore_case, mark_matches
from rollbook.scratch import materialize


def match_display_names(student: DataFrame, person: DataFrame) -> DataFrame:
    """Count the persons matching each student's display name ("Last, First"), ignoring case.

    Also returns the minimum matching person key and whether the student's linked person matches.
    Persons are aggregated by name first, to avoid join fan-out on common names.
    """
    display_name = concat(
        strip_collation("psn_name_last"), lit(", "), strip_collation("psn_name_first")
    )
    person_names = (
        person.select("psn_oid", fold(display_name).alias("name")).dropna().distinct()
    )
    per_name = person_names.groupBy("name").agg(
        count("*").alias("n_matches"), F.min("psn_oid").alias("first_psn_oid")
    )
    students = student.select(
        "std_oid",
        "std_name_view",
        "std_psn_oid",
        fold("std_name_view").alias("own_name"),
    )
    own_person_keys = {"std_psn_oid": "psn_oid", "own_name": "name"}
    return (
        join_ignore_case(students, per_name, {"std_name_view": "name"}, "left")
        .transform(mark_matches, person_names, own_person_keys, "own_person_matches")
        .select(
            "std_oid",
            "std_name_view",
            "n_matches",
            "first_psn_oid",
            "own_person_matches",
        )
        .fillna({"n_matches": 0})
    )


def find_survivors(person: DataFrame) -> DataFrame:
    """Resolve each merged record's merge chain to the surviving record, if there is one."""
    return resolve_pointers(person, "psn_oid", "psn_merged_oid").select(
        col("node").alias("psn_oid"),
        "outcome",
        col("end").alias("survivor_oid"),
        col("hops").cast("int"),
    )


def cluster_duplicates(person: DataFrame) -> DataFrame:
    """Transitively cluster records that share a birth date and either an email or a full name.

    Blank values never match. The cluster ID is its minimum person key.
    """
    email, last_name, first_name = map(
        fold_or_null, ("psn_email_01", "psn_name_last", "psn_name_first")
    )
    identifiers = array(
        when(email.isNotNull(), array(email)),
        when(
            last_name.isNotNull() & first_name.isNotNull(), array(last_name, first_name)
        ),
    )
    match_keys = (
        person.select("psn_oid", "psn_dob", explode(identifiers).alias("identifier"))
        .dropna()
        .select("psn_oid", struct("psn_dob", "identifier").alias("identity"))
    )
    shared_keys = materialize(
        drop_singleton_values(match_keys, "identity"), "identities"
    )
    clusters = connected_components(
        edges_by_shared_value(shared_keys, "psn_oid", "identity")
    )
    return clusters.toDF("psn_oid", "cluster_id", "n_persons")
