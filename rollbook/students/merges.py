"""Propagate manual merges of person records to the tables that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from rollbook.operators.graphs import resolve_pointers
from rollbook.operators.joins import lookup_join
from rollbook.scratch import frees_scratch, materialize


@frees_scratch
def trace_merges(person: DataFrame, person_review: DataFrame) -> DataFrame:
    """Resolve the merge chain of each `psn_oid` to an `outcome` and a `survivor_oid`, if any.

    The latest "same person" review decision overrides the record's own merge pointer. The outcome
    is `unchanged`, `repointed`, `dangling` if the chain references a missing record, or `loop`.
    """
    latest_matches = (
        person_review.where(col("rvw_same_ind") & col("rvw_other_oid").isNotNull())
        .groupBy(col("rvw_psn_oid").alias("psn_oid"))
        .agg(max_by("rvw_other_oid", "rvw_id").alias("verdict"))
    )
    persons = person.select("psn_oid", "psn_merged_oid").dropDuplicates(["psn_oid"])
    successor = coalesce("verdict", "psn_merged_oid").alias("successor")
    links = materialize(
        persons.join(latest_matches, "psn_oid", "left").select("psn_oid", successor)
    )
    paths = resolve_pointers(links, "psn_oid", "successor").withColumnRenamed(
        "node", "psn_oid"
    )
    outcome = when(col("outcome") == "resolved", "repointed").otherwise(col("outcome"))
    return links.join(paths, "psn_oid", "left").select(
        "psn_oid",
        coalesce(outcome, lit("unchanged")).alias("outcome"),
        col("end").alias("survivor_oid"),
    )


def remap_to_survivors(df: DataFrame, foreign_key: str, merges: DataFrame) -> DataFrame:
    """Remap `foreign_key` to the surviving keys from `trace_merges`, leaving other data unchanged."""
    survivors = merges.select("psn_oid", "survivor_oid").dropna()
    joined = lookup_join(df, survivors, {foreign_key: "psn_oid"})
    return joined.withColumn(foreign_key, coalesce("survivor_oid", foreign_key)).drop(
        "survivor_oid"
    )
