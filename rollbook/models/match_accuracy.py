"""Evaluation of proposed duplicate persons against clerical review decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor, greatest, least, max_by, when

_PROPOSAL_KEYS = ["psn_oid_a", "psn_oid_b"]
_REVIEW_KEYS = ["rvw_psn_oid", "rvw_other_oid"]


def compare_with_reviews(
    proposals: DataFrame, person_review: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Count review decisions for the proposed pairs in equal-width probability bins.

    Each bin is identified by its `min_probability`, which is null for reviewed pairs that were not
    proposed. The counts help choose a probability threshold for clerical review. The latest
    decided review of each pair is used, regardless of the order of its keys.
    """
    latest_decisions = (
        person_review.dropna(subset=[*_REVIEW_KEYS, "rvw_same_ind"])
        .groupBy(least(*_REVIEW_KEYS), greatest(*_REVIEW_KEYS))
        .agg(max_by("rvw_same_ind", "rvw_id"))
        .toDF(*_PROPOSAL_KEYS, "same")
    )
    probability = col("probability")
    is_match = col("same")
    bin_index = when(probability == 1, n_bins - 1).otherwise(
        floor(probability * n_bins)
    )
    return (
        proposals.join(latest_decisions, _PROPOSAL_KEYS, "full")
        .groupBy((bin_index / n_bins).alias("min_probability"))
        .agg(
            count_if(is_match).alias("n_same"),
            count_if(~is_match).alias("n_different"),
            count_if(is_match.isNull()).alias("n_undecided"),
        )
    )
