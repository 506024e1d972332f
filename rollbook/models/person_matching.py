"""Probabilistic record linkage, trained on past merges, to propose duplicate persons for review.

Pairs are scored as in Fellegi and Sunter, "A theory for record linkage" (1969). Each field of a
pair has a comparison level: equal, typo (edit distance 1) or different. Its match weight reflects
how much more often that level occurs among merged records than among random pairs. Equal values
get a term frequency adjustment, so sharing a rare name is stronger evidence than sharing a common
one. Placeholder values, which clerks enter for missing data, carry no weight.

Relatives often share a surname, email and phone, so those fields are not independent. Each pair is
therefore also scored against pairs from the same household who are clearly different people.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    nullif,
    overlay,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.frames import create_local_dataframe, union_all
from rollbook.functions.text import strip_collation
from rollbook.operators.graphs import drop_singleton_values, edges_by_shared_value
from rollbook.operators.joins import lookup_join, mark_matches
from rollbook.operators.shape import unpivot_non_null
from rollbook.scratch import materialize, materialize_with_metrics
from rollbook.session import get_shuffle_partitions

_COLUMNS = {
    "first_name": "psn_name_first",
    "last_name": "psn_name_last",
    "legal_first_name": "psn_legal_first",
    "legal_last_name": "psn_legal_last",
    "birth_date": "psn_dob",
    "email": "psn_email_01",
    "phone": "psn_phone_01",
    "gender": "psn_gender_code",
}
_NAME_FIELDS = ("first_name", "last_name")
_DETAIL_FIELDS = ("birth_date", "email", "phone")
_FIELDS = (*_NAME_FIELDS, *_DETAIL_FIELDS, "gender")
_HOUSEHOLD_FIELDS = ("last_name", "email", "phone")
_COMPARISON_LEVELS = ("equal", "typo", "different")
_WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"
# Target number of profiles per salt bucket when self-joining on a signature.
_PROFILES_PER_SALT_BUCKET = 256
# A detail value is a placeholder if its frequency exceeds the field's average by this factor.
_PLACEHOLDER_FACTOR = 10


@dataclass(frozen=True)
class _MatchModel:
    """Prior log odds of a match versus unrelated and household pairs, and per-field weights.

    `evidence` holds the `weight` and `household_weight` for each `field` and `level`, and
    `max_bearers`, the frequency above which a value is treated as a placeholder.
    """

    prior: float
    household_prior: float
    evidence: DataFrame


def propose_duplicates(
    person: DataFrame, min_probability: float = 0.5, max_random_pairs: int = 10_000
) -> DataFrame:
    """Return pairs of unmerged records that are likely duplicates, with details for review.

    `psn_oid_a` is the smaller key. `differences` lists the fields on which the records disagree.
    Exact duplicates are paired with the one that has the smallest key, which represents them in all
    other pairs. Training uses all merges and households, and up to `max_random_pairs` random pairs.
    """
    records, metrics = materialize_with_metrics(
        _normalize_records(person),
        "persons",
        persons=count("*"),
        merges=count("merged_into"),
        **{field: count(field) for field in _FIELDS},
        **{
            f"distinct_{field}": approx_count_distinct(field)
            for field in _DETAIL_FIELDS
        },
    )
    unmerged = records.where(col("merged_into").isNull())
    model = _fit_model(records, unmerged, metrics, max_random_pairs)
    # The pair itself accounts for two occurrences of a shared value.
    value_counts = (
        unpivot_non_null(records, _FIELDS).groupBy("column_name", "value").count()
    )
    common_values = materialize(
        value_counts.where(col("count") > 2).toDF("field", "value", "count")
    )
    placeholders = common_values.join(model.evidence, "field").where(
        col("count") > col("max_bearers")
    )
    candidates = _join_pair_records(
        _generate_candidate_pairs(unmerged, placeholders), unmerged
    )
    return _score_pairs(candidates, common_values, model).where(
        col("probability") >= min_probability
    )


def _normalize_records(person: DataFrame) -> DataFrame:
    values = [
        nullif(
            lower(btrim(strip_collation(column), lit(_WHITESPACE_CHARS))), lit("")
        ).alias(field)
        for field, column in _COLUMNS.items()
    ]
    display_name = concat_ws(
        ", ", strip_collation("psn_name_last"), strip_collation("psn_name_first")
    )
    return person.select(
        "psn_oid",
        col("psn_merged_oid").alias("merged_into"),
        display_name.alias("name"),
        *values,
    ).distinct()


def _generate_candidate_pairs(records: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Return the keys `a`, `b` of record pairs that share a blocking signature.

    The records must agree on a detail field (birth date, email or phone) and on one name. In
    addition, the other name must be at most a typo apart, or both legal names or a second detail
    must agree. Two placeholders do not count as two details, since they carry no evidence.
    """

    def hash_fields(*fields: str) -> Column:
        return when(
            concat(*fields).isNotNull(), xxhash64(lit(" ".join(fields)), *fields)
        )

    blocks = [
        struct(
            hash_fields(detail, name).alias("block"),
            col(other_name).alias("other_name"),
            hash_fields(detail).alias("detail"),
            hash_fields(other_detail).alias("other_detail"),
        )
        for detail, other_detail in zip(
            _DETAIL_FIELDS, _DETAIL_FIELDS[1:] + _DETAIL_FIELDS[:1]
        )
        for name, other_name in permutations(_NAME_FIELDS)
    ]
    legal_names = hash_fields(*(f"legal_{name}" for name in _NAME_FIELDS)).alias(
        "legal_names"
    )
    profile_hash = xxhash64(to_json(struct(*_COLUMNS))).alias("profile")
    block_members = records.select(
        "psn_oid", profile_hash, legal_names, inline(array(*blocks))
    )
    placeholder_hashes = placeholders.select(xxhash64("field", "value").alias("hash"))
    second_detail = when(~(col("filler") & col("other_filler")), col("other_detail"))
    secondary_keys = concat(
        _deletion_variant_hashes("other_name"), array("legal_names", second_detail)
    )
    signatures = materialize(
        drop_singleton_values(block_members.where(col("block").isNotNull()), "block")
        .transform(mark_matches, placeholder_hashes, {"detail": "hash"}, "filler")
        .transform(
            mark_matches, placeholder_hashes, {"other_detail": "hash"}, "other_filler"
        )
        .select("psn_oid", "profile", "block", explode(secondary_keys).alias("mark"))
        .dropna()
        .select("psn_oid", "profile", xxhash64("block", "mark").alias("signature"))
    )
    exact_duplicates = edges_by_shared_value(
        signatures.drop("signature").distinct(), "psn_oid", "profile"
    )
    profiles = signatures.groupBy("signature", "profile").agg(
        F.min("psn_oid").alias("psn_oid")
    )
    return exact_duplicates.unionByName(_self_join_on_signature(profiles)).distinct()


def _self_join_on_signature(profiles: DataFrame) -> DataFrame:
    """Generate all pairs per signature with a salted self-join, as similarity is not transitive."""
    signature_counts = profiles.groupBy("signature").count().where(col("count") > 1)
    with_counts = materialize(
        lookup_join(profiles, signature_counts, ["signature"], "inner"), "profiles"
    )
    n_salts = ceil(col("count") / _PROFILES_PER_SALT_BUCKET)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated = with_counts.select(
        "signature", all_salts.alias("lane"), col("psn_oid").alias("a")
    )
    salt = pmod(xxhash64("psn_oid"), n_salts)
    salted = with_counts.select(
        "signature", salt.alias("lane"), col("psn_oid").alias("b")
    )
    return (
        replicated.repartition(
            get_shuffle_partitions(profiles.sparkSession), "signature", "lane"
        )
        .join(salted, ["signature", "lane"])
        .where(col("a") < col("b"))
        .select("a", "b")
    )


def _deletion_variant_hashes(column: str) -> Column:
    """Hash a name and its single-character deletions. Names one edit apart share a hash."""
    positions = sequence(lit(1), length(column) + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(overlay(column, lit(""), pos, 1))
    )
    return coalesce(hashes, array())


def _join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Replace the keys `a` and `b` with structs of their full records."""
    record_lookup = records.select("psn_oid", struct("*").alias("record"))
    for side in ("a", "b"):
        joined = lookup_join(pairs, record_lookup, {side: "psn_oid"}, "inner")
        pairs = joined.withColumn(side, col("record")).drop("record")
    return pairs


def _compare_fields(pairs: DataFrame) -> DataFrame:
    """Return a row per pair and field populated in both, with its `level` and shared `value`."""

    def compare(field: str) -> Column:
        a, b = col("a")[field], col("b")[field]
        shared = when(a == b, a)
        if field in _NAME_FIELDS:
            legal = f"legal_{field}"
            shared = shared.when(col("a")[legal] == col("b")[legal], col("a")[legal])
        level = (
            when(shared.isNotNull(), "equal")
            .when(levenshtein(a, b, 1) == 1, "typo")
            .when(a != b, "different")
        )
        return struct(
            lit(field).alias("field"), level.alias("level"), shared.alias("value")
        )

    comparisons = pairs.select("*", inline(array(*map(compare, _FIELDS))))
    return comparisons.where(col("level").isNotNull())


def _fit_model(
    records: DataFrame,
    unmerged: DataFrame,
    metrics: dict[str, int],
    max_random_pairs: int,
) -> _MatchModel:
    merges = records.select(col("psn_oid").alias("a"), col("merged_into").alias("b"))
    is_non_match = (col("a.birth_date") != col("b.birth_date")) | (
        levenshtein("a.first_name", "b.first_name", 1) < 0
    )
    pairs_by_kind = {
        "same": _join_pair_records(merges.where(col("a") != col("b")), records),
        "strangers": _sample_pair_per_bucket(
            records, pmod(F.hash("psn_oid"), max_random_pairs)
        ),
        "relatives": _sample_pair_per_bucket(
            unmerged.dropna(subset="phone"), "phone"
        ).where(is_non_match),
    }
    examples = union_all(
        pairs.withColumn("kind", lit(kind)) for kind, pairs in pairs_by_kind.items()
    )
    counts_df = _compare_fields(examples).groupBy("kind", "field", "level").count()
    counts = Counter(
        {(kind, field, level): n for kind, field, level, n in counts_df.collect()}
    )

    def estimate_probability(kind: str, field: str, level: str) -> float:
        n_compared = sum(counts[kind, field, other] for other in _COMPARISON_LEVELS)
        return (counts[kind, field, level] + 1) / (n_compared + len(_COMPARISON_LEVELS))

    evidence = []
    for field, level in product(_FIELDS, _COMPARISON_LEVELS):
        m_prob, random_prob, household_prob = (
            estimate_probability(kind, field, level) for kind in pairs_by_kind
        )
        # Weight equality as if the value were unique; scoring adjusts for its term frequency.
        u_prob = 1 / (metrics[field] + 1) if level == "equal" else random_prob
        n_distinct = metrics.get(f"distinct_{field}")
        max_frequency = (
            _PLACEHOLDER_FACTOR * metrics[field] / n_distinct if n_distinct else None
        )
        # Agreement on a household field cannot distinguish between members of that household.
        is_shared = field in _HOUSEHOLD_FIELDS and level == "equal"
        weights = math.log(m_prob / u_prob), (
            0.0 if is_shared else math.log(m_prob / household_prob)
        )
        evidence.append((field, level, *weights, max_frequency))
    schema = "field string, level string, weight double, household_weight double, max_bearers double"
    # Assume there are as many undetected duplicates as there have been merges.
    expected_duplicates = metrics["merges"] + 1
    return _MatchModel(
        math.log(expected_duplicates / max(math.comb(metrics["persons"], 2), 1)),
        math.log(expected_duplicates / (counts["relatives", "phone", "equal"] + 1)),
        create_local_dataframe(records.sparkSession, evidence, schema),
    )


def _sample_pair_per_bucket(records: DataFrame, bucket_key: Column | str) -> DataFrame:
    """Sample one pair per bucket by taking the records with the lowest and highest key hash."""
    record = struct("*")
    key_hash = xxhash64("psn_oid")
    buckets = records.groupBy(bucket_key)
    pairs = buckets.agg(
        min_by(record, key_hash).alias("a"), max_by(record, key_hash).alias("b")
    )
    return pairs.where(col("a.psn_oid") != col("b.psn_oid")).select("a", "b")


def _score_pairs(
    pairs: DataFrame, common_values: DataFrame, model: _MatchModel
) -> DataFrame:
    differences = [
        when(col("a")[field] != col("b")[field], field) for field in _COLUMNS
    ]
    comparisons = _compare_fields(pairs).select(
        col("a.psn_oid").alias("psn_oid_a"),
        col("b.psn_oid").alias("psn_oid_b"),
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        concat_ws(",", *differences).alias("differences"),
        "field",
        "level",
        "value",
    )
    adjusted_weight = col("weight") - zeroifnull(ln(col("count") - 1))
    is_placeholder = col("count") > col("max_bearers")

    def compute_non_match_odds(prior: float, weight: Column) -> Column:
        return exp(-prior - F.sum(when(is_placeholder, 0.0).otherwise(weight)))

    unrelated_odds = compute_non_match_odds(model.prior, adjusted_weight)
    household_odds = compute_non_match_odds(
        model.household_prior, col("household_weight")
    )
    return (
        lookup_join(comparisons, common_values, ["field", "value"])
        .join(model.evidence, ["field", "level"])
        .groupBy("psn_oid_a", "psn_oid_b", "name_a", "name_b", "differences")
        .agg(F.round(1 / (1 + unrelated_odds + household_odds), 6).alias("probability"))
    )
