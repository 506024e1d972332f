"""An exact, size-aware Jaccard similarity self-join on word shingles.

Similar sets share two shingles in their prefixes (their rarest shingles). Candidate generation is
therefore an overlap join, implemented as in Deng, Tao and Li, "Overlap set similarity joins with
theoretical guarantees" (2018): small sets enumerate the two-element subsets of their prefixes,
large sets scan the inverted lists of theirs, and the size boundary is chosen to minimise cost.

Large clusters of near-duplicates would make either strategy quadratic, so two optimisations are
applied first. Each cluster is split into blocks, and the inverted lists index blocks instead of
sets. Sets within half the maximum distance of a cluster's representative form a clique: Jaccard
distance satisfies the triangle inequality, so they are all linked without pairwise comparison.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from rollbook.llm.columns import (
    WORD_PATTERN,
    digest,
    document_key,
    plain_text,
    get_unused_column_name,
)
from rollbook.llm.links import (
    join_groups,
    compare_in_tiles,
    node_aggregates,
    group_nodes,
    get_probe_and_member_indices,
    summarise_links,
)
from rollbook.llm.shingles import PREFIX_OVERLAP, build_shingle_sets
from rollbook.operators.joins import lookup_join
from rollbook.scratch import frees_scratch, materialize, materialize_with_metrics

# Minimum shingle count per set when sizing tiles. This bounds the size of the pairwise matrix.
_MIN_WEIGHT = 256
_MATRIX_CELLS = 2**20
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose `n_words`-word shingle sets have similarity >= `threshold`.

    The other settings affect performance only, never the result. `batch_bytes` is the amount of
    text a task processes at a time, `crowd_size` is the length at which an inverted list is hot,
    `tile_shingles` is the number of shingles on each side of a tile, and `size_boundary` is the
    maximum size of a small set (chosen by estimated cost if None).
    """

    n_words: int = 5
    threshold: float = 0.8
    batch_bytes: int = 4 * 2**20
    crowd_size: int = 8
    tile_shingles: int = 2**18
    size_boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if min(self.n_words, self.batch_bytes, self.tile_shingles) < 1:
            raise ValueError("Shingles, batches and tiles cannot be empty.")

    @property
    def similarity(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def group_similar_texts(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Link all near-duplicate documents and group them into connected components.

    Adds `n_shingles`; `n_links`, the number of directly linked documents; `component_id`, the
    minimum `doc_id` in the component; and `kept`, true for exactly one document per component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields
    one shingle. Null and blank texts have no shingles and are never linked, even to each other.
    The threshold is inclusive. Duplicate rows count once, and null ids sort last.
    """
    node = digest(plain_text())
    texts = docs.select("doc_id", plain_text().alias("text"), node.alias("node"))
    groups = _compute_groups(texts.where(col("text").rlike(WORD_PATTERN)), join)
    return join_groups(docs, "doc_id", node, groups).withColumn(
        "n_shingles", coalesce("n_shingles", lit(0))
    )


def drop_similar_texts(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id in each `group_similar_texts` group."""
    key_col = get_unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, document_key())
    retained_keys = group_similar_texts(keyed_docs, join).where("kept").select(key_col)
    return (
        keyed_docs.join(retained_keys.hint("merge"), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


@frees_scratch
def _compute_groups(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    texts_by_node = texts.groupBy("node", octet_length("text").alias("n_bytes"))
    nodes, metrics = materialize_with_metrics(
        texts_by_node.agg(*node_aggregates("doc_id")), "texts", n_bytes=F.sum("n_bytes")
    )
    n_batches = (metrics["n_bytes"] or 0) // join.batch_bytes + 1
    all_sets = materialize(
        build_shingle_sets(
            texts.select("text"), n_batches, join.n_words, join.similarity
        ),
        "sets",
    )
    # The larger set in each pair is the probe. Rank breaks ties between sets of equal size.
    sets = all_sets.where("n_shared > 0").withColumn("rank", xxhash64("node"))
    payload = sets.select("node", "size", "rank", "shingles")

    block_assignments = _assign_hot_blocks(sets, payload, join)
    blocked_sets = sets.drop("shingles").join(block_assignments, "node", "left")
    blocked_sets = materialize(
        blocked_sets.withColumn("block", coalesce("block", "rank")), "prefixes"
    )
    probes = _add_salt(
        materialize(_find_candidate_blocks(blocked_sets, join), "candidates"),
        ["block"],
        join,
    )
    verified_links = compare_in_tiles(
        blocked_sets,
        probes,
        payload.join(nodes.select("node", "copies"), "node"),
        partial(_links, similarity=join.similarity),
    )
    links = materialize(
        verified_links.unionByName(_build_clique_links(block_assignments, nodes)),
        "links",
    )
    sizes = all_sets.select("node", col("size").alias("n_shingles"))
    return group_nodes(nodes.drop("n_bytes").join(sizes, "node"), links)


def _assign_hot_blocks(
    sets: DataFrame, payload: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Assign a `block`, and a `clique` where applicable, to each set in a hot inverted list.

    A cluster's representative (`head`) is the set with the most common prefix, as it differs least
    from the cluster's source text. A block never mixes clique members with other sets.
    """
    postings = sets.select(
        "node", "size", "commonness", explode("prefix").alias("shingle")
    )
    hot_shingles = (
        postings.groupBy("shingle").count().where(col("count") >= join.crowd_size)
    )
    postings = lookup_join(postings, hot_shingles, ["shingle"], "left_semi")
    representatives = postings.groupBy("shingle").agg(
        F.max(struct("commonness", "node")).alias("head")
    )
    cluster_members = (
        lookup_join(postings, representatives, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(F.max("head")["node"].alias("block"))
    )
    cluster_members = materialize(cluster_members, "crowds")
    clique_members = compare_in_tiles(
        cluster_members.select("block", col("block").alias("node")).distinct(),
        _add_salt(cluster_members, ["block"], join),
        payload,
        partial(_find_clique_members, similarity=(1 + join.similarity) / 2),
        "node binary, clique binary",
    )
    clusters = materialize(
        cluster_members.join(clique_members, "node", "left"), "cliques"
    )
    clusters = clusters.withColumn("in_clique", col("clique").isNotNull())
    return _add_salt(clusters, ["block", "in_clique"], join).select(
        "node", "clique", xxhash64("block", "in_clique", "lane").alias("block")
    )


def _build_clique_links(block_assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    members = block_assignments.dropna(subset="clique").join(nodes, "node")
    totals = members.groupBy("clique").agg(F.sum("copies").alias("total"))
    return lookup_join(members, totals, ["clique"], "inner").select(
        "node",
        col("clique").alias("other"),
        (col("total") - col("copies")).alias("n_links"),
    )


def _add_salt(sets: DataFrame, group: list[str], join: JaccardJoin) -> DataFrame:
    """Add a salt column, `lane`, that splits each group into buckets of about `tile_shingles`."""
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    bucket_counts = sets.groupBy(group).agg(
        ceil(weight / join.tile_shingles).alias("n_lanes")
    )
    salt = pmod(xxhash64("node"), col("n_lanes"))
    return (
        lookup_join(sets, bucket_counts, group, "inner")
        .withColumn("lane", salt)
        .drop("n_lanes")
    )


def _find_candidate_blocks(blocked_sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Pair each set (node, size) with every `block` that may contain a smaller matching set."""
    t = join.similarity
    postings = _build_postings(blocked_sets, t)
    boundary = join.size_boundary
    if boundary is None:
        boundary = choose_size_boundary(postings)
    is_small = col("size") <= boundary
    # Sets small enough to match on one shared shingle also pair each shingle with itself.
    allows_single_overlap = col("size") <= math.floor(1 / t)

    preceding_shingles = F.slice(
        "prefix", 1, col("position") + allows_single_overlap.cast("int")
    )
    pair_signatures = (
        postings.where(is_small)
        .withColumn("earlier", explode(preceding_shingles))
        .withColumn("signature", xxhash64("earlier", "shingle"))
        .drop("earlier")
    )
    single_signatures = postings.withColumn("signature", col("shingle"))
    probes = pair_signatures.unionByName(single_signatures.where(~is_small))
    index = _index(
        pair_signatures.unionByName(
            single_signatures.where(col("size") > math.floor(t * boundary))
        )
    )

    size = col("size")
    min_size = col("least_size")
    has_lower_rank = col("least_rank") < col("rank")
    has_smaller = (min_size < size) | ((min_size == size) & has_lower_rank)
    within_size_bounds = (min_size <= col("reach")) & (size <= col("greatest_reach"))
    same_clique = coalesce(col("clique") == col("block_clique"), lit(False))
    return (
        lookup_join(probes.drop("block"), index, ["signature"], "inner")
        .where(has_smaller & within_size_bounds & ~same_clique)
        .groupBy("node", "size", "block")
        .count()
        .where(is_small | allows_single_overlap | (col("count") >= PREFIX_OVERLAP))
        .drop("count")
    )


def _build_postings(blocked_sets: DataFrame, t: Fraction) -> DataFrame:
    """Explode each prefix into one row per shingle, with its positional filter bound, `reach`.

    If this is the second shingle two sets share, their overlap is at most one plus the number of
    shingles from this position on. `reach` is the largest set size that can match with that overlap.
    """
    max_overlap = least(col("n_shared") - col("position") + 1, "size")
    max_combined_size = floor(max_overlap * (t.numerator + t.denominator) / t.numerator)
    exploded = blocked_sets.select(
        "*", posexplode("prefix").alias("position", "shingle")
    )
    return exploded.withColumn("reach", max_combined_size - col("size"))


def _index(signatures: DataFrame) -> DataFrame:
    """Build an inverted index from signatures to blocks.

    A probe is never smaller than the indexed set, so entries with `reach` below `size` are dropped.
    """
    return (
        signatures.where("reach >= size")
        .groupBy("signature", "block", col("clique").alias("block_clique"))
        .agg(
            F.min("size").alias("least_size"),
            F.min("rank").alias("least_rank"),
            F.max("reach").alias("greatest_reach"),
        )
    )


def choose_size_boundary(postings: DataFrame) -> int:
    """Return the lowest-cost size boundary: sets up to it enumerate subsets, larger ones scan lists.

    `postings` contains each set's `size` and `block`, and each prefix `shingle` with its `position`.
    A posting costs either one subset per preceding posting or a scan of its inverted list's blocks.
    """
    list_lengths = postings.groupBy("shingle").agg(
        count_distinct("block").alias("length")
    )
    size_classes = (
        lookup_join(postings, list_lengths, ["shingle"], "inner")
        .groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
        .agg(
            F.max("size").alias("size"),
            F.sum(col("position") - col("length")).alias("extra"),
        )
        .select("size", "extra")
    )
    sizes, extra_costs = zip((0, 0), *sorted(size_classes.collect()), strict=True)
    return min(zip(accumulate(extra_costs), sizes, strict=True))[1]


def _links(tile: pa.Table, similarity: Fraction) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("rank", "ascending")])
    probes, members = get_probe_and_member_indices(tile)
    return summarise_links(
        tile, _compute_match_matrix(tile, similarity) & (probes[:, None] > members)
    )


def _find_clique_members(tile: pa.Table, similarity: Fraction) -> pa.Table:
    probes, _ = get_probe_and_member_indices(tile)
    matched_probes = probes[_compute_match_matrix(tile, similarity).any(axis=1)]
    return (
        tile.select(["node", "block"])
        .take(matched_probes)
        .rename_columns(["node", "clique"])
    )


def _compute_match_matrix(tile: pa.Table, similarity: Fraction) -> np.ndarray:
    """Compute the boolean probe-by-member match matrix by multiplying their incidence matrices."""
    probes, members = get_probe_and_member_indices(tile)
    sizes = tile["size"].to_numpy()
    shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]

    n_columns = np.count_nonzero(frequencies > 1)
    chunk_size = _MATRIX_CELLS // len(tile) + 1
    intersection = np.zeros((len(probes), len(members)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(tile), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[probes] @ incidence[members].T).astype(np.int64)
    union = sizes[probes, None] + sizes[members] - intersection
    return intersection * similarity.denominator >= union * similarity.numerator
