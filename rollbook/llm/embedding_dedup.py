"""Near-duplicate vector detection using multi-pass random-projection LSH (Charikar, 2002).

Each pass hashes every vector to the sign bits of its random projections and sorts the vectors by
that hash. The sorted vectors are split into blocks. Each vector is compared with its own block and
with the blocks that overlap its lookback window.

A fixed-size window would miss links in dense regions, so the window extends at least to the start
of the vector's run: the consecutive vectors that share a hash prefix (an LSH bucket). Two vectors
at an angle t share a run with probability (1 - t / pi) ** bits, independent of all other vectors,
which determines the number of passes.

Candidate pairs are prefiltered by their sketches, the hashes from the first few passes. A full
vector is shuffled only to tiles that contain a candidate with a similar sketch, so the per-pass
shuffle size for all other vectors is independent of their dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
)

from rollbook.llm.columns import digest
from rollbook.llm.links import (
    LINKS_SCHEMA,
    join_groups,
    compare_assigned_tiles,
    node_aggregates,
    group_nodes,
    get_probe_and_member_indices,
    summarise_links,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import number_rows
from rollbook.scratch import frees_scratch, materialize

_KEY_BITS = 48
_SKETCH_KEYS = 5
# Share of the false-negative budget allocated to the sketch prefilter. The passes get the rest.
_SKETCH_MISS_RATE = 0.001


@dataclass(frozen=True)
class ProjectionSearch:
    """Similarity threshold and tuning parameters for the random-projection search.

    A pair with cosine similarity exactly at `threshold` is found with probability at least
    `recall`; more similar pairs are far less likely to be missed. Runs are sized to about
    `run_size` vectors. A task compares at most `block_size` vectors against twice that many.
    """

    threshold: float = 0.9
    recall: float = 0.999
    window: int = 64
    run_size: int = 512
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)."
            )
        if self.window < 0 or min(self.run_size, self.block_size) < 1:
            raise ValueError(
                "Runs and blocks cannot be empty, nor the window negative."
            )

    def run_bits(self, n_vectors: int) -> int:
        return min(max(n_vectors // self.run_size, 1).bit_length(), _KEY_BITS)

    def n_passes(self, run_bits: int) -> int:
        miss_budget = (1 - self.recall) * (1 - _SKETCH_MISS_RATE)
        miss_prob = 1 - (1 - self._flip_chance) ** run_bits
        return math.ceil(math.log(miss_budget, miss_prob)) if miss_prob else 1

    def max_flips(self, sketch_bits: int) -> int:
        """Return the maximum Hamming distance at which two sketches pass the prefilter."""
        miss_budget = (1 - self.recall) * _SKETCH_MISS_RATE
        flip_prob = self._flip_chance
        for n in range(sketch_bits, 0, -1):
            miss_budget -= (
                math.comb(sketch_bits, n)
                * flip_prob**n
                * (1 - flip_prob) ** (sketch_bits - n)
            )
            if miss_budget < 0:
                return n
        return 0

    @property
    def _flip_chance(self) -> float:
        """Probability that a given hash bit differs for a pair at the similarity threshold."""
        return math.acos(self.threshold) / math.pi


def group_similar_vectors(
    vectors: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Link rows by cosine similarity of `embedding` and group them into connected components.

    Adds `n_links`, the number of other rows linked directly; `component_id`, the lowest `vec_id` in
    the component; and `kept`, true for the row with that id. Similarity is computed in double
    precision, and pairs below the threshold are never linked.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Neither are pairs with different dimensions. Rows with the same id and vector count once. Null
    ids sort last. Exact duplicates add no comparisons. Near-duplicates are compared pairwise to
    count their links, in tiles distributed across the cluster.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    # The hash skips null elements, so include the flag to avoid collisions with valid vectors.
    node = digest(struct(is_valid, vector))
    valid_df = vectors.where(is_valid).select(node.alias("node"), "vec_id", "embedding")
    return join_groups(vectors, "vec_id", node, _compute_groups(valid_df, search))


@frees_scratch
def _compute_groups(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    run_bits = search.run_bits(vectors.count())
    n_passes = search.n_passes(run_bits)
    keys = _compute_sort_keys(col("embedding"), n_passes, search.seed)
    distinct_df = vectors.groupBy("node", "embedding").agg(*node_aggregates("vec_id"))
    nodes_df = materialize(distinct_df.withColumn("keys", keys), "vectors")

    def get_run_id(key: Column) -> Column:
        return shiftright(key, _KEY_BITS - run_bits)

    # Identify vectors by row number during the passes; it compresses far better than the digest.
    hashed_df = nodes_df.select("node", size("embedding"), "keys").toDF(
        "digest", "dimension", "keys"
    )
    numbered_df = number_rows(hashed_df, ["digest"], name="node")
    entries_df = numbered_df.select(
        "node", "dimension", posexplode("keys").alias("pass", "key")
    )
    ranked_df = number_rows(
        entries_df, ["pass", "dimension", "key", "node"], name="rank"
    )
    assignments_df = _assign_tiles(
        ranked_df.withColumn("run", get_run_id(col("key"))), search
    )
    assignments_df = _prefilter_by_sketch(
        assignments_df, numbered_df, min(n_passes, _SKETCH_KEYS), search
    )
    payload_df = nodes_df.select(
        "node", "copies", "embedding", transform("keys", get_run_id).alias("runs")
    )
    find_links = partial(_find_cosine_links, threshold=search.threshold)
    raw_links_df = materialize(
        compare_assigned_tiles(
            assignments_df, payload_df, find_links, f"{LINKS_SCHEMA}, is_pair boolean"
        ),
        "links",
    )
    links_df = raw_links_df.where(~col("is_pair")).unionByName(
        raw_links_df.where("is_pair").distinct()
    )
    return group_nodes(nodes_df.select("node", "first_id", "copies"), links_df)


def _compute_sort_keys(embedding: Column, n_passes: int, seed: int) -> Column:
    """Compute one sort key per pass by packing the vector's projection signs into an integer."""
    bit_weights = 1 << np.arange(_KEY_BITS, dtype=np.int64)[::-1]

    @arrow_udf("array<long>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys = np.zeros((len(batch), n_passes), np.int64)
            dimensions = batch.value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                rows = np.flatnonzero(dimensions == dimension)
                unit_vectors = _normalize_vectors(batch.take(rows))
                rng = np.random.default_rng([seed, dimension])
                for pass_index in range(n_passes):
                    hyperplanes = rng.standard_normal((dimension, _KEY_BITS))
                    keys[rows, pass_index] = (
                        unit_vectors @ hyperplanes > 0
                    ) @ bit_weights
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_passes, keys.ravel()
            )

    return hash_vectors(embedding)


def _assign_tiles(ranked_df: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Assign each entry as a member of its own block and as a probe of every block in its window.

    There are far fewer runs and extra lanes than entries. Both are materialized so that Spark has
    their size statistics and shuffles the entries only if these lookups are too large to broadcast.
    """

    def get_block_index(rank: Column) -> Column:
        return floor(rank / search.block_size)

    def build_block_key(block_index: Column) -> Column:
        return struct("pass", "dimension", block_index.alias("number")).alias("block")

    run_keys = ["pass", "dimension", "run"]
    run_starts_df = materialize(
        ranked_df.groupBy(run_keys).agg(F.min("rank").alias("run_start")), "runs"
    )
    own_block = get_block_index(col("rank"))
    probed_block = col("visited")
    first_block = get_block_index(least("run_start", col("rank") - search.window))
    exploded_df = lookup_join(ranked_df, run_starts_df, run_keys, "inner").withColumn(
        "visited", explode(sequence(first_block, own_block))
    )
    # Probes from a block and its successor share lane 0. Each later block gets a separate lane.
    lane = greatest(own_block - probed_block - 1, lit(0)).alias("lane")
    probes_df = exploded_df.select(
        build_block_key(probed_block),
        lane,
        "node",
        (probed_block == own_block).alias("is_member"),
    )
    extra_lanes_df = materialize(
        probes_df.where("lane > 0").select("block", "lane").distinct(), "lanes"
    )
    replicated_members_df = lookup_join(
        ranked_df.select(build_block_key(own_block), "node"),
        extra_lanes_df,
        ["block"],
        "inner",
    )
    return probes_df.withColumn("is_probe", lit(True)).unionByName(
        replicated_members_df.withColumns(
            {"is_member": lit(True), "is_probe": lit(False)}
        )
    )


def _prefilter_by_sketch(
    assignments_df: DataFrame,
    nodes_df: DataFrame,
    n_keys: int,
    search: ProjectionSearch,
) -> DataFrame:
    """Keep assignments with a candidate match in their tile, using sketches of `n_keys` sort keys.

    In the result, `node` is mapped from the row number back to the vector's digest.
    """
    sketches_df = nodes_df.select("node", F.slice("keys", 1, n_keys).alias("sketch"))
    filter_tile = partial(
        _filter_by_hamming_distance, max_flips=search.max_flips(n_keys * _KEY_BITS)
    )
    candidates_df = compare_assigned_tiles(
        assignments_df, sketches_df, filter_tile, assignments_df.schema
    )
    with_digest_df = candidates_df.join(nodes_df.select("node", "digest"), "node").drop(
        "node"
    )
    return materialize(with_digest_df.withColumnRenamed("digest", "node"), "seats")


def _filter_by_hamming_distance(tile: pa.Table, max_flips: int) -> pa.Table:
    probes, members = get_probe_and_member_indices(tile)
    keys = tile["sketch"].combine_chunks().flatten().to_numpy()
    signs = (
        np.unpackbits(keys.view(np.uint8)).reshape(len(tile), -1).astype(np.float32) * 2
        - 1
    )
    is_candidate = signs[probes] @ signs[members].T >= signs.shape[1] - 2 * max_flips
    is_candidate &= probes[:, None] != members
    candidate_indices = np.union1d(
        probes[is_candidate.any(axis=1)], members[is_candidate.any(axis=0)]
    )
    return tile.drop_columns("sketch").take(candidate_indices)


def _find_cosine_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Find a tile's cosine similarity links without double-counting across passes.

    A pair that shares a run in some pass is guaranteed to be found there, and is counted only in
    the first such pass. The few remaining links are emitted as pairs for later deduplication.
    """
    probes, members = get_probe_and_member_indices(tile)
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    is_linked = unit_vectors[probes] @ unit_vectors[members].T >= threshold
    is_linked &= ~np.isin(probes, members)[:, None] | (probes[:, None] > members)

    rows = np.flatnonzero(is_linked.any(axis=1))
    columns = np.flatnonzero(is_linked.any(axis=0))
    runs = tile["runs"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    current_pass = tile["block"][0]["pass"].as_py()
    is_unassigned = is_linked[np.ix_(rows, columns)]
    for pass_index, run_ids in enumerate(runs.T):
        is_same_run = run_ids[probes[rows], None] == run_ids[members[columns]]
        if pass_index == current_pass:
            is_linked[np.ix_(rows, columns)] = is_unassigned & is_same_run
        is_unassigned &= ~is_same_run

    pair_rows, pair_columns = np.nonzero(is_unassigned)
    pair_probes = probes[rows[pair_rows]]
    pair_members = members[columns[pair_columns]]
    src = np.concatenate([pair_probes, pair_members])
    dst = np.concatenate([pair_members, pair_probes])
    pairs = [tile["node"].take(src), tile["node"].take(dst), tile["copies"].take(dst)]
    link_summary = summarise_links(tile, is_linked)
    links = pa.concat_tables(
        [link_summary, pa.table(pairs, schema=link_summary.schema)]
    )
    return links.append_column(
        "is_pair", pa.array(np.arange(len(links)) >= len(link_summary))
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
