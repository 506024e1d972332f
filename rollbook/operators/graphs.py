"""Connected components and pointer resolution, implemented with joins and aggregations.

Both algorithms need a number of iterations logarithmic in the longest path, and each iteration
processes only the unresolved part of the graph. No component or path is collected into one task.
Each iteration is materialized to shared scratch storage, so losing an executor costs at most one
iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.frames import union_all
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize, materialize_with_metrics


def drop_singleton_values(df: DataFrame, value_column: str) -> DataFrame:
    """Drop rows whose value in `value_column` occurs only once.

    Hash collisions may retain a few singletons, but rows with shared values are never dropped.
    Counting hashes is cheap and prunes most rows from later steps when few values are shared.
    """
    hashed = df.withColumn("_hash", xxhash64(value_column))
    duplicates = materialize(
        hashed.groupBy("_hash").count().where(col("count") > 1), "hashes"
    )
    return hashed.join(duplicates, "_hash", "left_semi").drop("_hash")


def edges_by_shared_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Build edges (`a`, `b`) connecting all nodes that share a non-null value.

    Each node is linked to the smallest node with that value, giving n - 1 edges for n nodes.
    """
    hubs = (
        df.groupBy(value_column)
        .agg(F.min(node_column).alias("_least"), F.max(node_column).alias("_greatest"))
        .where(col("_least") != col("_greatest"))
    )
    edges = lookup_join(df, hubs, [value_column], "inner").where(
        col(node_column) != col("_least")
    )
    return edges.select(col("_least").alias("a"), col(node_column).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (smallest node ID) and the component's `size`.

    Only nodes with an edge (`a`, `b`) to a different node are included.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the lowest-ranked nearby node, possibly itself, and
    ranks are randomised between iterations. This shrinks the graph by a constant fraction
    regardless of its topology.
    """
    edges, n_edges = _simplify_edges(edges)
    contractions = []
    while n_edges or not contractions:
        labels = materialize(
            _choose_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(labels)
        edges, n_edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
        )

    roots = contractions.pop()
    while contractions:
        roots = materialize(
            _relabel_nodes(contractions.pop(), "leader", roots), "roots"
        )
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots, components, ["leader"], "inner").drop("leader")


def resolve_pointers(nodes: DataFrame, key: str, pointer: str) -> DataFrame:
    """Follow each non-null `pointer` transitively to a terminal row, whose pointer is null.

    Returns `node`, `outcome` and, for `resolved` paths, the terminal node `end` and the number of
    `hops`. The outcome is `dangling` if the path reaches a missing key, or `loop` if it cycles.

    Uses pointer jumping: each iteration doubles the distance covered by pending paths. If any of
    them terminates, at least one of its nodes completes in the next iteration. So once an iteration
    completes no paths, all remaining ones lead to cycles.
    """
    edges = nodes.select(col(key).alias("node"), col(pointer).alias("end")).distinct()
    targets = edges.select("node", col("end").isNull().alias("is_last"))
    outcome = when(col("is_last").isNull(), "dangling").when(col("is_last"), "resolved")
    paths = lookup_join(edges.dropna(subset="end"), targets, {"end": "node"}).select(
        "node", "end", lit(1).cast("long").alias("hops"), outcome.alias("outcome")
    )

    is_pending = col("outcome").isNull()
    completed_paths: list[DataFrame] = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, "paths", open=count_if(is_pending), settled=count_if(~is_pending)
        )
        all_paths = union_all([*completed_paths, paths])
        if not metrics["open"] or not metrics["settled"]:
            break
        completed_paths.append(paths.where(~is_pending))
        paths = _extend_paths(paths.where(is_pending), all_paths)

    is_resolved = col("outcome") == "resolved"
    return all_paths.select(
        "node",
        coalesce("outcome", lit("loop")).alias("outcome"),
        when(is_resolved, col("end")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its current end node."""
    suffixes = known_paths.select(
        "node", struct("end", "hops", "outcome").alias("onward")
    )
    return lookup_join(paths, suffixes, {"end": "node"}, "inner").select(
        "node",
        "onward.end",
        (col("hops") + col("onward.hops")).alias("hops"),
        "onward.outcome",
    )


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicates, and return the materialized edges and their count."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    simplified = edges.where(col("a") != col("b")).select(*endpoints).distinct()
    materialized, metrics = materialize_with_metrics(
        simplified, "edges", n_edges=count("*")
    )
    return materialized, metrics["n_edges"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single batch of edges.

    The representative never ranks higher than the node's lowest-ranked neighbour. Resolving
    components within each Arrow batch acts as a map-side combine and avoids the many iterations
    that the last few edges would otherwise need.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.Table.from_struct_array(pa.concat_arrays(batch.columns))
            nodes = endpoints.group_by(["rank", "node"], use_threads=False).aggregate(
                []
            )
            nodes = nodes.sort_by([("rank", "ascending"), ("node", "ascending")])
            a, b = (
                pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
            )
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            candidates = nodes.take(parent).to_struct_array()
            yield from pa.table(
                {"node": nodes["node"], "offer": candidates}
            ).to_batches()

    def rank_node(endpoint: str) -> Column:
        # The first iteration ranks by node ID, which contracts each star into its hub in one step.
        rank = xxhash64(lit(seed), endpoint) if seed else lit(0).cast("long")
        return struct(rank.alias("rank"), col(endpoint).alias("node")).alias(endpoint)

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(rank_node("a"), rank_node("b"))
        .mapInArrow(
            find_candidates,
            f"node {node_type}, offer struct<rank: bigint, node: {node_type}>",
        )
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative from `labels`, if it has one."""
    joined = lookup_join(df, labels.toDF("_node", "_leader"), {column: "_node"})
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
