"""Tiled comparison and connected-component grouping shared by both near-duplicate searches.

Exact duplicates collapse into one `node`, identified by its content digest. Nodes are compared in
tiles of bounded size: the members of a block against one salt bucket (`lane`) of its probes. A tile
emits one row per linked node rather than per pair, so large clusters of near-duplicates do not
cause a row explosion.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when
from pyspark.sql.types import StructType

from rollbook.llm.columns import join_results
from rollbook.llm.memory import call_and_release
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup_join

# Each row connects `node` to `other`. `n_links` is a partial link count for `node` that does not
# overlap with its other rows, so the counts can be summed.
LINKS_SCHEMA = "node binary, other binary, n_links long"


def node_aggregates(id_column: str) -> list[Column]:
    """Return aggregates for a node's minimum id and distinct id count, counting null as an id."""
    n_copies = count_distinct(struct(id_column))
    return [F.min(id_column).alias("first_id"), n_copies.alias("copies")]


def compare_in_tiles(
    members: DataFrame,
    probes: DataFrame,
    nodes: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str = LINKS_SCHEMA,
) -> DataFrame:
    """Call `compare` on each bucket of `probes` (block, lane, node) and its `members` (block, node).

    A tile has one row per node, with `block`, `is_member`, `is_probe` and the columns of `nodes`.
    """
    return compare_assigned_tiles(assign_tiles(members, probes), nodes, compare, schema)


def assign_tiles(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per tile (block, lane) and `node`, with `is_member` and `is_probe` flags."""
    tile_keys = probes.select("block", "lane").distinct()
    tile_members = lookup_join(
        tile_keys, members.select("block", "node"), ["block"], "inner"
    )
    tile_probes = probes.select("block", "lane", "node")
    return (
        tile_members.withColumn("hosts", lit(True))
        .unionByName(tile_probes.withColumn("hosts", lit(False)))
        .groupBy("block", "lane", "node")
        .agg(F.max("hosts").alias("is_member"), F.max(~col("hosts")).alias("is_probe"))
    )


def compare_assigned_tiles(
    tile_assignments: DataFrame,
    nodes: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Join `tile_assignments` to `nodes` and call `compare` on each tile."""
    tiles = tile_assignments.join(nodes, "node").groupBy("block", "lane")
    return tiles.applyInArrow(lambda tile: call_and_release(compare, tile), schema)


def get_probe_and_member_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's probes and members."""
    return np.flatnonzero(tile["is_probe"]), np.flatnonzero(tile["is_member"])


def summarise_links(tile: pa.Table, match_matrix: np.ndarray) -> pa.Table:
    """Convert a probe-by-member matrix to `LINKS_SCHEMA` rows. Each link must appear at most once."""
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(*get_probe_and_member_indices(tile))] = match_matrix
    linked_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
    adjacency = adjacency | adjacency.T

    roots = np.full(len(linked_indices), -1)
    for start in range(len(linked_indices)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    nodes = tile["node"].take(linked_indices)
    n_links = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy()[linked_indices])
    return pa.table({"node": nodes, "other": nodes.take(roots), "n_links": n_links})


def group_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Group `nodes` (node, first_id, copies) into the connected components defined by `links`.

    Returns `key`, the node; `n_links`, which includes the node's exact duplicates; `component_id`,
    the minimum id in its component; and `kept`, whether that id belongs to this node. Any other
    columns of `nodes` pass through.
    """
    components = connected_components(links.select("node", "other").toDF("a", "b"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_components = nodes.join(components.select("node", "component"), "node", "left")
    sort_key = struct(col("first_id").isNull().alias("unnumbered"), "first_id", "node")
    linked_nodes = node_components.dropna(subset="component")
    representatives = linked_nodes.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    # Isolated nodes use `node` as the join key to avoid skew: null keys would all go to one task.
    node_components = node_components.join(degrees, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    representative = coalesce("leader", sort_key)
    return lookup_join(node_components, representatives, ["component"]).select(
        col("node").alias("key"),
        *nodes.drop("node", "first_id", "copies").columns,
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        representative["first_id"].alias("component_id"),
        (representative["node"] == col("node")).alias("kept"),
    )


def join_groups(
    df: DataFrame, id_column: str, node: Column, groups: DataFrame
) -> DataFrame:
    """Join the output of `group_nodes` to `df` on `node`. Unmatched rows form singleton groups."""
    is_unmatched = col("kept").isNull()
    has_min_id = col(id_column).eqNullSafe(col("component_id"))
    return join_results(df, node, groups).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": when(is_unmatched, col(id_column)).otherwise(
                col("component_id")
            ),
            "kept": is_unmatched | (col("kept") & has_min_id),
        }
    )
