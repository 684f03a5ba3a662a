"""Graph algorithms implemented as iterative joins and aggregations over an edge table.

Edges have the columns ``source`` and ``target``. Results are checkpointed to shared storage
at least every few iterations, which truncates lineage and makes executor loss cheap to recover
from. Joins on nodes are salted when a high-degree node is too large for one task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.operators.skew import find_hot_keys, salted_join
from downrange.workspace import materialize

_ENDPOINT_COLUMNS = ("source", "target")
_TELEPORT_NODE = -1
_CHECKPOINT_INTERVAL = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an undirected edge with a representative node as its ``component``.

    Each iteration contracts every node into its minimum neighbour under a pseudo-random
    ordering. Each new ordering shrinks the graph by a constant factor regardless of topology, so
    even a long chain takes logarithmically many iterations, each cheaper than the last
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each ordering
    is used twice, so that a high-degree node absorbs the neighbours it missed the first time.
    """
    edges = materialize(edges.select(*_ENDPOINT_COLUMNS))
    mappings = []
    for iteration in count():
        mapping_df = materialize(_min_neighbours(edges, seed=iteration // 2))
        mappings.append(mapping_df)
        edges = materialize(_contract_edges(edges, mapping_df))
        if edges.isEmpty():
            break

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = components_df.toDF("component", "final")
        components_df = salted_join(
            mapping_df, resolved_df, "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components_df


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    ranks = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in _ENDPOINT_COLUMNS
    )
    return (
        edges.select(
            F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
            F.least(*ranks).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their components, dropping self-loops and duplicates."""
    joined_df = edges
    for endpoint in _ENDPOINT_COLUMNS:
        joined_df = salted_join(
            joined_df,
            mapping_df.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            sized_by=edges,
        )
    return (
        joined_df.where("new_source <> new_target")
        .select(
            F.least("new_source", "new_target").alias("source"),
            F.greatest("new_source", "new_target").alias("target"),
        )
        .distinct()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed edges with a ``weight``.

    Scores start uniform and always sum to 1. Any score that a node does not propagate along its
    edges (all of it, for a dangling node) is redistributed evenly over all nodes. That part is
    routed through a virtual teleport node, so an iteration is a single join and aggregation.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.unpivot("weight", _ENDPOINT_COLUMNS, "end", "node")
        .groupBy("node")
        .agg(F.sum(F.when(F.col("end") == "source", F.col("weight"))).alias("outgoing"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    join_edges = _make_salted_join(
        materialize(_build_transition_edges(edges, nodes, damping))
    )

    teleport_id = F.lit(_TELEPORT_NODE).cast("bigint")
    edge_score = F.col("share") * F.col("score")
    contributions = F.stack(
        F.lit(2), "target", edge_score, teleport_id, edge_score * F.col("pooled")
    )
    # The teleport node starts with the entire score, so the first step initialises uniform scores.
    scores_df = edges.sparkSession.range(1).select(
        teleport_id.alias("number"), F.lit(1.0).alias("score")
    )
    for step in range(1, iterations + 2):
        scores_df = (
            join_edges(scores_df.toDF("source", "score"))
            .select(contributions.alias("number", "amount"))
            .groupBy("number")
            .agg(F.sum("amount").alias("score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df)
    return nodes.join(scores_df, "number").select("node", "score")


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build edges between numeric node ids, plus one from the teleport node to each node.

    ``share`` is the fraction of the source's score propagated along the edge, and ``pooled`` is
    the fraction of that which the target forwards to the teleport node.
    """
    joined_df = edges
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_nodes = nodes.toDF(
            endpoint, f"{endpoint}_outgoing", f"{endpoint}_number"
        )
        joined_df = salted_join(joined_df, endpoint_nodes, endpoint, sized_by=edges)
    graph_edges = joined_df.select(
        F.col("source_number").alias("source"),
        F.col("target_number").alias("target"),
        (damping * F.col("weight") / F.col("source_outgoing")).alias("share"),
        F.col("target_outgoing").alias("outgoing"),
    )
    teleport_edges = nodes.select(
        F.lit(_TELEPORT_NODE).alias("source"),
        F.col("number").alias("target"),
        F.lit(1 / max(nodes.count(), 1)).alias("share"),
        "outgoing",
    )
    teleport_share = F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    return (
        graph_edges.unionByName(teleport_edges)
        .withColumn("pooled", teleport_share)
        .drop("outgoing")
    )


def _make_salted_join(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins the edges to one value per ``source``, salting hot keys once.

    The join hint keeps the edges partitioned, so that all iterations between two checkpoints
    reuse a single shuffle of them.
    """
    hot_keys = find_hot_keys(edges, ["source"])
    if hot_keys is None:
        return lambda df: edges.join(df.hint("shuffle_hash"), "source")
    salted_edges = materialize(hot_keys.salt(edges))
    join_keys = ["source", "_salt"]
    return lambda df: salted_edges.join(
        hot_keys.replicate(df).hint("shuffle_hash"), join_keys
    )


def shortest_path_lengths(
    edges: DataFrame, start_nodes: DataFrame, cost: Column | int = 1
) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` with its shortest distance as ``hops``.

    Each edge adds ``cost`` to the distance. A pass expands the frontier by several steps in one
    plan that shuffles the edges once, then merges the result into a single table of visited
    nodes. A pass therefore costs the same at any depth.
    """
    edges = materialize(edges.select(*_ENDPOINT_COLUMNS, F.lit(cost).alias("cost")))
    # A self-loop with a null cost retains each node through the later steps of a pass.
    nodes = edges.select("target").union(start_nodes.select("node")).distinct()
    self_loops = nodes.select(F.col("target").alias("source"), "target")
    join_edges = _make_salted_join(
        materialize(edges.unionByName(self_loops, allowMissingColumns=True))
    )

    def keep_shortest(candidates_df: DataFrame) -> DataFrame:
        """Keep each node's minimum ``hops``. A node is ``open`` until expanded at that distance."""
        packed_min = F.min(2 * F.col("hops") + F.col("open").cast("int"))
        shortest_df = candidates_df.groupBy("node").agg(
            F.shiftright(packed_min, 1), packed_min % 2 == 1
        )
        return shortest_df.toDF("node", "hops", "open")

    visited = materialize(
        start_nodes.selectExpr("node", "0 AS hops", "true AS open").distinct()
    )
    while not (frontier := visited.where("open")).isEmpty():
        for _ in range(_CHECKPOINT_INTERVAL):
            frontier = keep_shortest(
                join_edges(frontier.withColumnRenamed("node", "source"))
                .where("open OR cost IS NULL")
                .select(
                    "target", F.col("hops") + F.zeroifnull("cost"), F.isnotnull("cost")
                )
                .toDF(*frontier.columns)
            )
        visited = materialize(
            keep_shortest(visited.withColumn("open", F.lit(False)).union(frontier))
        )
    return visited.drop("open")
