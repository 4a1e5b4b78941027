"""Graph algorithms on edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from weekmart.scratch import Workspace, materialize

# Number of PageRank iterations to run in one query plan before checkpointing and testing for convergence.
STEPS_PER_CHECKPOINT = 6


def symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` edge in both directions."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges_df.select(inline(array(struct("source", "target"), reversed_edge)))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``(source, target)`` edges with a representative node as its ``component``.

    The first pass merges each source into its minimum target, collapsing stars whose edges point to the centre.
    Later passes use randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. Each pass removes a roughly constant fraction of the
    nodes regardless of topology, so even a long chain needs only O(log n) passes, each on a smaller graph.
    """
    with Workspace(edges_df.sparkSession) as workspace:
        edges_df = workspace.store(edges_df.select("source", "target"), "edges")
        contractions = []
        while not contractions or not edges_df.isEmpty():
            leaders_df = (
                _choose_random_leaders(edges_df, seed=len(contractions))
                if contractions
                else _label_by_min_target(edges_df)
            )
            contractions.append(
                workspace.store(leaders_df, f"leaders-{len(contractions)}")
            )
            edges_df = workspace.store(
                _contract_edges(edges_df, contractions[-1]), "edges"
            )

        components_df = contractions.pop()
        for leaders_df in reversed(contractions):
            components_df = relabel_components(leaders_df, components_df)
        return materialize(components_df, "components")


def relabel_components(components_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel ``(node, component)`` rows using an old-to-new component mapping. Unmapped labels are unchanged."""
    return components_df.join(
        mapping_df.toDF("component", "later"), "component", "left"
    ).select("node", coalesce("later", "component").alias("component"))


def _label_by_min_target(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.select(
        explode(array("source", "target")).alias("node"), "target"
    )
    return endpoints_df.groupBy("node").agg(F.min("target").alias("component"))


def _choose_random_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    source, target = (
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("node"))
        for name in edges_df.columns
    )
    min_hash_node = F.min(least(source, target))["node"]
    return (
        symmetrise_edges(edges_df)
        .groupBy(col("source").alias("node"))
        .agg(min_hash_node.alias("component"))
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(leaders_df.toDF("source", "a"), "source")
        .join(leaders_df.toDF("target", "b"), "target")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("source"), greatest("a", "b").alias("target"))
        .distinct()
    )


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    With probability ``damping``, the random walk follows an edge chosen in proportion to its weight. Otherwise,
    and always from a dangling node, it teleports to a random node. Scores are within the relative ``tolerance``.

    Scores are the normalised expected visit counts of walks that start once from each node and terminate
    instead of teleporting. Each node's relative error is bounded by the largest change in any node's visit
    count in the last iteration, so that change is the convergence criterion.
    """
    with Workspace(edges_df.sparkSession) as workspace:
        outflow_df = workspace.store(
            edges_df.groupBy("source").agg(F.sum("weight").alias("outflow")), "outflow"
        )
        prob = (damping * col("weight") / col("outflow")).alias("chance")
        transitions_df = edges_df.join(outflow_df, "source").select(
            col("source").alias("node"), "target", prob
        )
        transitions_df, nodes_df = workspace.store(
            transitions_df, "moves"
        ), workspace.store(nodes_df.select("node"), "nodes")

        visits_df, max_delta = nodes_df.withColumn(
            "visits", lit(1 / (1 - damping))
        ), float("inf")
        while 2 * max_delta > tolerance:
            for _ in range(STEPS_PER_CHECKPOINT):
                visits_df = _propagate_visits(nodes_df, transitions_df, visits_df)
            visits_df = workspace.store(visits_df, "visits")
            max_delta, total_visits = visits_df.agg(
                zeroifnull(F.max(F.abs("change"))), F.sum("visits")
            ).first()
        return materialize(
            visits_df.select("node", (col("visits") / total_visits).alias("score")),
            "scores",
        )


def _propagate_visits(
    nodes_df: DataFrame, transitions_df: DataFrame, visits_df: DataFrame
) -> DataFrame:
    """Run one PageRank iteration, returning each node's updated ``visits`` and the delta in ``change``."""
    if "change" in visits_df.columns:
        base_df = nodes_df.withColumn("change", lit(0.0))
        propagated = col("change")
    else:
        base_df = visits_df.select("node", (1 - col("visits")).alias("change"))
        propagated = col("visits")
    contribs_df = transitions_df.join(visits_df, "node").select(
        "target", col("chance") * propagated, col("chance") * col("visits")
    )
    return (
        base_df.withColumn("visits", lit(1.0))
        .union(contribs_df)
        .groupBy("node")
        .agg(F.sum("visits").alias("visits"), F.sum("change").alias("change"))
    )
