"""PageRank and shortest paths on directed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.network.edges import outgoing
from spokeworks.scratch import materialize_with_count, materialize_with_metrics


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    Scores sum to 1, so any rank not propagated along an edge, including that of dangling nodes, is distributed
    uniformly. The propagated total is observed while each iteration is written, which avoids a separate job.
    """
    edges, edge_count = materialize_with_count(edges)
    endpoints = F.array(
        F.struct(F.col("a"), F.col("weight").alias("exits")),
        F.struct(F.col("b").alias("a"), F.lit(0).alias("exits")),
    )
    nodes, node_count = materialize_with_count(
        edges.select(F.inline(endpoints))
        .groupBy("a")
        .agg(F.sum("exits").alias("exits"))
    )
    nodes = nodes.withColumn("received", F.lit(0.0))
    state = nodes
    score = F.lit(1 / max(node_count, 1))
    with outgoing(edges, edge_count) as join_outgoing_edges:
        for _ in range(iterations if node_count else 0):
            senders = state.filter(F.col("exits") > 0).select(
                "a", (score / F.col("exits")).alias("per_trip")
            )
            contributions = join_outgoing_edges(senders).select(
                "b", F.lit(0), F.col("per_trip") * F.col("weight")
            )
            node_totals = (
                nodes.union(contributions)
                .groupBy("a")
                .sum("exits", "received")
                .toDF(*nodes.columns)
            )
            state, metrics = materialize_with_metrics(
                node_totals, travelled=F.sum("received")
            )
            score = (
                damping * F.col("received")
                + (1 - damping * metrics["travelled"]) / node_count
            )
    return state.select(F.col("a").alias("node"), score.alias("score"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its minimum ``cost`` from any source, and the fewest ``legs`` at that cost.

    Uses Bellman-Ford, relaxing only edges from nodes that improved in the previous iteration, until none improves.
    """
    edges, edge_count = materialize_with_count(
        edges.select("a", "b", F.col("cost").alias("step"))
    )
    initial_paths = sources.toDF("a").withColumns(
        {"cost": F.lit(0).cast("long"), "legs": F.lit(0), "improved": F.lit(True)}
    )
    best_paths, improved_count = materialize_with_count(initial_paths)
    with outgoing(edges, edge_count) as join_outgoing_edges:
        while improved_count:
            extended_paths = join_outgoing_edges(best_paths.filter("improved")).select(
                "b", F.col("cost") + F.col("step"), F.col("legs") + 1, "improved"
            )
            # False sorts first, so a new path must be strictly better to count as an improvement.
            candidates = best_paths.withColumn("improved", F.lit(False)).union(
                extended_paths
            )
            min_paths = candidates.groupBy("a").agg(
                F.min(F.struct("cost", "legs", "improved")).alias("best")
            )
            best_paths, improved_count = materialize_with_count(
                min_paths.select("a", "best.*"), where=F.col("improved")
            )
    return best_paths.select(F.col("a").alias("node"), "cost", "legs")
