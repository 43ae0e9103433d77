"""Community detection that groups nodes into zones by parallel greedy modularity maximization.

At each level, every zone selects the neighbour with the highest modularity gain and merges into it if that
neighbour is larger and is not itself moving. Zones merge only along links, so each is connected, and the graph
shrinks at every level. All sums are over integers, which makes the result deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.network.edges import (
    join_node_values,
    symmetrize_edges,
    compose_group_mappings,
    with_groups,
)
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from spokeworks.session import run_concurrently


def modular_zones(links: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``group``, given distinct undirected links with an integer ``weight`` and no self-loops.

    Iterates until no merge of two zones would increase modularity.
    """
    edges, metrics = materialize_with_metrics(
        symmetrize_edges(links.select("a", "b", "weight")), total=F.sum("weight")
    )
    zones = edges.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct()
    while True:
        moves, move_count = materialize_with_count(
            _select_zone_moves(edges, metrics["total"] or 1)
        )
        if not move_count:
            return zones
        contracted_edges = (
            with_groups(edges, moves).groupBy("group_a", "group_b").agg(F.sum("weight"))
        )
        next_level = [
            compose_group_mappings([zones, moves]),
            contracted_edges.toDF(*edges.columns),
        ]
        zones, edges = run_concurrently(links.sparkSession, materialize, next_level)


def _select_zone_moves(edges: DataFrame, total_weight: float) -> DataFrame:
    """Select the merges for one level, as pairs of source zone ``a`` and target zone ``b``."""
    volumes = materialize(edges.groupBy("a").agg(F.sum("weight")))
    source_volume = F.col("own")
    target_volume = F.col("other")
    gain = F.col("weight") - source_volume.cast("double") * target_volume / total_weight
    proposed_moves = materialize(
        join_node_values(edges.filter(F.col("a") != F.col("b")), volumes, "volume")
        .withColumnsRenamed({"volume_a": "own", "volume_b": "other"})
        .filter(gain > 0)
        .groupBy("a", "own")
        .agg(
            F.max(
                F.struct(gain.alias("gain"), F.xxhash64("b"), "b", "other", "weight")
            ).alias("best")
        )
        .select("a", "own", "best.gain", "best.b", "best.other", "best.weight")
        .filter(
            F.array(source_volume, F.xxhash64("a"))
            < F.array(target_volume, F.xxhash64("b"))
        )
    )
    eligible_moves = salted_join(
        proposed_moves,
        proposed_moves.select(F.col("a").alias("b")),
        ["b"],
        spread_by=["a"],
        how="left_anti",
    )
    # Merges into one target can each increase modularity yet reduce it when combined. If so, apply only the best one.
    incoming_volume = F.sum(source_volume).cast("double")
    pairwise_volume_products = (
        incoming_volume * incoming_volume
        - F.sum(source_volume.cast("decimal(18,0)") * source_volume).cast("double")
    ) / 2
    joint_gain = (
        F.sum("weight")
        - (F.max(target_volume) * incoming_volume + pairwise_volume_products)
        / total_weight
    )
    merge_decisions = eligible_moves.groupBy("b").agg(
        (joint_gain > 0).alias("all_join"),
        F.max(F.struct("gain", "a"))["a"].alias("keenest"),
    )
    moves_with_decisions = salted_join(
        eligible_moves,
        merge_decisions,
        ["b"],
        spread_by=["a"],
        keys_from=proposed_moves,
    )
    return moves_with_decisions.filter(
        F.col("all_join") | (F.col("a") == F.col("keenest"))
    ).select("a", "b")
