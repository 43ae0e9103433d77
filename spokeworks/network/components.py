"""Connected components by iterative graph contraction.

Each task finds the components within its partition and labels each with the member that has the smallest hash.
When a node gets different labels in different partitions, edges between those labels form the next, much smaller,
graph. The expected number of levels is logarithmic in the graph's size, regardless of its diameter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.network.edges import symmetrize_edges, compose_group_mappings
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize, materialize_with_count
from spokeworks.session import rebalance

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``group``, an arbitrary member of its component. Pass isolated nodes as self-loops."""
    mappings = []
    while True:
        local_components = materialize(
            _partition_local_components(edges, seed=len(mappings))
        )
        labels, conflict_count = materialize_with_count(
            local_components.groupBy("node").agg(
                F.min("piece").alias("group"), F.max("piece").alias("rival")
            ),
            where=F.col("group") != F.col("rival"),
        )
        mappings.append(labels.select("node", "group"))
        if not conflict_count:
            return compose_group_mappings(mappings)
        conflicts = local_components.join(
            labels.where(F.col("group") != F.col("rival")), "node"
        )
        edges = (
            conflicts.where(F.col("piece") != F.col("group"))
            .select("piece", "group")
            .toDF("a", "b")
        )


def relabel_components(components: DataFrame) -> DataFrame:
    """Relabel each ``group`` in a (node, group) mapping with its smallest ``node``, and add the group's ``size``."""
    members = materialize(components.toDF("node", "label"))
    component_stats = members.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return salted_join(members, component_stats, ["label"], spread_by=["node"]).select(
        "node", "group", "size"
    )


def min_component_labels(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node index in each node's component, using in-memory union-find within one task."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _partition_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Compute components independently per partition, returning each ``node`` and its local label, ``piece``."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        edges_pdf = pd.concat(frames)
        codes, nodes = pd.factorize(pd.concat([edges_pdf["a"], edges_pdf["b"]]))
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate([edges_pdf["hash_a"], edges_pdf["hash_b"]])
        hash_order = np.argsort(hashes)
        root = min_component_labels(
            *np.argsort(hash_order)[codes].reshape(2, -1), len(nodes)
        )
        yield pd.DataFrame(
            {"node": nodes[hash_order], "piece": nodes[hash_order[root]]}
        )

    # Rebalancing co-locates each node's edges, but splits the skewed partitions of high-degree nodes.
    partitioned_edges = rebalance(
        symmetrize_edges(edges.select("a", "b").distinct()), "a"
    )
    hashed_edges = partitioned_edges.withColumns(
        {
            f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("a", "b")
        }
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed_edges.mapInPandas(
        label_partition, f"node {node_type}, piece {node_type}"
    )
