"""Utilities for edge lists with endpoint columns ``a`` and ``b``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.operators.joins import find_hot_keys, salted_join
from spokeworks.scratch import cached
from spokeworks.session import shuffle_partitions

EDGES_PER_TASK = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single pass over the input."""
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    attribute_cols = [column for column in edges.columns if column not in ("a", "b")]
    return edges.select(
        F.inline(F.array(F.struct("a", "b"), reversed_edge)), *attribute_cols
    )


def join_node_values(
    edges: DataFrame,
    node_values: DataFrame,
    name: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``<name>_a`` and ``<name>_b`` to edges from a (node, value) table, salting hot keys.

    If ``edges`` is not materialized, pass a materialized DataFrame with the same endpoints as ``keys_from``.
    """
    joined = edges
    key_source = edges if keys_from is None else keys_from
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = salted_join(
            joined,
            node_values.toDF(endpoint, f"{name}_{endpoint}"),
            [endpoint],
            [other_endpoint],
            "left",
            keys_from=key_source,
        )
    return joined


def with_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group_a`` and ``group_b`` from a (node, group) mapping. Unmapped nodes default to their own ID."""
    group_cols = {
        f"group_{endpoint}": F.coalesce(f"group_{endpoint}", endpoint)
        for endpoint in ("a", "b")
    }
    return join_node_values(edges, groups, "group").withColumns(group_cols)


def compose_group_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose (node, group) mappings into one. Each mapping relabels the groups of the previous one."""
    composed = mappings[-1].toDF("node", "group")
    for mapping in reversed(mappings[:-1]):
        joined = salted_join(
            mapping.toDF("node", "via"),
            composed.toDF("via", "group"),
            ["via"],
            ["node"],
            "left",
        )
        composed = joined.select("node", F.coalesce("group", "via").alias("group"))
    return composed


@contextmanager
def outgoing(
    edges: DataFrame, count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache ``count`` edges, and yield a function that joins rows to their outgoing edges on ``a``.

    The edges are not reshuffled between iterations. Edges of a hot key are salted across several partitions,
    and only that key's single input row is replicated to each.
    """
    num_partitions = min(
        count // EDGES_PER_TASK + 1, shuffle_partitions(edges.sparkSession)
    )
    is_hot_key = F.col("a").isin(
        [row["a"] for row in find_hot_keys(edges, ["a"]).collect()]
    )
    salted_edges = edges.withColumn(
        "_shard",
        F.when(is_hot_key, F.pmod(F.hash("b"), F.lit(num_partitions))).otherwise(0),
    )
    shards = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_partitions - 1).otherwise(0))
    )
    with cached(
        salted_edges.repartition(num_partitions, "a", "_shard").sortWithinPartitions(
            "a", "_shard"
        )
    ) as cached_edges:
        yield lambda df: cached_edges.join(
            df.withColumn("_shard", shards), ["a", "_shard"]
        ).drop("_shard")
