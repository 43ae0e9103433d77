"""Assign vectors to overlapping shards by similarity, using hierarchical clustering.

The top-level centroids are fitted on a bounded sample and shipped in the task closure. If more shards are needed
than one sample supports, each shard is split recursively: a task fits child centroids on a bounded sample of the
vectors nearest to that shard. Child centroids are stored in a table. Each vector descends the tree through its
few nearest centroids, so shard sizes stay stable and the work per vector grows only with tree depth.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.llm import spherical
from spokeworks.llm.corpus import sample_bottom_k, uniform
from spokeworks.llm.texts import lists_to_matrix, matrix_to_lists
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize

SAMPLE_PER_CENTROID = 20

_NEAREST_SHARDS_TYPE = "array<struct<cosine: double, shard: long>>"


@dataclass(frozen=True)
class Sharding:
    """Sharding strategy for vectors of dimension ``width`` that match at a cosine similarity of ``threshold``.

    Each vector is assigned to at most ``overlap`` shards. A single fit produces at most ``max_centroids``
    centroids, from a sample capped at roughly ``sample_values`` scalar values.
    """

    width: int
    threshold: float
    overlap: int
    max_centroids: int
    sample_values: int

    def assign(self, nodes: DataFrame, count: int, wanted: int) -> DataFrame:
        """Assign ``count`` rows with ``node``, ``vector`` and a pseudo-random ``rank`` to about ``wanted`` shards.

        Adds ``shards``, ordered nearest first, and ``core``, which is true if the vector has only one shard and is
        within half the threshold angle of its centroid. Extra rows with a negative ``node`` are assigned to shards
        but excluded from centroid fitting.
        """
        depth = max(1, math.ceil(math.log(wanted, max(2, self._fan_out))))
        top_level_size, *lower_level_sizes = [
            math.ceil(wanted ** (level / depth)) for level in range(1, depth + 1)
        ]
        top_level_size = min(top_level_size, self._fan_out)
        overlap = self.overlap
        training = nodes.filter(F.col("node") >= 0)
        sample = sample_bottom_k(
            training,
            uniform("rank"),
            min(SAMPLE_PER_CENTROID * top_level_size, self._sample_rows),
            count,
        )
        centroids = self._fit(
            sample.select("vector").toArrow()["vector"], top_level_size
        )

        def assign_top_level(vectors: pa.Array) -> pa.Array:
            return _find_nearest_shards(
                vectors, centroids, np.arange(len(centroids)), overlap
            )

        assigned = materialize(
            nodes.withColumn(
                "near", F.arrow_udf(assign_top_level, _NEAREST_SHARDS_TYPE)("vector")
            )
        )
        for num_shards in lower_level_sizes:
            child_assignments = self._divide(
                assigned.withColumn("shards", self._useful_shards()), num_shards / count
            )
            assigned = materialize(nodes.join(child_assignments, "node"))
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        is_core = (F.size("shards") == 1) & (
            F.col("near")[0]["cosine"] >= half_angle_cosine
        )
        return (
            assigned.withColumn("shards", self._useful_shards())
            .withColumn("core", is_core)
            .drop("near")
        )

    @property
    def _sample_rows(self) -> int:
        return max(1, self.sample_values // self.width)

    @property
    def _fan_out(self) -> int:
        return min(self.max_centroids, self._sample_rows)

    @property
    def _link_length(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def _fit(self, sample: pa.ChunkedArray, wanted: int) -> np.ndarray:
        unit_vectors = to_unit_vectors(sample, self.width).astype(np.float32)
        # Merge nearby centroids to avoid splitting a cluster of near duplicates across shards.
        centroids = spherical.centroids(
            unit_vectors, wanted, closest=1 - 2 * self._link_length**2
        )
        return spherical.normalize_rows(centroids.astype(float))

    def _useful_shards(self) -> Column:
        """Select the shards whose centroid is at most ``_link_length`` further away than the nearest one.

        The centroid nearest to the midpoint of a matching pair always falls within this bound.
        """

        def distance(candidate: Column) -> Column:
            return F.sqrt(F.greatest(2 - 2 * candidate["cosine"], F.lit(0.0)))

        max_distance = distance(F.col("near")[0]) + self._link_length + 1e-6
        return F.filter("near", lambda candidate: distance(candidate) <= max_distance)[
            "shard"
        ]

    def _divide(self, assigned: DataFrame, shards_per_vector: float) -> DataFrame:
        """Split the current ``shards`` and return each ``node`` with its nearest child shards in ``near``."""

        def fit_children(sample: pa.Table) -> pa.Table:
            parent, num_children, num_blocks = (
                sample[name][0].as_py() for name in ("parent", "children", "blocks")
            )
            centroids = self._fit(sample.sort_by("rank")["vector"], num_children)
            shard_ids = parent * self._fan_out + np.arange(len(centroids))
            ones = np.ones(len(centroids), np.int64)
            columns = [
                parent * ones,
                num_blocks * ones,
                shard_ids,
                matrix_to_lists(centroids),
            ]
            return pa.table(columns, ["parent", "blocks", "shard", "centroid"])

        def assign_block(block: pa.Table, children: pa.Table) -> pa.Table:
            children = children.sort_by("shard")
            centroids = lists_to_matrix(children["centroid"], self.width)
            shard_ids = children["shard"].to_numpy()
            return pa.table(
                {
                    "node": block["node"],
                    "near": _find_nearest_shards(
                        block["vector"], centroids, shard_ids, self.overlap
                    ),
                }
            )

        members = assigned.select(
            "node", "rank", "vector", F.posexplode("shards").alias("choice", "parent")
        )
        is_primary = (F.col("choice") == 0) & (F.col("node") >= 0)
        parents = members.groupBy("parent").agg(
            F.count_if(is_primary).alias("size"),
            F.min(F.when(is_primary, F.col("rank"))).alias("first"),
            F.least(
                F.ceil(F.count_if(is_primary) * shards_per_vector), F.lit(self._fan_out)
            ).alias("children"),
            # Size blocks so that their vectors outnumber the centroids replicated to them.
            F.ceil(F.count("*") / (4 * self._fan_out)).alias("blocks"),
        )
        members = salted_join(
            members,
            materialize(parents.filter(F.col("size") > 0)),
            ["parent"],
            spread_by=["node"],
        )
        sample_size = F.least(
            SAMPLE_PER_CENTROID * F.col("children"), F.lit(self._sample_rows)
        )
        is_sampled = uniform("rank", "parent") * F.col("size") < sample_size
        samples = members.filter(
            is_primary & (is_sampled | (F.col("rank") == F.col("first")))
        ).groupBy("parent")
        child_centroids = materialize(
            samples.applyInArrow(
                fit_children,
                "parent long, blocks long, shard long, centroid array<double>",
            )
        )
        replicated = child_centroids.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        vector_blocks = members.select(
            "parent", F.pmod("rank", "blocks").alias("block"), "node", "vector"
        )
        cogrouped = vector_blocks.groupBy("parent", "block").cogroup(
            replicated.groupBy("parent", "block")
        )
        nearest = F.slice(
            F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, self.overlap
        )
        return (
            cogrouped.applyInArrow(
                assign_block, f"node long, near {_NEAREST_SHARDS_TYPE}"
            )
            .groupBy("node")
            .agg(nearest.alias("near"))
        )


def to_unit_vectors(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow."""
    vectors = lists_to_matrix(lists, width).astype(float)
    return spherical.normalize_rows(vectors / np.abs(vectors).max(1, keepdims=True))


def _find_nearest_shards(
    vectors: pa.Array | pa.ChunkedArray,
    centroids: np.ndarray,
    shard_ids: np.ndarray,
    max_shards: int,
) -> pa.Array:
    """Return the cosine similarities and shard IDs of each vector's nearest centroids, nearest first."""
    k, results = min(max_shards, len(centroids)), []
    for batch in spherical.split_into_batches(
        to_unit_vectors(vectors, centroids.shape[1]), len(centroids)
    ):
        cosines = batch @ centroids.T
        row_indices = np.arange(len(batch))[:, None]
        top_k = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        top_k = top_k[row_indices, np.argsort(-cosines[row_indices, top_k], axis=1)]
        columns = [cosines[row_indices, top_k].ravel(), shard_ids[top_k].ravel()]
        results.append(pa.StructArray.from_arrays(columns, ["cosine", "shard"]))
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * k, pa.concat_arrays(results)
    )
