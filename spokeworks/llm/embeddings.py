"""Near-duplicate embedding detection using range search on a robust-pruned proximity graph.

Each distinct vector is assigned to the shards of its few nearest centroids. A graph is built per shard, and each
vector's adjacency lists are merged across its shards. Every vector is then queried in each of its shards, starting
at the medoid and following the merged edges, and candidates are verified in double precision. Finally, an audit
compares a sample's links with brute-force results, and the search is widened and retried if recall is too low.

With more shards and levels, linked vectors are less likely to share a shard, and when links are rare the audit sees
too few to detect this. In that case, or after a failed audit, the overlap is tuned with *probes*: synthetic vectors
placed at the similarity threshold from real ones. The overlap grows until enough probes share a shard with their
source vector.

An oversized shard is split into parts, and every pair of parts is searched. This would be quadratic for a very large
cluster of near-duplicates. However, vectors within half the threshold angle of the centroid (the *core*) are all
linked by the triangle inequality, so core parts need not be searched against each other. Links are counted locally,
and only their spanning forest is shuffled. The exception is a link whose endpoints share several shards, which is
shuffled individually so it can be deduplicated across those shards.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.llm import proximity, spherical
from spokeworks.llm.corpus import (
    sample_bottom_k,
    shuffle_cleanup,
    assign_component_ids,
    uniform,
)
from spokeworks.llm.shards import Sharding, to_unit_vectors
from spokeworks.llm.texts import matrix_to_lists, lengths_to_offsets
from spokeworks.network.components import min_component_labels
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize, materialize_with_count
from spokeworks.session import create_local_df

WIDENINGS = 2
AUDIT_FRACTION = 0.01
AUDIT_BLOCK_VALUES = 2_000_000
# With this many linked vectors audited, a search that misses 10% of links goes undetected less than 5% of the time.
MIN_AUDIT_SIZE = 30
PROBES = 2_000

_SEARCH_RESULT_SCHEMA = (
    "node long, links long, root long, shared array<struct<other: long, links: long>>"
)


@dataclass(frozen=True)
class IndexConfig:
    """Graph index parameters. ``max_centroids`` and ``sample_values`` limit each fit in the centroid tree.

    ``overlap`` and ``beam`` are initial values that are increased if recall would be too low.
    """

    shard_size: int = 1_000
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    max_centroids: int = 16_384
    sample_values: int = 16_000_000

    def widened(self) -> IndexConfig:
        return replace(self, overlap=2 * self.overlap, beam=2 * self.beam)


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: IndexConfig = IndexConfig(),
    min_recall: float = 0.95,
    audit_size: int = 1_000,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows with cosine similarity of at least ``threshold``, with no false positives.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    minimum reachable id), ``kept`` (whether that is the row's own id) and ``recall`` (the fraction of true links found
    for the audited vectors). The audit samples about 1% of the distinct vectors or ``audit_size``, whichever is larger.
    Warns if recall is still below ``min_recall`` after widening the search. ``recall`` is null (not measured) if the
    audit did not cover every vector and fewer than ``MIN_AUDIT_SIZE`` sampled vectors have a link.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Only vectors of the
    same dimension can be linked. Duplicate rows are linked to each other. Null ids are never used as a component id
    and are never kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col("vector")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )
    digest = F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    rows = rows.withColumn("digest", F.when(_is_valid_vector(vector), digest))
    results = [
        create_local_df(
            spark,
            [],
            "digest array<long>, n_links long, component_id long, recall double",
        )
    ]
    with shuffle_cleanup(spark):
        nodes = materialize(
            rows.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.first(vector).alias("vector"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
            .withColumns(
                {"node": F.monotonically_increasing_id(), "width": F.size(vector)}
            )
        )
        for width, count in nodes.groupBy("width").count().collect():
            vector_set = _VectorSet(
                nodes.filter(F.col("width") == width), width, count, threshold
            )
            results.append(vector_set.linked(index, min_recall, audit_size))
    joined = salted_join(
        rows.drop("vector"),
        reduce(DataFrame.union, results),
        ["digest"],
        ["vec_id"],
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    is_canonical = F.coalesce(F.col("vec_id") == component_id, F.lit(False))
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "recall",
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


@dataclass(frozen=True)
class _VectorSet:
    """A set of ``count`` distinct vectors of dimension ``width``.

    ``nodes`` has the columns node, digest, vector, first_id and copies.
    """

    nodes: DataFrame
    width: int
    count: int
    threshold: float

    def linked(
        self, index: IndexConfig, min_recall: float, audit_size: int
    ) -> DataFrame:
        ground_truth = self._brute_force(audit_size)
        can_measure_recall = (
            audit_size >= self.count or ground_truth.count() >= MIN_AUDIT_SIZE
        )
        for attempt in range(WIDENINGS + 1):
            if attempt or not can_measure_recall:
                index, assignments = self._probed(index, min_recall)
            else:
                assignments = self._assigned(index)
            search_results = materialize(self._search(assignments, index))
            link_counts = _count_links(search_results)
            if (recall := _compute_recall(ground_truth, link_counts)) >= min_recall:
                break
            index = index.widened()
        else:
            warnings.warn(
                f"the audit found a recall of only {recall:.3f}", stacklevel=3
            )
        components = assign_component_ids(
            self.nodes,
            search_results.select(F.col("node").alias("a"), F.col("root").alias("b")),
        )
        n_links = F.col("copies") - 1 + F.zeroifnull("links")
        enriched_nodes = self.nodes.join(link_counts, "node", "left").join(
            components, "node"
        )
        recall_col = F.lit(recall if can_measure_recall else None).cast("double")
        return enriched_nodes.select(
            "digest",
            n_links.alias("n_links"),
            "component_id",
            recall_col.alias("recall"),
        )

    def _brute_force(self, min_sample_size: int) -> DataFrame:
        """Return ``node`` and ``true_links`` for sampled vectors that have links. The sample scales with the table."""
        sample_size = min(
            self.count, max(min_sample_size, math.ceil(AUDIT_FRACTION * self.count))
        )
        bucket = F.floor(uniform("digest", F.lit(1)) * self.count)
        block_size = max(1, AUDIT_BLOCK_VALUES // self.width)
        predicates = [
            bucket.between(start, min(start + block_size, sample_size) - 1)
            for start in range(0, sample_size, block_size)
        ]
        return reduce(
            DataFrame.union,
            [
                self._true_links(self.nodes.filter(predicate))
                for predicate in predicates
            ],
        )

    def _true_links(self, block: DataFrame) -> DataFrame:
        """Count exact links between a sample block and all vectors. The block is shipped in the task closure."""
        sample = block.select("node", "vector").toArrow()
        width = self.width
        threshold = self.threshold
        if not len(sample):
            return create_local_df(block.sparkSession, [], "node long, true_links long")
        query_ids = sample["node"].to_numpy()
        queries = to_unit_vectors(sample["vector"], width)

        def count_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            link_counts = np.zeros(len(query_ids), np.int64)
            for batch in batches:
                for rows in map(
                    batch.take,
                    spherical.split_into_batches(np.arange(len(batch)), len(query_ids)),
                ):
                    query_idx, match_idx = np.nonzero(
                        queries @ to_unit_vectors(rows["vector"], width).T >= threshold
                    )
                    is_other_node = (
                        query_ids[query_idx] != rows["node"].to_numpy()[match_idx]
                    )
                    np.add.at(
                        link_counts,
                        query_idx[is_other_node],
                        rows["copies"].to_numpy()[match_idx[is_other_node]],
                    )
            yield pa.record_batch(
                {
                    "node": query_ids[link_counts > 0],
                    "links": link_counts[link_counts > 0],
                }
            )

        partial_counts = self.nodes.select("node", "vector", "copies").mapInArrow(
            count_matches, "node long, links long"
        )
        return materialize(
            partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))
        )

    def _probes(self) -> DataFrame:
        """Generate one probe per sampled node, with cosine similarity ``threshold`` to it and id ``-1 - node``."""
        width, threshold = self.width, self.threshold

        def rotate_vectors(vectors: pa.Array, ranks: pa.Array) -> pa.Array:
            unit_vectors = to_unit_vectors(vectors, width)
            seeds = ranks.to_numpy().view(np.uint64)
            noise = np.array(
                [np.random.default_rng(seed).standard_normal(width) for seed in seeds]
            )
            orthogonal = spherical.normalize_rows(
                noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
            )
            return matrix_to_lists(
                (
                    threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
                ).astype(np.float32)
            )

        sample = sample_bottom_k(
            self.nodes, uniform("digest", F.lit(2)), PROBES, self.count
        )
        rank = F.col("digest")[0]
        probe_vector = F.arrow_udf(rotate_vectors, "array<float>")("vector", rank)
        return sample.select(
            (-1 - F.col("node")).alias("node"),
            rank.alias("rank"),
            probe_vector.alias("vector"),
        )

    def _probed(
        self, index: IndexConfig, min_recall: float
    ) -> tuple[IndexConfig, DataFrame]:
        """Increase the overlap until the fraction of probes sharing a shard with their source reaches ``min_recall``.

        Returns the tuned index config and its shard assignments.
        """
        (probes, num_probes), node = materialize_with_count(self._probes()), F.col(
            "node"
        )
        while True:
            assignments = self._assigned(index, probes)
            real_nodes = assignments.filter(node >= 0)
            probe_shards = assignments.filter(node < 0).select(
                (-1 - node).alias("node"), F.col("shards").alias("probed")
            )
            shares_shard = F.arrays_overlap("shards", "probed")
            at_overlap_limit = F.size("shards") == index.overlap
            num_hits, num_at_limit = (
                real_nodes.join(probe_shards, "node")
                .agg(F.count_if(shares_shard), F.count_if(at_overlap_limit))
                .first()
            )
            if num_hits >= min_recall * num_probes:
                return index, real_nodes
            if not num_at_limit:
                warnings.warn(
                    f"the shards allow a recall of only {num_hits / num_probes:.3f} at the threshold",
                    stacklevel=4,
                )
                return index, real_nodes
            index = replace(index, overlap=math.ceil(1.5 * index.overlap))

    def _assigned(
        self, index: IndexConfig, probes: DataFrame | None = None
    ) -> DataFrame:
        """Assign nodes and probes to ``shards``. ``core`` flags those that lie in the core of their only shard."""
        sharding = Sharding(
            self.width,
            self.threshold,
            index.overlap,
            index.max_centroids,
            index.sample_values,
        )
        nodes = self.nodes.select(
            "node", F.col("digest")[0].alias("rank"), "vector", "copies"
        )
        if probes is not None:
            nodes = nodes.unionByName(probes, allowMissingColumns=True)
        return sharding.assign(
            nodes, self.count, wanted=self.count // index.shard_size * index.overlap + 1
        )

    def _members(self, assignments: DataFrame, index: IndexConfig) -> DataFrame:
        """Return one row per node and ``shard``, with the ``part`` the node is assigned to.

        Each node is searched against the shard's first ``meets`` parts. A core too large for one part gets dedicated
        parts, numbered after the others, and its nodes have ``clique`` set.
        """
        members = assignments.withColumn("shard", F.explode("shards"))
        part_size = 2 * index.shard_size
        is_core = F.col("core")
        core_size = F.when(
            F.count_if("core") > part_size, F.count_if("core")
        ).otherwise(0)
        core_row_count = F.sum(F.when(is_core, F.col("copies")))
        core_root = F.min(F.when(is_core, F.col("node")))
        shard_layout = members.groupBy("shard").agg(
            F.ceil((F.count("*") - core_size) / part_size).alias("outer"),
            F.ceil(core_size / part_size).alias("inner"),
            F.struct(core_row_count.alias("rows"), core_root.alias("root")).alias(
                "clique"
            ),
        )
        num_outer_parts = F.col("outer")
        num_core_parts = F.col("inner")
        in_core_part = is_core & (num_core_parts > 0)
        return salted_join(
            members, materialize(shard_layout), ["shard"], spread_by=["node"]
        ).withColumns(
            {
                "part": F.when(
                    in_core_part, num_outer_parts + F.pmod("rank", num_core_parts)
                ).otherwise(F.pmod("rank", num_outer_parts)),
                "meets": F.when(in_core_part, num_outer_parts).otherwise(
                    num_outer_parts + num_core_parts
                ),
                "clique": F.when(in_core_part, F.col("clique")),
            }
        )

    def _search(self, assignments: DataFrame, index: IndexConfig) -> DataFrame:
        """Return ``node``, its ``links`` count and its local component ``root`` for each pair of parts or core.

        Links that another shard may also find are excluded from ``links`` and listed in ``shared`` for deduplication.
        """
        members = self._members(assignments, index)
        width = self.width
        threshold = self.threshold

        def build_part_graph(part: pa.Table) -> pa.Table:
            part = part.sort_by("rank")
            vectors_f32 = to_unit_vectors(part["vector"], width).astype(np.float32)
            adjacency = proximity.build_graph(vectors_f32, index.degree, index.beam)
            has_edge = adjacency != proximity.NO_NODE
            neighbours = pa.ListArray.from_arrays(
                lengths_to_offsets(has_edge.sum(1)),
                part["node"].to_numpy()[adjacency[has_edge]],
            )
            return pa.table({"node": part["node"], "neighbours": neighbours})

        def search_part_pair(parts: pa.Table) -> pa.Table:
            return _find_links(
                parts.sort_by([("part", "ascending"), ("rank", "ascending")]),
                width,
                threshold,
                index.beam,
            )

        merged_graph = (
            members.select("shard", "part", "node", "rank", "vector")
            .groupBy("shard", "part")
            .applyInArrow(build_part_graph, "node long, neighbours array<long>")
            .groupBy("node")
            .agg(
                F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                    "neighbours"
                )
            )
        )
        other_part = F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
        part_pairs = (
            members.filter(F.col("meets") > 0)
            .drop("clique")
            .join(merged_graph, "node")
            .withColumn("other", other_part)
        )
        part_pairs = part_pairs.withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        search_results = part_pairs.groupBy("shard", "low", "high").applyInArrow(
            search_part_pair, _SEARCH_RESULT_SCHEMA
        )
        core_members = members.filter(F.col("clique").isNotNull())
        return search_results.union(
            core_members.selectExpr(
                "node", "clique.rows - copies", "clique.root", "NULL"
            )
        )


def _find_links(rows: pa.Table, width: int, threshold: float, beam: int) -> pa.Table:
    """Run a range search within one part or between two parts, and verify the candidates in double precision."""
    vectors = to_unit_vectors(rows["vector"], width)
    node_ids = rows["node"].to_numpy()
    part_ids = rows["part"].to_numpy()
    shard, low_part, high_part = (
        rows[name][0].as_py() for name in ("shard", "low", "high")
    )
    vectors_f32 = vectors.astype(np.float32)
    matches = np.zeros((len(rows), len(rows)), bool)
    # Allow traversal through nodes slightly out of range, since robust pruning may leave no other path.
    relaxed_threshold = 1 - 1.5 * (1 - threshold) - 1e-5
    for query_part, target_part in {(low_part, high_part), (high_part, low_part)}:
        query_idx = np.flatnonzero(part_ids == query_part)
        target_idx = np.flatnonzero(part_ids == target_part)
        if len(query_idx) and len(target_idx):
            self_idx = (
                np.arange(len(query_idx))
                if low_part == high_part
                else np.full(len(query_idx), proximity.NO_NODE)
            )
            entry_points = np.column_stack(
                [
                    np.full(len(query_idx), proximity.medoid(vectors_f32[target_idx])),
                    self_idx,
                ]
            )
            adjacency = _build_adjacency(rows.take(target_idx))
            hits = proximity.range_search(
                vectors_f32[target_idx],
                adjacency,
                vectors_f32[query_idx],
                entry_points,
                beam,
                relaxed_threshold,
            )
            matches[np.ix_(query_idx, target_idx)] = hits
    matches = np.triu(matches | matches.T, 1)
    shards = rows["shards"].combine_chunks()
    shards = proximity.to_padded_matrix(
        pc.list_parent_indices(shards).to_numpy(),
        shards.flatten().to_numpy(),
        len(rows),
    )
    in_other_shard = np.zeros_like(matches)
    for row in np.flatnonzero(matches.any(1)):
        candidates = np.flatnonzero(matches[row])
        other_shards = shards[row][(shards[row] >= 0) & (shards[row] != shard)]
        matches[row, candidates] = is_match = (
            vectors[candidates] @ vectors[row] >= threshold
        )
        in_other_shard[row, candidates] = is_match & (
            shards[candidates, :, None] == other_shards
        ).any((1, 2))
    copies = rows["copies"].to_numpy()
    roots = node_ids[min_component_labels(*np.nonzero(matches), len(rows))]
    (src, dst), is_linked = np.nonzero(matches & ~in_other_shard), matches.any(
        0
    ) | matches.any(1)
    link_counts = (
        np.bincount(src, copies[dst], len(rows))
        + np.bincount(dst, copies[src], len(rows))
    ).astype(np.int64)
    src, dst = np.nonzero(in_other_shard | in_other_shard.T)
    link_structs = pa.StructArray.from_arrays(
        [node_ids[dst], copies[dst]], ["other", "links"]
    )
    shared_links = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(src, minlength=len(rows))), link_structs
    )
    return pa.table(
        [node_ids, link_counts, roots, shared_links],
        ["node", "links", "root", "shared"],
    ).filter(is_linked)


def _build_adjacency(rows: pa.Table) -> np.ndarray:
    """Return the merged graph restricted to ``rows``, as padded adjacency lists of row indices."""
    neighbours = rows["neighbours"].combine_chunks()
    targets = (
        pc.index_in(neighbours.flatten(), rows["node"])
        .fill_null(proximity.NO_NODE)
        .to_numpy()
    )
    order = np.argsort(targets, kind="stable")[
        np.count_nonzero(targets == proximity.NO_NODE) :
    ]
    return proximity.to_padded_matrix(
        pc.list_parent_indices(neighbours).to_numpy()[order], targets[order], len(rows)
    )


def _count_links(search_results: DataFrame) -> DataFrame:
    """Return the total ``links`` per ``node``, deduplicating links found in multiple shards."""
    shared_links = (
        search_results.select("node", F.inline("shared"))
        .distinct()
        .select("node", "links")
    )
    return (
        search_results.select("node", "links")
        .union(shared_links)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _compute_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float:
    """Return the lower of overall and mean per-vector recall, so a large cluster cannot mask misses elsewhere."""
    links = F.zeroifnull("links")
    recall = F.least(
        F.sum(links) / F.sum("true_links"),
        F.avg(links / F.col("true_links")),
        F.lit(1.0),
    )
    return (
        ground_truth.join(link_counts, "node", "left")
        .agg(F.round(recall, 6))
        .first()[0]
    )
