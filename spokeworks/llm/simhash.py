"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant at most ``ceil(r / 2)`` bits from one and
``floor(r / 2)`` bits from the other. Each fingerprint therefore emits all variants in a ball of half the radius.
Equal variants are grouped, and the colliding fingerprints are verified.

A variant's shuffle key is its *cell*, the XOR-fold of its bits. Folding is linear, so a task can reconstruct a
fingerprint's variants for a given cell, and they can be shuffled as a single row. Flipping any bit changes the
cell, which avoids skew by distributing even a dense cluster of near duplicates across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.llm.corpus import (
    nest_columns,
    compute_text_columns,
    shuffle_cleanup,
    assign_component_ids,
    unnest_columns,
)
from spokeworks.llm.texts import Texts, changes, concat_ranges, mix64, slices
from spokeworks.network.components import min_component_labels
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize, materialize_with_count

SEED = 42
MIN_CELL_BITS = 12
VARIANTS_PER_CELL = 1 << 18
ROWS_PER_STEP = 2_000


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` by strict bitwise majority over its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: Texts) -> tuple:
        lowercased = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        words = Texts(lowercased, texts.offsets).as_words()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        ends = np.minimum(starts + shingle_words, words.offsets[doc_indices + 1])
        shingles = slices(words.data, words.bounds[starts], words.bounds[ends] - 1)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
        votes = [
            np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return (
            np.packbits(
                2 * np.hstack(votes) > shingle_counts[:, None], bitorder="little"
            ).view("<i8"),
        )

    return compute_text_columns(compute_fingerprints, "fingerprint long")["fingerprint"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's minimum ID) for each row.

    Rows match if their fingerprints differ by at most ``max_distance`` bits. Null and empty texts have fingerprint
    0 and are matched like any other. Rows with duplicate IDs are matched independently by their own text.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    """
    clustered = _with_components(
        _with_fingerprints(docs, shingle_words).drop("row"), max_distance
    )
    return clustered.select("rank.id", "node", "component_id.id").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, choosing the smallest ID (nulls last)."""
    clustered = _with_components(_with_fingerprints(docs, shingle_words), max_distance)
    return unnest_columns(
        clustered.filter(F.col("rank.number") == F.col("component_id.number"))
    )


def find_hamming_links(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near duplicates among ``num_fingerprints`` distinct ``node`` values.

    The edges yield the same connected components as linking every pair within ``max_distance`` bits.
    """
    ball = _HammingBall.around(max_distance, num_fingerprints)
    cell_deltas = np.unique(ball.steps)

    def emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            cells = _xor_fold(nodes, ball.cell_bits)[:, None] ^ cell_deltas
            yield pa.record_batch(
                {"cell": cells.ravel(), "node": np.repeat(nodes, len(cell_deltas))}
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.empty((2, 0), np.int64)
        for cells, nodes in _rebatch_by_cell(batches):
            edges = _to_star_edges(np.hstack([edges, ball.collisions(cells, nodes)]))
            if edges.shape[1] > VARIANTS_PER_CELL // 16:
                yield pa.record_batch(list(edges), ["a", "b"])
                edges = edges[:, :0]
        yield pa.record_batch(list(edges), ["a", "b"])

    variants = fingerprints.select("node").mapInArrow(
        emit_cells, "cell long, node long"
    )
    return (
        variants.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
    )


@dataclass(frozen=True)
class _HammingBall:
    """Bit masks that generate a fingerprint's variants, sorted by their XOR delta to its cell (``steps``)."""

    max_distance: int
    cell_bits: int
    flips: np.ndarray
    steps: np.ndarray

    @classmethod
    def around(cls, max_distance: int, num_fingerprints: int) -> _HammingBall:
        radii = range((max_distance + 1) // 2 + 1)
        flips = [
            sum(1 << bit for bit in bits)
            for radius in radii
            for bits in combinations(range(64), radius)
        ]
        flips = np.array(flips, np.uint64).view(np.int64)
        cell_bits = max(
            MIN_CELL_BITS,
            (num_fingerprints * len(flips) // VARIANTS_PER_CELL).bit_length(),
        )
        flips = flips[np.argsort(_xor_fold(flips, cell_bits))]
        return cls(max_distance, cell_bits, flips, _xor_fold(flips, cell_bits))

    def collisions(self, cells: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Expand complete cells into variants and pair fingerprints sharing a variant with the one nearest to it."""
        cell_deltas = cells ^ _xor_fold(nodes, self.cell_bits)
        starts = np.searchsorted(self.steps, cell_deltas)
        counts = np.searchsorted(self.steps, cell_deltas, "right") - starts
        sources = np.repeat(nodes, counts)
        variants = sources ^ self.flips[concat_ranges(starts, counts)]
        is_candidate = _candidate_duplicate_mask(variants)
        variants = variants[is_candidate]
        sources = sources[is_candidate]
        order = np.lexsort((_hamming_distance(variants, sources), variants))
        is_group_start = changes(variants[order])
        sources = sources[order]
        nearest = sources[is_group_start][np.cumsum(is_group_start) - 1]
        return np.stack([nearest, sources])[
            :,
            (nearest != sources)
            & (_hamming_distance(nearest, sources) <= self.max_distance),
        ]


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Nest each row in a struct and add its fingerprint (``node``) and a unique sort key (``rank``)."""
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        F.monotonically_increasing_id().alias("number"),
    )
    return nest_columns(docs, node=fingerprint(shingle_words), rank=rank)


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id``, the minimum rank in the row's connected component."""
    with shuffle_cleanup(df.sparkSession):
        df = materialize(df)
        nodes, num_nodes = materialize_with_count(
            df.groupBy("node").agg(F.min("rank").alias("first_id"))
        )
        components = assign_component_ids(
            nodes, find_hamming_links(nodes, num_nodes, max_distance)
        )
    return salted_join(df, components, ["node"], spread_by=["rank"])


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    cells = nodes = np.empty(0, np.int64)
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_STEP):
            rows = batch[start : start + ROWS_PER_STEP]
            cells = np.append(cells, rows["cell"])
            nodes = np.append(nodes, rows["node"])
            if last_cell_start := np.searchsorted(cells, cells[-1]):
                yield cells[:last_cell_start], nodes[:last_cell_start]
                cells = cells[last_cell_start:]
                nodes = nodes[last_cell_start:]
    yield cells, nodes


def _candidate_duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Flag all duplicate values by hashing. Allows a few false positives but is much cheaper than sorting."""
    bits = (8 * len(values) + 1).bit_length()
    slots = (mix64(values.view(np.uint64)) >> np.uint64(64 - bits)).view(np.int64)
    return np.bincount(slots)[slots] > 1


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to at most one per fingerprint, preserving the connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[min_component_labels(*endpoints.reshape(2, -1), len(nodes))]
    return np.stack([roots, nodes])[:, roots != nodes]


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    chunks = values.view(np.uint64)[:, None] >> np.arange(0, 64, bits, dtype=np.uint64)
    return np.bitwise_xor.reduce(chunks, axis=1).view(np.int64) & ((1 << bits) - 1)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
