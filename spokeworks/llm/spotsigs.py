"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stopword, the *anchor*, followed by a chain of content words. Anchors are frequent in prose but
rare in menus and lists, so the signature set represents a page's body text. Sets are compared by Jaccard
similarity. They are partitioned by length so that only sets in the same or adjacent partitions can match, and
all other comparisons are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.llm.corpus import (
    compute_text_columns,
    shuffle_cleanup,
    assign_component_ids,
)
from spokeworks.llm.texts import (
    Texts,
    changes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
)
from spokeworks.network.components import connected_components
from spokeworks.network.edges import join_node_values
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize

# Articles, conjunctions, prepositions and auxiliary verbs of English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the and or but of to in on at by for from with as that this it is are was were be been has have had
    der die das den dem des ein eine und oder aber von zu im auf für mit als dass es ist sind war hat nicht
    le la les un une du et ou mais de à au en dans sur par pour avec que qui il est sont pas
    el los las una y o pero del al por para con como se lo son no
    """.split())
MAX_GAP = 24


def signatures(
    text: Column,
    chain_length: int = 2,
    distance: int = 1,
    anchors: Collection[str] = ANCHORS,
) -> Column:
    """Return a text's distinct signatures as sorted 64-bit hashes, ignoring case and punctuation.

    A chain takes every ``distance``-th content word after its anchor and is truncated at the end of the text. To
    distinguish texts without stopwords, the first word is also an anchor, as is any word more than ``MAX_GAP``
    words past the last stopword or first word. Null texts and texts with no letters or digits have no signatures.
    """
    stopword_hashes = (
        Texts.of(pa.array([" ".join(anchors)])).folded().as_words().hashes()
    )

    def compute_signatures(texts: Texts) -> list:
        words = texts.folded().as_words()
        hashes = words.hashes()
        doc_indices = offsets_to_parent_indices(words.offsets)
        positions = np.arange(len(words))
        is_stopword = pc.is_in(hashes, pa.array(stopword_hashes)).to_numpy(
            zero_copy_only=False
        )
        is_anchor = is_stopword | changes(doc_indices)
        anchor_positions = np.flatnonzero(
            is_anchor
            | (positions - np.maximum.accumulate(positions * is_anchor) > MAX_GAP)
        )
        content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
        content_offsets = lengths_to_offsets(~is_stopword)
        signature_hashes = hashes[anchor_positions]
        doc_indices = doc_indices[anchor_positions]
        for step in range(1, chain_length + 1):
            next_indices = content_offsets[anchor_positions + 1] + step * distance - 1
            in_bounds = next_indices < content_offsets[words.offsets[doc_indices + 1]]
            signature_hashes = (
                mix64(signature_hashes)
                + content_hashes[np.where(in_bounds, next_indices, -1)]
            )
        doc_signatures = np.split(
            signature_hashes.view(np.int64),
            np.searchsorted(doc_indices, np.arange(1, len(texts))),
        )
        return [
            pa.array(
                [values[changes(values)] for values in map(np.sort, doc_signatures)],
                pa.list_(pa.int64()),
            )
        ]

    return compute_text_columns(compute_signatures, "signatures array<long>", text)[
        "signatures"
    ]


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a space-separated hexadecimal string for storage or display."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes alone rule out reaching ``threshold``.

    Two empty sets are equal, so their similarity is 1.
    """
    sizes = F.size(left), F.size(right)
    comparable = (
        F.abs(
            _length_partition(sizes[0], threshold)
            - _length_partition(sizes[1], threshold)
        )
        <= 1
    )
    passes_size_filter = F.least(*sizes) / F.greatest(*sizes) >= threshold
    intersection_size = F.array(F.size(F.array_intersect(left, right)))
    jaccard = F.transform(
        intersection_size, lambda overlap: overlap / (sizes[0] + sizes[1] - overlap)
    )[0]
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(comparable & passes_size_filter, jaccard)
        .otherwise(0.0)
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the connected component's minimum ID) for each row.

    Rows match if their signature sets have a Jaccard similarity of at least ``threshold``. Identical sets are
    deduplicated, then candidates are found through an inverted index of each set's rarest signatures, per length
    partition. Each set is first compared with one pivot per posting list, which resolves a cluster of near
    duplicates in linear time; after that, only sets in different clusters are compared.

    Texts without signatures form one component. Rows with duplicate IDs are matched independently, null IDs are
    skipped when choosing the component ID, and other columns are ignored.
    """
    with shuffle_cleanup(docs.sparkSession):
        doc_signatures = docs.select("doc_id", signatures(F.col("text")).alias("set"))
        doc_signatures = materialize(
            doc_signatures.withColumn("node", F.md5(format_signatures(F.col("set"))))
        )
        signature_sets = materialize(
            doc_signatures.groupBy("node").agg(
                F.min("doc_id").alias("first_id"), F.first("set").alias("set")
            )
        )
        index = materialize(_build_inverted_index(signature_sets, threshold))
        join_keys = ["partition", "signature"]

        def verify_candidates(pairs: DataFrame) -> DataFrame:
            pairs = materialize(
                pairs.filter("node <> b").selectExpr("node AS a", "b").distinct()
            )
            pairs_with_sets = join_node_values(
                pairs, signature_sets.select("node", "set"), "set"
            )
            return pairs_with_sets.filter(
                jaccard_similarity(F.col("set_a"), F.col("set_b"), threshold)
                >= threshold
            ).select("a", "b")

        pivots = index.filter("early").groupBy(*join_keys).agg(F.min("node").alias("b"))
        edges = materialize(
            verify_candidates(salted_join(index, pivots, join_keys, spread_by=["node"]))
        )
        clustered = index.join(connected_components(edges), "node", "left")
        clustered = materialize(
            clustered.withColumn("group", F.coalesce("group", "node"))
        )
        largest_clusters = (
            clustered.groupBy(*join_keys, "group")
            .count()
            .groupBy(*join_keys)
            .agg(F.max_by("group", "count").alias("group"))
        )
        minority_postings = salted_join(
            clustered,
            materialize(largest_clusters),
            [*join_keys, "group"],
            spread_by=["node"],
            how="left_anti",
        )
        minority_postings = minority_postings.select(
            *join_keys, "node", "group", "early"
        ).toDF(*join_keys, "b", "group_b", "early_b")
        needs_comparison = (F.col("group") != F.col("group_b")) & (
            F.col("early") | F.col("early_b")
        )
        edges = edges.union(
            verify_candidates(
                salted_join(
                    clustered, minority_postings, join_keys, spread_by=["node"]
                ).filter(needs_comparison)
            )
        )
        components = assign_component_ids(signature_sets, edges)
    return salted_join(
        doc_signatures, components, ["node"], spread_by=["doc_id"]
    ).select("doc_id", "component_id")


def _length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to its length partition.

    Boundaries grow by a factor of just over ``1 / threshold``, so sets two or more partitions apart cannot match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("a likeness threshold lies above 0 and up to 1")
    return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(1.01 / threshold))


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build postings (``partition``, ``signature``, ``node``, ``early``) for each set's rarest signatures.

    Uses prefix filtering: two matching sets share an indexed signature that is flagged ``early`` in the smaller set
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Each set is indexed in its own
    partition and the next.
    """
    postings = signature_sets.select(
        "node", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    with_frequencies = salted_join(
        postings,
        postings.groupBy("signature").count(),
        ["signature"],
        spread_by=["node"],
    )
    frequency_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("count", "signature"))
        - 1
    )
    base_partition = _length_partition(F.col("size"), threshold)
    relative_rank = F.col("rarer") / F.col("size") - 1e-9
    prefixes = with_frequencies.withColumn("rarer", frequency_rank).filter(
        (F.col("count") > 1) & (relative_rank <= 1 - threshold)
    )
    in_short_prefix = relative_rank <= (1 - threshold) / (1 + threshold)
    partition = F.explode(F.array(base_partition, base_partition + 1))
    return prefixes.select(
        partition.alias("partition"),
        "signature",
        "node",
        in_short_prefix.alias("early"),
    )
