"""Preprocess raw documents into packed training sequences: filter, deduplicate in two passes, mix and pack.

Each stage consumes the previous stage's output. All stages except the last preserve the document columns.

Text is read in full regardless of length, and null text is treated as empty. Nulls in other columns and extra
columns of any name pass through; a null source is treated as a separate source. The second stage deduplicates
repeated rows and keeps only one of the documents that contain no words. Empty input yields empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.llm import mixing, packing, quality, queries, simhash, suffixes
from spokeworks.llm.corpus import read_table
from spokeworks.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return quality.drop_rejected(
        queries.fit_quality_model(docs, read_table(spark, sf_dir, "labels")), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all remaining duplicated 200-byte substrings. Documents left with empty text are retained."""
    return suffixes.deduplicate_substrings(docs, length=200).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Upsampled copies keep the original document ID."""
    return mixing.mix(docs, queries.compute_source_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their IDs."""
    return queries.with_checksums(packing.pack(docs, length=2048))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
