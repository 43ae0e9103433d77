"""Queries that run each corpus operator on a directory of tables and return results compact enough to compare and store.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.llm import (
    embeddings,
    language,
    mixing,
    packing,
    quality,
    simhash,
    spotsigs,
    substrings,
    suffixes,
    toxicity,
)
from spokeworks.llm.additive import AdditiveModel
from spokeworks.llm.corpus import in_fold, read_table
from spokeworks.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return with_checksums(packing.pack(read_table(spark, data_dir, "documents"))).drop(
        "ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    sampled = mixing.sample_copy_counts(docs, compute_source_targets(docs))
    sampled_words = F.col("size") * F.col("copies")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    cleaned = suffixes.remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        digest,
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate component (Hamming distance <= 3)."""
    components = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def signature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using spot signatures and a Jaccard threshold of 0.8."""
    return spotsigs.near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate component at a cosine similarity threshold of 0.95."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score(
        fit_quality_model(docs, read_table(spark, data_dir, "labels")), docs
    )
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag matches beyond the rejection threshold, with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    training = docs.filter(~_is_held_out())
    predictions = language.identify_language(
        language.fit_rejection_thresholds(language.fit(training), training), docs
    )
    return predictions.select(
        "doc_id",
        _is_held_out(),
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with per-language calibration, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4).alias("held_out")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    scored = materialize(
        toxicity.predict_log_odds(toxicity.fit(docs, labels), docs).select(
            "doc_id", "log_odds", "language"
        )
    )
    predictions = toxicity.apply_thresholds(scored, toxicity.calibrate(scored, labels))
    return predictions.select("doc_id", held_out, "score", "predicted", "language")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit a model on the ``quality`` labels, excluding the holdout set."""
    return quality.fit(
        docs,
        labels.filter(~_is_held_out()).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def compute_source_targets(docs: DataFrame) -> DataFrame:
    """Compute per-source targets for a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` round-robin."""
    return mixing.allocate_targets(
        mixing.assign_weights_round_robin(
            mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _is_held_out() -> Column:
    return in_fold(0, 5).alias("held_out")
