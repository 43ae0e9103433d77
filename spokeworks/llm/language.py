"""Language identification by the nearest centroid of TF-IDF character n-gram vectors.

Each language is clustered into several centroids to cover different types of text. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if that similarity is much lower than is typical
for that language's training texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.llm import spherical
from spokeworks.llm.corpus import compute_text_columns, uniform
from spokeworks.llm.texts import Texts, offsets_to_parent_indices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 500
LENGTH_CLASSES = 32
TEXTS_PER_CENTROID = 10
TEXTS_PER_THRESHOLD = 20

_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``spoken`` maps each centroid to an index in ``languages``; ``least_cosine`` holds the rejection thresholds."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    spoken: np.ndarray
    least_cosine: np.ndarray

    def nearest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language index and similarity. Ties go to the first language in code point order."""
        similarities = _tfidf_vectors(texts, self.idf) @ self.centroids.T
        return self.spoken[similarities.argmax(1)], similarities.max(1).clip(
            0, 1
        ).round(9)


def fit(
    docs: DataFrame, max_centroids: int = 4, sample_per_language: int = 1_000
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a letter in their text, leaving rejection thresholds at zero.

    Document frequencies are counted over all those rows. Each language's centroids are fitted in a single task, on at
    most ``sample_per_language`` of them. With no training rows, the model always predicts ``und``.
    """
    training_df = _known(docs)
    sampling_cutoff = F.greatest(sample_per_language / F.count("*"), F.min("draw"))
    lang_stats = (
        training_df.groupBy("lang")
        .agg(F.count("*"), sampling_cutoff)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_stats:
        zeros = np.zeros((1, BUCKETS))
        return LanguageModel(
            (UNDETERMINED,),
            zeros[0],
            zeros,
            np.zeros(1, int),
            zeros[:, :LENGTH_CLASSES],
        )
    languages, counts, cutoffs = zip(*sorted(lang_stats))
    idf = np.log((1 + sum(counts)) / (1 + _document_frequencies(training_df))) + 1

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vecs = (
            Texts.of(sample.sort_by("draw")["vector"])
            .data.view(np.float16)
            .reshape(-1, BUCKETS)
        )
        centers = spherical.centroids(
            vecs.astype(np.float32),
            min(max_centroids, len(vecs) // TEXTS_PER_CENTROID + 1),
        )
        return pa.table(
            {
                "lang": sample["lang"][: len(centers)],
                "centroid": [row.tobytes() for row in centers],
            }
        )

    def vectorize(texts: Texts) -> list:
        return [
            pa.array(
                [row.tobytes() for row in _tfidf_vectors(texts, idf).astype(np.float16)]
            )
        ]

    lang_cutoff = F.map_from_arrays(F.lit(list(languages)), F.lit(list(cutoffs)))[
        F.col("lang")
    ]
    centroid_rows = sorted(
        training_df.filter(F.col("draw") <= lang_cutoff)
        .select(
            "lang",
            "draw",
            compute_text_columns(vectorize, "vector binary")["vector"].alias("vector"),
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_per_language)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary")
        .collect()
    )
    centroids = np.array(
        [np.frombuffer(row["centroid"], np.float32) for row in centroid_rows], float
    )
    lang_indices = np.array([languages.index(row["lang"]) for row in centroid_rows])
    return LanguageModel(
        languages,
        idf,
        centroids,
        lang_indices,
        np.zeros((len(languages), LENGTH_CLASSES)),
    )


def fit_rejection_thresholds(
    model: LanguageModel, docs: DataFrame, num_stddevs: float = 4.0
) -> LanguageModel:
    """Fit thresholds ``num_stddevs`` standard deviations below the mean similarity of correctly classified texts.

    Short texts have lower cosine similarity to any centroid, so there is a threshold per language and log2 length
    class. A class with too few training texts falls back to the threshold of the next shorter one.
    """
    correct_df = (
        _known(docs)
        .withColumns(_language_match_columns(model))
        .filter(F.col("lang") == F.col("nearest"))
    )
    stats_df = correct_df.groupBy("lang", "length_class").agg(
        F.count("*").alias("texts"),
        (F.avg("cosine") - num_stddevs * F.stddev_pop("cosine")).alias("least"),
    )
    thresholds = np.zeros_like(model.least_cosine)
    for lang, length_class, _, threshold in sorted(
        stats_df.filter(F.col("texts") >= TEXTS_PER_THRESHOLD).collect()
    ):
        thresholds[model.languages.index(lang), length_class:] = (
            np.floor(threshold * 1000) / 1000
        )
    return replace(model, least_cosine=thresholds)


def identify_language(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """Add ``nearest_lang``, its cosine similarity as ``score``, ``rejected``, and ``lang_pred`` (``und`` if rejected).

    Only ``text`` is used. A text that is null or has no letters is ``und`` in both columns, scores 0 and is rejected.
    """
    match = _language_match_columns(model)
    has_letter = _has_letter()
    rejected = ~has_letter | match["rejected"]
    return docs.withColumns(
        {
            "nearest_lang": F.when(has_letter, match["nearest"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letter, match["cosine"]).otherwise(0.0),
            "rejected": rejected,
            "lang_pred": F.when(rejected, UNDETERMINED).otherwise(match["nearest"]),
        }
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _known(docs: DataFrame) -> DataFrame:
    valid_df = docs.filter(F.col("lang").isNotNull() & _has_letter())
    return valid_df.select(
        F.col("lang").cast("string").alias("lang"),
        "text",
        uniform("text", "doc_id").alias("draw"),
    )


def _language_match_columns(model: LanguageModel) -> dict[str, Column]:
    def classify(texts: Texts) -> tuple:
        lang_indices, similarities = model.nearest(texts)
        length_classes = np.log2(np.diff(texts.offsets) + 1).astype(int)
        labels = pa.array(model.languages).take(lang_indices)
        return (
            labels,
            similarities,
            length_classes,
            similarities < model.least_cosine[lang_indices, length_classes],
        )

    return compute_text_columns(
        classify, "nearest string, cosine double, length_class int, rejected boolean"
    )


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_docs_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, block in Texts.of(batch[0]).blocks():
                doc_counts += np.count_nonzero(_count_ngrams(block), axis=0)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_df = docs.select(F.col("text").cast("binary")).mapInArrow(
        count_docs_per_bucket, "bucket long, texts long"
    )
    buckets, doc_counts = partial_df.groupBy("bucket").sum("texts").toArrow().columns
    return np.bincount(buckets, doc_counts, BUCKETS)


def _count_ngrams(texts: Texts) -> np.ndarray:
    """Count the hashed character n-grams in each normalized text."""
    normalized = texts.folded()
    row_offsets = offsets_to_parent_indices(normalized.offsets) * BUCKETS
    sentinel = len(texts) * BUCKETS
    hashes = np.zeros_like(normalized.data)
    flat_indices = np.empty((MAX_NGRAM_LENGTH, len(row_offsets)), np.int64)
    for shift, indices in enumerate(flat_indices):
        hashes = (hashes + np.roll(normalized.data, -shift)) * _GOLDEN_RATIO
        np.add(row_offsets, hashes >> np.uint32(32 - BUCKET_BITS), out=indices)
        indices[normalized.offsets[1:, None] - 1 - np.arange(shift)] = sentinel
    return np.bincount(flat_indices.ravel(), minlength=sentinel + 1)[:sentinel].reshape(
        len(texts), BUCKETS
    )


def _tfidf_vectors(texts: Texts, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors. Square-root scaling of counts keeps frequent n-grams from dominating."""
    return spherical.normalize_rows(
        np.sqrt(_count_ngrams(texts), dtype=np.float32) * idf
    )
