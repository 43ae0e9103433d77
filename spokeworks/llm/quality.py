"""Classify text quality using an additive model over surface statistics."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame

from spokeworks.llm import additive
from spokeworks.llm.corpus import sample_labelled_docs, compute_text_columns
from spokeworks.llm.texts import (
    Texts,
    changes,
    lists_to_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
)

THRESHOLD = 0.3

# The fraction of a text's bytes in each class is used as a feature.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
    "line_breaks": b"\n",
    "white_space": string.whitespace.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "top_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_five_words",
)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    cycles: int = 30,
    pairs: int = 6,
) -> additive.AdditiveModel:
    """Fit a model on at most ``max_rows`` documents that have a ``label`` (1 for high quality) in ``labels``.

    Features are extracted on the executors, so only the sample's ``FEATURES`` are collected, not its text. Null
    labels and null ids are excluded, and duplicate labels are averaged. With no training data, every text scores 0.5.
    """
    feature_columns = compute_text_columns(
        lambda texts: [matrix_to_lists(extract_features(texts))],
        "features array<double>",
    )
    sample_df = (
        sample_labelled_docs(docs, labels, max_rows)
        .withColumns(feature_columns)
        .select("draw", "label", "features")
    )
    training_data = sample_df.orderBy("draw", "features").limit(max_rows).toArrow()
    return additive.fit(
        lists_to_matrix(training_data["features"], len(FEATURES)),
        training_data["label"].to_numpy(),
        cycles,
        pairs,
    )


def score(
    model: additive.AdditiveModel, docs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted``, 1 if ``score >= threshold``.

    The score depends only on ``text``. A null text is scored as an empty one, with all features equal to 0.
    """
    probability = _predict_probability(model)
    return docs.withColumns(
        {"score": probability, "predicted": (probability >= threshold).cast("int")}
    )


def drop_rejected(
    model: additive.AdditiveModel, docs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score` predicts to be high quality, unchanged."""
    return docs.filter(_predict_probability(model) >= threshold)


def extract_features(texts: Texts) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    num_texts = len(texts)
    byte_counts = np.bincount(
        offsets_to_parent_indices(texts.offsets) * 256 + texts.data,
        minlength=num_texts * 256,
    ).reshape(num_texts, 256)
    byte_fractions = byte_counts / np.maximum(np.diff(texts.offsets), 1)[:, None]
    features = {
        name: byte_fractions[:, list(byte_values)].sum(1)
        for name, byte_values in BYTE_CLASSES.items()
    }

    words = texts.as_words()
    text_indices = offsets_to_parent_indices(words.offsets)
    lengths = np.diff(words.bounds) - 1
    hashes = words.hashes()
    word_counts = np.maximum(np.diff(words.offsets), 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets]) / word_counts

    def count_ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and count of each distinct word n-gram in each text."""
        starts = np.flatnonzero(
            np.arange(len(words)) + n <= words.offsets[text_indices + 1]
        )
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(n):
            ngram_hashes = mix64(ngram_hashes + hashes[starts + offset])
        keys = np.sort(
            text_indices[starts] << 44 | (ngram_hashes >> np.uint64(20)).view(np.int64)
        )
        run_starts = np.flatnonzero(changes(keys))
        return keys[run_starts] >> 44, np.diff(run_starts, append=len(keys))

    def repetition_ratio(
        ngram_text_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.bincount(ngram_text_indices, counts - 1, num_texts) / word_counts

    unigrams = count_ngrams(1)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, *unigrams)
    features |= {
        "log_words": np.log1p(np.diff(words.offsets)),
        "word_length": np.log1p(mean_over_words(lengths)),
        "short_words": mean_over_words(lengths <= 3),
        "long_words": mean_over_words(lengths > 20),
        "top_word": np.maximum(top_word_counts - 1, 0) / word_counts,
        "repeated_words": repetition_ratio(*unigrams),
        "repeated_word_pairs": repetition_ratio(*count_ngrams(2)),
        "repeated_five_words": repetition_ratio(*count_ngrams(5)),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _predict_probability(model: additive.AdditiveModel) -> Column:
    return compute_text_columns(
        lambda texts: [additive.sigmoid(model.log_odds(extract_features(texts)))],
        "score double",
    )["score"]
