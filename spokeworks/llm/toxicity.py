"""Detect toxic documents with a convolutional classifier whose threshold is calibrated per language.

The language is detected from the text, so a document needs no metadata to be scored::

    scored_df = predict_log_odds(fit(training_docs, labels), docs)
    flagged_df = apply_thresholds(scored_df, calibrate(scored_df, labels))
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.llm import convnet, language
from spokeworks.llm.additive import sigmoid
from spokeworks.llm.corpus import (
    aggregate_labels,
    sample_labelled_docs,
    compute_text_columns,
)
from spokeworks.llm.texts import Texts
from spokeworks.scratch import materialize

THRESHOLD = 0.3
LOG_ODDS_LIMIT = 30.0
CALIBRATION_PRIOR = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    network: convnet.Network
    languages: language.LanguageModel


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_words: int = 4_000_000,
    epochs: int = 3,
) -> ToxicityModel:
    """Train on a sample of whole documents with a ``label`` (1 for toxic), capped at ``max_rows`` and ``max_words``.

    The language detector is trained on the same sample's ``lang``. Words are hashed on the executors, and only the
    hashes are collected. Null labels and null ids are dropped, and duplicate labels are averaged. With no training
    data, the model classifies everything as non-toxic.
    """
    hash_cols = compute_text_columns(
        lambda texts: [convnet.hash_words(texts).to_arrow()], "words binary"
    )
    sample_df = materialize(
        sample_labelled_docs(docs, labels, max_rows, "lang").withColumns(hash_cols)
    )
    num_words = F.length("words") / 8
    doc_sizes = (
        sample_df.where(num_words <= max_words)
        .select("draw", num_words)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    draws = doc_sizes["draw"].to_numpy()[np.cumsum(doc_sizes[1]) <= max_words]
    train_df = sample_df.where(
        (num_words <= max_words) & (F.col("draw") <= int(draws.max(initial=-(2**63))))
    )
    table = (
        train_df.select("draw", "label", "words").distinct().toArrow().sort_by("draw")
    )
    hashes = Texts.of(table["words"])
    network = convnet.fit(
        Texts(hashes.data.view(np.uint64), hashes.offsets // 8),
        table["label"].to_numpy(),
        epochs,
    )
    return ToxicityModel(network, language.fit(sample_df))


def predict_log_odds(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """Add the network's ``log_odds`` and the detected ``language``. Null texts are scored as empty strings."""

    def predict_batch(texts: Texts) -> tuple:
        detected_langs = np.array(model.languages.languages)[
            model.languages.nearest(texts)[0]
        ]
        return model.network.log_odds(convnet.hash_words(texts)), detected_langs

    return docs.withColumns(
        compute_text_columns(predict_batch, "log_odds double, language string")
    )


def calibrate(scored_df: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Return each language's threshold: the log-odds at which the calibrated probability equals ``THRESHOLD``.

    Thresholds are fitted by maximum likelihood to a histogram of all labelled rows. A prior shrinks them towards
    the uncalibrated threshold for languages with few labels.
    """
    bucket = F.round(
        F.greatest(F.least("log_odds", F.lit(LOG_ODDS_LIMIT)), F.lit(-LOG_ODDS_LIMIT)),
        1,
    ).alias("step")
    histogram = (
        scored_df.groupBy("doc_id", "language", bucket)
        .count()
        .join(aggregate_labels(labels), "doc_id")
        .groupBy("language", "step")
        .agg(
            F.sum("count").alias("texts"),
            F.sum(F.col("count") * F.col("label")).alias("toxic"),
        )
        .toArrow()
        .to_pandas()
    )
    thresholds = {}
    for lang, bins in histogram.sort_values("step").groupby("language"):
        low, high = -LOG_ODDS_LIMIT, LOG_ODDS_LIMIT
        while high - low > 1e-4:
            shift = (low + high) / 2
            grad = (
                bins["texts"] * sigmoid(bins["step"] + shift) - bins["toxic"]
            ).sum() + CALIBRATION_PRIOR * shift
            low, high = (low, shift) if grad > 0 else (shift, high)
        thresholds[lang] = _logit(THRESHOLD) - low
    return thresholds


def apply_thresholds(
    scored_df: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Add the calibrated probability ``score`` and the 0/1 label ``predicted`` (``score >= THRESHOLD``).

    Languages without a threshold use the network's uncalibrated probability.
    """
    shifts = [
        F.when(F.col("language") == lang, _logit(THRESHOLD) - cutoff)
        for lang, cutoff in thresholds.items()
    ]
    score = 0.5 + 0.5 * F.tanh(
        (F.col("log_odds") + F.coalesce(*shifts, F.lit(0.0))) / 2
    )
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
