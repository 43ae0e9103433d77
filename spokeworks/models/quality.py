"""Compute and publish model evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.session import create_local_df
from spokeworks.sources.tables import publish

RISK_BINS = 10_000

_log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession,
    output_dir: str,
    model_name: str,
    metrics: Mapping[str, float | None],
) -> DataFrame:
    """Log a model's metrics and publish them alongside it as ``<model_name>_quality``."""
    _log.info("%s: %s", model_name, dict(metrics))
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    return publish(
        create_local_df(spark, rows, "figure string, value double").coalesce(1),
        output_dir,
        f"{model_name}_quality",
    )


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the area under the ROC curve from a histogram of scores, or return None if either class is missing.

    This is the probability that a positive row scores higher than a negative one, with ties counting half.
    """
    histogram = df.groupBy(F.floor(F.col(score_col) * RISK_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
