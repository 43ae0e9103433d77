"""Helpers for reproducible Spark ML training."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 20_000
MAX_PARTITIONS = 20_000
DECIMALS = 6


def prepare_training_data(
    df: DataFrame, row_count: int, key_col: str, array_col: str
) -> DataFrame:
    """Partition and sort the rows deterministically, and add a ``features`` vector from an array column.

    Random initialization samples per partition, so file layout or cluster size would otherwise change the fit.
    """
    num_partitions = min(row_count // ROWS_PER_PARTITION + 2, MAX_PARTITIONS)
    return (
        df.repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
        .withColumn("features", array_to_vector(array_col))
    )


def round_parameters(parameters: Iterable[float]) -> list[float]:
    """Round parameters to remove floating-point noise that depends on task completion order."""
    return [round(float(value), DECIMALS) for value in parameters]
