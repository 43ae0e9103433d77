"""Exact percentiles of integer measurements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each key's row count ``n`` and one nearest-rank percentile column per entry in ``percentiles``.

    Rows are first counted per distinct value, so the cumulative count runs over a histogram whose size
    depends on the value range rather than the row count. ``extra_aggs`` are additional aggregates over that
    histogram, which contains the ``value_col`` column and ``frequency``.
    """
    key_window = Window.partitionBy(*key)
    histogram = (
        df.groupBy(*key, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumn("_reached", F.sum("frequency").over(key_window.orderBy(value_col)))
        .withColumn("_all", F.sum("frequency").over(key_window))
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("_reached") * 100 >= F.col("_all") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return histogram.groupBy(*key).agg(
        F.sum("frequency").alias("n"), *percentile_aggs, *extra_aggs
    )
