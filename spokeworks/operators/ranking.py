"""Select the most frequent or latest values per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.operators.joins import salted_join
from spokeworks.scratch import checkpoint


def top_value(value_col: str, weight: Column) -> Column:
    """Build an aggregate that returns the value with the highest positive weight, or null if there is none.

    Ties resolve to the smallest value.
    """
    return F.min(
        F.when(
            weight > 0,
            F.struct((-weight).alias("rank"), F.col(value_col).alias("value")),
        )
    )["value"]


def mode(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's most frequent non-null value and its ``frequency``. Ties resolve to the smallest value."""
    counts = value_counts(df, key, value_col)
    return counts.groupBy(*key).agg(
        top_value(value_col, F.col("frequency")).alias(value_col),
        F.max("frequency").alias("frequency"),
    )


def modes(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return all non-null modes per key, with their ``frequency`` and the number of ``tied`` values."""
    counts = checkpoint(value_counts(df, key, value_col))
    max_counts = (
        counts.groupBy(*key, "frequency")
        .agg(F.count("*").alias("tied"))
        .groupBy(*key)
        .agg(
            F.max("frequency").alias("frequency"),
            F.max_by("tied", "frequency").alias("tied"),
        )
    )
    return salted_join(
        counts, max_counts, [*key, "frequency"], spread_by=[value_col]
    ).select(*key, value_col, "frequency", "tied")


def value_counts(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each non-null value per key."""
    return (
        df.dropna(subset=[value_col])
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("frequency"))
    )


def rows_at_max(
    df: DataFrame, key: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Return the full rows with the maximum ``value_col`` for each key, including all ties."""
    max_values = df.groupBy(*key).agg(F.max(value_col).alias("_greatest"))
    joined = salted_join(df, max_values, key, spread_by=[row_id])
    return joined.filter(F.col(value_col) == F.col("_greatest")).select(*df.columns)


def latest_values(
    df: DataFrame, key: str, value_col: str, time_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values at each key's latest ``time_col``, with the per-key totals of ``sum_cols``.

    Null counts as a value. Rows with a null time only contribute to the totals, and keys with only null
    times are omitted.

    A single aggregation produces a row per value and a subtotal row per key. The subtotal has the key's
    latest time, so it ties with the latest values and passes the rank filter. The input is therefore read
    once, and because Spark also applies the rank filter before the shuffle, little more than the result
    is shuffled for the ranking.
    """
    summary = df.groupingSets([[key, value_col], [key]], key, value_col).agg(
        F.max(time_col).alias(time_col),
        F.grouping(value_col).alias("_subtotal"),
        *[F.sum(c).alias(c) for c in sum_cols],
    )
    key_window = Window.partitionBy(key)
    is_subtotal = F.col("_subtotal") == 1
    return (
        summary.dropna(subset=[time_col])
        .withColumn("_rank", F.rank().over(key_window.orderBy(F.desc(time_col))))
        .filter(F.col("_rank") == 1)
        .withColumns(
            {c: F.max(F.when(is_subtotal, F.col(c))).over(key_window) for c in sum_cols}
        )
        .filter(~is_subtotal)
        .select(key, value_col, time_col, *sum_cols)
    )
