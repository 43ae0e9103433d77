"""Approximate distinct counts, quantiles and frequent values using Spark's built-in sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 hashes per sketch (128 KiB): exact below that cardinality, with a standard error of 0.8% above it.
THETA_LG_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the frequency error is less than 0.03% of the row count.
FREQUENT_ITEMS_TRACKED = 10_000
# Per-partition sketches are merged in two stages, so that the final task merges at most this many.
MERGE_FAN_IN = 500


def build_daily_sketches(df: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """Return each day's ``row_count`` and a theta ``sketch`` of its values, which can be merged across days."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64(value_col), THETA_LG_ENTRIES)
    return (
        df.dropna(subset=[day_col, value_col])
        .groupBy(day_col)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_count(sketch: Column) -> Column:
    """Return an aggregate expression that estimates the distinct count of the union of the sketches."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, THETA_LG_ENTRIES))


def estimate_rolling_distinct_counts(
    sketches: DataFrame, day_col: str, window_days: dict[str, int]
) -> DataFrame:
    """For each day with a sketch, estimate the distinct count over each named trailing window ending on that day."""
    offset = F.col("age")
    exploded_df = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
    )
    estimates = [
        estimate_distinct_count(F.when(offset < days, F.col("sketch"))).alias(name)
        for name, days in window_days.items()
    ]
    return (
        exploded_df.withColumn(day_col, F.date_add(day_col, offset))
        .groupBy(day_col)
        .agg(
            F.max(F.when(offset == 0, F.col("row_count"))).alias("row_count"),
            *estimates,
        )
        .dropna(subset=["row_count"])
    )


def estimate_quantiles_with_total(
    df: DataFrame, group_col: str, value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return the exact count ``n`` and approximate quantiles per non-null group, plus a null-keyed rollup row."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary_df = (
        df.dropna(subset=[group_col])
        .rollup(group_col)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    return summary_df.select(
        group_col,
        "n",
        *[F.get("estimates", i).alias(name) for i, name in enumerate(quantiles)],
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values with an estimated row share of at least ``min_share``, in a single pass."""
    # Upper bound on the number of values, including null, that can reach min_share.
    top_k = math.ceil(1 / min_share) + 1
    max_items_tracked = max(FREQUENT_ITEMS_TRACKED, 40 * top_k)
    sketch_aggs = [
        F.call_function(
            "approx_top_k_accumulate", F.col(c), F.lit(max_items_tracked)
        ).alias(c)
        for c in columns
    ]

    def estimate_top_k(column: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(column), F.lit(max_items_tracked)
        )
        return F.call_function("approx_top_k_estimate", merged, F.lit(top_k)).alias(
            column
        )

    return (
        df.withColumn("_share", F.spark_partition_id() % MERGE_FAN_IN)
        .groupBy("_share")
        .agg(F.count("*").alias("_rows"), *sketch_aggs)
        .groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("_rows"), *map(estimate_top_k, columns))
        .unpivot("_rows", list(columns), "column_name", "top")
        .select("_rows", "column_name", F.inline("top"))
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= F.col("_rows") * min_share)
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("estimate"),
        )
    )
