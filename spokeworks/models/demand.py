"""Forecast departures per place and six-hour block from each place's trip volume and weekly seasonality.

There are eight block types: four for weekdays and four for weekends. Places with few trips are smoothed
towards the network-wide seasonal profile.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.functions.times import at_hour, truncate_to_day, is_weekend
from spokeworks.scratch import materialize_with_metrics

BLOCK_HOURS = 6
BLOCKS_PER_DAY = 24 // BLOCK_HOURS
# Weight of the network-wide profile, as a pseudo-count of trips per place.
PRIOR_TRIPS = 12

_BLOCK_TYPES = range(2 * BLOCKS_PER_DAY)


def block_start(ts: Column) -> Column:
    return at_hour(truncate_to_day(ts), _block_index(ts) * BLOCK_HOURS)


def count_departures_by_block(trips: DataFrame) -> DataFrame:
    """Count departures per ``origin`` and ``block_ts`` as ``actual``."""
    return trips.groupBy(
        "origin", block_start(F.col("start_ts")).alias("block_ts")
    ).agg(F.count("*").alias("actual"))


def fit(departures: DataFrame, first_day: date, end_day: date) -> DataFrame:
    """Estimate each origin's ``rates`` by block type and its ``mean_rate`` over ``[first_day, end_day)``."""
    day_counts = Counter(
        (first_day + timedelta(n)).weekday() >= 5
        for n in range((end_day - first_day).days)
    )
    block_ts = F.col("block_ts")
    type_counts = [
        F.sum(F.when(_block_type(block_ts) == k, F.col("actual")).otherwise(0)).alias(
            f"kind_{k}"
        )
        for k in _BLOCK_TYPES
    ]
    train_df = departures.filter(
        (truncate_to_day(block_ts) >= first_day) & (truncate_to_day(block_ts) < end_day)
    )
    counts_df, totals = materialize_with_metrics(
        train_df.groupBy("origin").agg(F.sum("actual").alias("trips"), *type_counts),
        **{f"kind_{k}": F.zeroifnull(F.sum(f"kind_{k}")) for k in _BLOCK_TYPES},
    )
    trips = F.col("trips")
    total_trips = max(1, sum(totals.values()))

    def smoothed_rate(block_type: int) -> Column:
        share = (
            F.col(f"kind_{block_type}")
            + PRIOR_TRIPS * totals[f"kind_{block_type}"] / total_trips
        ) / (trips + PRIOR_TRIPS)
        return trips * share / max(1, day_counts[block_type >= BLOCKS_PER_DAY])

    mean_rate = trips / max(1, day_counts.total() * BLOCKS_PER_DAY)
    return counts_df.select(
        "origin",
        F.array(*map(smoothed_rate, _BLOCK_TYPES)).alias("rates"),
        mean_rate.alias("mean_rate"),
    )


def predict(model: DataFrame, first_day: date, num_days: int) -> DataFrame:
    """Return the ``forecast`` and ``mean_rate`` per origin and block for ``num_days`` days from ``first_day``."""
    hours = F.explode(
        F.sequence(F.lit(0), F.lit(24 * num_days - 1), F.lit(BLOCK_HOURS))
    )
    blocks_df = model.withColumn("hour", hours).withColumn(
        "block_ts", at_hour(F.lit(first_day), F.col("hour"))
    )
    return blocks_df.select(
        "origin",
        "block_ts",
        F.get("rates", _block_type(F.col("block_ts"))).alias("forecast"),
        "mean_rate",
    )


def _block_index(ts: Column) -> Column:
    return F.floor(F.hour(ts) / BLOCK_HOURS).cast("int")


def _block_type(ts: Column) -> Column:
    return _block_index(ts) + F.when(is_weekend(ts), BLOCKS_PER_DAY).otherwise(0)
