"""Approximate queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    CUTOFF,
    TRIPS,
    get_completed_trips,
    read_trips,
    split_by_delivery_date,
    with_timestamps,
)
from spokeworks.estimates import bloom, sketches
from spokeworks.functions.times import truncate_to_day
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import publish


def approx_active_riders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active riders for each day from stored daily sketches."""
    records = with_timestamps(read_dataset(spark, data_dir, "trip_records")).withColumn(
        "start_day", truncate_to_day(F.col("start_ts"))
    )
    daily_sketches = publish(
        sketches.build_daily_sketches(records, "start_day", "uid"),
        output_dir,
        "rider_sketches",
    )
    return sketches.estimate_rolling_distinct_counts(
        daily_sketches, "start_day", {"riders_1d": 1, "riders_7d": 7, "riders_30d": 30}
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per origin and overall, to evaluate the fare tier bounds."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    trips = get_completed_trips(read_trips(spark, data_dir))
    return sketches.estimate_quantiles_with_total(
        trips, "origin", "seconds", quantiles
    ).withColumnRenamed("n", "trips")


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find heavy hitters among the riders, bikes and locations in the trip records, such as shared accounts.

    The default threshold allows for sketch error, so that every value with a share of at least 0.005 is found.
    """
    records = read_dataset(spark, data_dir, "trip_records")
    return sketches.estimate_frequent_values(
        records, ["bid", "uid", "origin", "dest"], min_share
    )


def approx_key_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Check records delivered on or after the cutoff against a stored Bloom filter of earlier trip keys."""
    keyed_df = read_dataset(spark, data_dir, "trip_records").dropna(
        subset=list(TRIPS.key)
    )
    historical_df, incoming_df = split_by_delivery_date(keyed_df, cutoff)
    bloom_df = publish(
        bloom.build_bloom_filter(historical_df, TRIPS.key),
        output_dir,
        "trip_key_filter",
    )
    return bloom.probe_bloom_filter(incoming_df, TRIPS.key, bloom_df, row_id="seq")
