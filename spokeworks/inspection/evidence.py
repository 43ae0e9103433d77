"""Diagnostic queries that show how each rider's home location and each bike's last location are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    STANDARD_POLICY,
    Policy,
    filter_arrivals_by_hour,
    read_trips,
    with_fares,
    with_timestamps,
)
from spokeworks.operators.ranking import latest_values, modes, rows_at_max, value_counts
from spokeworks.plans.enrichment import bike_sightings
from spokeworks.sources.datasets import read_dataset

READABLE_NAMES = {
    "bid": "bike",
    "uid": "rider",
    "origin": "from_place",
    "start_t": "started",
    "dest": "to_place",
    "end_t": "ended",
}


def trip_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deduplicated trips that have a complete key, using descriptive column names."""
    return read_trips(spark, data_dir).select(
        *[F.col(name).alias(alias) for name, alias in READABLE_NAMES.items()]
    )


def evening_arrivals(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List trips that have a non-null destination and end during evening hours."""
    return filter_arrivals_by_hour(read_trips(spark, data_dir), policy.evening).select(
        "seq", "uid", "dest", "end_ts"
    )


def evening_counts(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count each rider's evening trips per destination."""
    counts = value_counts(evening_arrivals(spark, data_dir, policy), ["uid"], "dest")
    return counts.withColumnRenamed("frequency", "trips")


def top_evening_counts(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compare each rider's top-destination and total evening trip counts to show confidence in the home location."""
    counts = evening_counts(spark, data_dir, policy)
    return counts.groupBy("uid").agg(
        F.max("trips").alias("top_trips"), F.sum("trips").alias("evening_trips")
    )


def home_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List all tied candidates for each rider's home location; the batch job picks the smallest value."""
    return modes(
        evening_arrivals(spark, data_dir, policy), ["uid"], "dest"
    ).withColumnRenamed("frequency", "trips")


def favourite_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rider's most frequent destinations at any time of day, keeping all ties."""
    return modes(read_trips(spark, data_dir), ["uid"], "dest").withColumnRenamed(
        "frequency", "trips"
    )


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with each rider's latest end time, including ties and duplicates."""
    records = with_timestamps(read_dataset(spark, data_dir, "trip_records")).select(
        "seq", "uid", "bid", "dest", "end_ts"
    )
    return rows_at_max(records, ["uid"], "end_ts", row_id="seq")


def minutes_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum usage minutes and fare revenue per bike."""
    fares_df = with_fares(read_trips(spark, data_dir))
    return fares_df.groupBy("bid").agg(
        F.sum("minutes").alias("used_time"), F.sum("charge").alias("earned")
    )


def last_end_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's latest trip end time, or null if it has no valid end time."""
    return (
        read_trips(spark, data_dir)
        .groupBy("bid")
        .agg(F.max("end_ts").alias("last_end"))
    )


def places_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct drop-off locations for each bike."""
    return read_trips(spark, data_dir).select("bid", "dest").dropna().distinct()


def last_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bike's latest drop-off location and time, with one row per location if trips tie."""
    return latest_values(
        bike_sightings(read_trips(spark, data_dir)), "bid", "last_location", "last_end"
    )


def registered_bike_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join last locations and usage minutes to the registered bikes, excluding misread bike IDs."""
    sightings = bike_sightings(read_trips(spark, data_dir))
    locations_df = latest_values(
        sightings, "bid", "last_location", "last_end", ["used_time"]
    )
    return locations_df.join(read_dataset(spark, data_dir, "bikes").distinct(), "bid")
