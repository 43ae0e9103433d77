"""Collation-aware reports that ignore case, accents and trailing spaces when comparing strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import (
    EVENING_HOURS,
    TRIPS,
    filter_arrivals_by_hour,
    with_timestamps,
)
from spokeworks.functions.text import collation_key
from spokeworks.functions.times import Hours
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.ranking import top_value, value_counts


def spelling_groups(df: DataFrame, column: str) -> DataFrame:
    """Count rows and distinct spellings per collation key, labelling each group with its minimum value.

    Exact values are pre-aggregated so the more expensive collation runs once per spelling instead of once per row.
    """
    return (
        value_counts(df, [], column)
        .groupBy(collation_key(F.col(column)).alias("_group"))
        .agg(
            F.min(column).alias(column),
            F.sum("frequency").alias("row_count"),
            F.count("*").alias("spellings"),
        )
        .drop("_group")
    )


def collated_home_locations(
    user_info: DataFrame, records: DataFrame, evening: Hours = EVENING_HOURS
) -> DataFrame:
    """Return each rider's most frequent evening destination, matching trip keys, IDs and places by collation key."""
    collated_keys = {
        f"loose_{column}": collation_key(F.col(column)) for column in TRIPS.key
    }
    keyed_records = with_timestamps(records.dropna(subset=list(TRIPS.key))).withColumns(
        collated_keys
    )
    trips = first_per_key(keyed_records, list(collated_keys), ["seq"])
    homes = (
        value_counts(filter_arrivals_by_hour(trips, evening), ["loose_uid"], "dest")
        .groupBy("loose_uid", collation_key(F.col("dest")).alias("loose_dest"))
        .agg(F.min("dest").alias("dest"), F.sum("frequency").alias("trips"))
        .groupBy("loose_uid")
        .agg(
            top_value("dest", F.col("trips")).alias("location"),
            F.max("trips").alias("evening_trips"),
        )
    )
    registrations = user_info.dropna(subset=["uid"]).withColumn(
        "loose_uid", collation_key(F.col("uid"))
    )
    riders = first_per_key(registrations, ["loose_uid"], ["seq"])
    return (
        riders.join(homes, "loose_uid", "left")
        .select("uid", "location", "evening_trips")
        .fillna(0)
    )
