"""Inspect how raw text is parsed into lines, fields, timestamps, durations and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    STANDARD_POLICY,
    Policy,
    read_archived_lines,
    read_trips,
    with_fares,
    with_timestamps,
)
from spokeworks.functions.amounts import parse_amount, deduct
from spokeworks.functions.times import TIME_PATTERN, in_hours, parse_timestamp
from spokeworks.operators.lines import drop_empty, drop_headers, with_fields
from spokeworks.sources.datasets import read_dataset

# Matches a semicolon or comma and any surrounding spaces or tabs.
LOOSE_SEPARATOR = r"[ \t]*[;,][ \t]*"


def non_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty input lines, which are the ones a load processes."""
    return drop_empty(read_archived_lines(spark, data_dir)).withColumnRenamed(
        "position", "line_no"
    )


def phone_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of the phone lists, excluding empty lines and file headers."""
    lines = drop_headers(drop_empty(read_archived_lines(spark, data_dir, "phone")))
    return lines.select("file_name", F.col("position").alias("line_no"), "line")


def split_fields(
    spark: SparkSession, data_dir: str, pattern: str = LOOSE_SEPARATOR
) -> DataFrame:
    """Split input lines on a regular expression, dropping trailing empty fields."""
    split_lines = with_fields(non_empty_lines(spark, data_dir), pattern)
    return split_lines.select(
        "feed", "file_name", "line_no", "fields", F.size("fields").alias("field_count")
    )


def parse_trip_times(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each trip record's parsed timestamps, end hour and minute, and whether it ends in the evening."""
    end_ts = F.col("end_ts")
    return with_timestamps(read_dataset(spark, data_dir, "trip_records")).select(
        "seq",
        "start_ts",
        "end_ts",
        F.hour(end_ts).alias("end_hour"),
        F.minute(end_ts).alias("end_minute"),
        F.coalesce(in_hours(end_ts, policy.evening), F.lit(False)).alias("evening"),
    )


def time_formats_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bike's raw timestamps by parse outcome to find locks that use a different format."""
    records = read_dataset(spark, data_dir, "trip_records")
    text = F.col("text")
    raw_times = records.select(
        "bid", F.explode(F.array("start_t", "end_t")).alias("text")
    )
    parsed_times = raw_times.withColumns(
        {"laid_out": text.rlike(TIME_PATTERN), "time": parse_timestamp(text)}
    )
    return parsed_times.groupBy("bid").agg(
        F.count("time").alias("valid"),
        F.count_if(text.isNull()).alias("missing"),
        F.count_if(~F.col("laid_out")).alias("other_format"),
        F.count_if(F.col("laid_out") & F.isnull("time")).alias("impossible"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by end hour to help identify when the evening period starts."""
    completed_trips = read_trips(spark, data_dir).dropna(subset=["end_ts"])
    return completed_trips.groupBy(F.hour("end_ts").alias("end_hour")).agg(
        F.count("*").alias("trips")
    )


def arrivals_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by the minute of the hour they end in. A spike indicates locks with low-resolution clocks."""
    completed_trips = read_trips(spark, data_dir).dropna(subset=["end_ts"])
    return completed_trips.groupBy(F.minute("end_ts").alias("end_minute")).agg(
        F.count("*").alias("trips")
    )


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's parsed timestamps and duration in whole minutes."""
    return with_fares(read_trips(spark, data_dir)).select(
        "seq", "start_ts", "end_ts", "minutes"
    )


def trips_by_tier(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the trip count and min/max duration per fare tier. Unpriced trips have a null charge."""
    return (
        with_fares(read_trips(spark, data_dir), policy.tariff)
        .groupBy("charge")
        .agg(
            F.count("*").alias("trips"),
            F.min("minutes").alias("shortest"),
            F.max("minutes").alias("longest"),
        )
    )


def numeric_text_arithmetic(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each parsed balance and, as a string, the new balance after deducting one update fee."""
    amounts = read_dataset(spark, data_dir, "user_info").select(
        "seq", parse_amount("balance").alias("amount")
    )
    return amounts.withColumn(
        "new_balance", deduct(F.col("amount"), policy.fee).cast("string")
    )
