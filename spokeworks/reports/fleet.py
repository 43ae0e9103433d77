"""Reports on bike usage, maintenance and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.domain import get_completed_trips, with_fares
from spokeworks.functions.text import is_non_empty
from spokeworks.functions.times import truncate_to_day, epoch_seconds, seconds_between
from spokeworks.operators.counters import limit_crossings
from spokeworks.operators.ordered import SlicedHistories, previous_row
from spokeworks.scratch import checkpoint


def bike_status(bikes: DataFrame, trips: DataFrame, report_day: date) -> DataFrame:
    """Summarize each registered bike's trips, minutes, riders and idle days as of the start of ``report_day``."""
    usage = (
        with_fares(trips.filter(truncate_to_day(F.col("end_ts")) < report_day))
        .groupBy("bid")
        .agg(
            F.count("*").alias("trips"),
            F.sum("minutes").alias("used_time"),
            F.countDistinct("uid").alias("riders"),
            F.max("end_ts").alias("last_end"),
        )
    )
    return (
        bikes.select("bid")
        .dropna()
        .distinct()
        .join(usage, "bid", "left")
        .fillna(0, ["trips", "used_time", "riders"])
        .withColumn(
            "idle_days",
            F.datediff(F.lit(report_day), truncate_to_day(F.col("last_end"))),
        )
    )


def pickup_list(trips: DataFrame, max_per_place: int = 3) -> DataFrame:
    """Return the most used bikes parked at each place, with the total number of bikes parked there."""
    has_dest = is_non_empty(F.col("dest"))
    # The minimum struct picks the latest end time; ties prefer a non-empty destination, then the smallest one.
    sort_key = F.struct(
        -epoch_seconds(F.col("end_ts")),
        ~has_dest,
        F.when(has_dest, F.col("dest")).alias("place"),
    )
    parked_bikes = checkpoint(
        with_fares(trips.dropna(subset=["end_ts"]))
        .groupBy("bid")
        .agg(
            F.min(sort_key)["place"].alias("last_location"),
            F.zeroifnull(F.sum("minutes")).alias("used_time"),
        )
        .dropna(subset=["last_location"])
    )
    usage_window = Window.partitionBy("last_location").orderBy(
        F.desc("used_time"), "bid"
    )
    bike_counts = parked_bikes.groupBy("last_location").agg(
        F.count("*").alias("bikes_there")
    )
    return (
        parked_bikes.withColumn("pickup_no", F.row_number().over(usage_window))
        .filter(F.col("pickup_no") <= max_per_place)
        .join(bike_counts, "last_location")
        .select("last_location", "pickup_no", "bid", "used_time", "bikes_there")
    )


def service_points(trips: DataFrame, interval_minutes: int = 600) -> DataFrame:
    """Return the trips on which a bike's cumulative ride time since its last service reaches the service interval."""
    rides = get_completed_trips(trips).select("bid", "end_ts", "seq", "dest", "minutes")
    services_due = limit_crossings(
        SlicedHistories.of(rides, ["bid"], ["end_ts", "seq"]),
        "minutes",
        interval_minutes,
    )
    return services_due.select(
        "bid",
        F.col("crossing_no").alias("service_no"),
        "seq",
        F.col("end_ts").alias("due_ts"),
        "dest",
        F.col("reached").alias("minutes"),
        F.col("row_count").alias("trips"),
    )


def relocations(trips: DataFrame) -> DataFrame:
    """Return trips whose origin differs from the destination of the bike's previous trip."""
    rides = get_completed_trips(trips).select(
        "seq", "bid", "origin", "dest", "start_ts", "end_ts"
    )
    scanned = SlicedHistories.of(rides, ["bid"], ["start_ts", "seq"]).scan(
        before=previous_row("dest", "end_ts")
    )
    previous_dest = F.col("before.dest")
    origin = F.col("origin")
    return scanned.rows.filter(
        is_non_empty(previous_dest) & is_non_empty(origin) & (previous_dest != origin)
    ).select(
        "seq",
        "bid",
        previous_dest.alias("from_place"),
        origin.alias("to_place"),
        F.col("before.end_ts").alias("left_ts"),
        seconds_between(F.col("before.end_ts"), F.col("start_ts")).alias("gap_seconds"),
    )
