"""Reports on traffic between places and bike inventory per place."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.domain import get_completed_trips, has_route
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.text import is_non_empty
from spokeworks.functions.times import truncate_to_day, truncate_to_hour
from spokeworks.operators.joins import salted_join
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.quantiles import exact_percentiles
from spokeworks.scratch import checkpoint

ROUTE_KEY = ["origin", "dest"]


def routes(trips: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute trip volume, distinct riders, revenue and exact duration percentiles per origin-destination pair."""
    rides = checkpoint(
        get_completed_trips(trips, tariff)
        .filter(has_route())
        .select(*ROUTE_KEY, "uid", "seconds", "charge")
    )
    volumes = rides.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        F.countDistinct("uid").alias("riders"),
        F.sum("charge").alias("revenue"),
    )
    durations = exact_percentiles(
        rides, ROUTE_KEY, "seconds", {"median_seconds": 50, "p90_seconds": 90}
    ).drop("n")
    departures = rides.groupBy("origin").agg(F.count("*").alias("departures"))
    matrix = salted_join(
        checkpoint(volumes.join(durations, ROUTE_KEY)),
        departures,
        ["origin"],
        spread_by=["dest"],
    )
    return matrix.withColumn("origin_share", F.col("trips") / F.col("departures")).drop(
        "departures"
    )


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per place and hour, with the cumulative net inflow of bikes.

    The running sum processes one pre-aggregated row per hour, regardless of the place's trip volume.
    """

    def build_event(place_column: str, ts_column: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(place_column).alias("place"),
            truncate_to_hour(F.col(ts_column)).alias("hour_ts"),
            F.lit(is_arrival).alias("arrives"),
        )

    place_window = Window.partitionBy("place").orderBy("hour_ts")
    return (
        get_completed_trips(trips)
        .select(
            F.inline(
                F.array(
                    build_event("origin", "start_ts", False),
                    build_event("dest", "end_ts", True),
                )
            )
        )
        .filter(is_non_empty(F.col("place")))
        .groupBy("place", "hour_ts")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn(
            "surplus", F.sum(F.col("arrivals") - F.col("departures")).over(place_window)
        )
    )


def midnight_stock(
    trips: DataFrame, first_day: date, last_day: date, stale_days: int = 7
) -> DataFrame:
    """Count the bikes parked at each place at the start of each day, and those idle for more than ``stale_days``.

    Each parking interval emits +1 on its first day and -1 on the day after its last. These deltas are summed
    per place and day and then accumulated, which avoids generating a row per bike per day.
    """

    def build_delta(day_column: str, bike_delta: int, stale_delta: int) -> Column:
        return F.struct(
            F.col(day_column).alias("day"),
            F.lit(bike_delta).alias("bikes"),
            F.lit(stale_delta).alias("stale"),
        )

    daily_deltas = (
        _parking_intervals(trips, first_day, last_day, stale_days)
        .select(
            "place",
            F.inline(
                F.array(
                    build_delta("since", 1, 0),
                    build_delta("stale_from", 0, 1),
                    build_delta("until", -1, -1),
                )
            ),
        )
        .groupBy("place", "day")
        .agg(F.sum("bikes").alias("bikes"), F.sum("stale").alias("stale"))
    )
    place_window = Window.partitionBy("place").orderBy("day")
    stock_levels = daily_deltas.select(
        "place",
        "day",
        F.lead("day").over(place_window).alias("next_change"),
        F.sum("bikes").over(place_window).alias("bikes"),
        F.sum("stale").over(place_window).alias("stale_bikes"),
    )
    days = F.explode(F.sequence("day", F.date_sub("next_change", 1)))
    return stock_levels.filter(F.col("bikes") > 0).select(
        days.alias("stock_day"), "place", "bikes", "stale_bikes"
    )


def _parking_intervals(
    trips: DataFrame, first_day: date, last_day: date, stale_days: int
) -> DataFrame:
    """Return the date intervals ``[since, until)`` in which a bike is parked at a ``place`` at midnight."""

    def ceil_to_day(ts_column: str) -> Column:
        day = truncate_to_day(F.col(ts_column))
        return F.when(day.cast("timestamp_ntz") == F.col(ts_column), day).otherwise(
            F.date_add(day, 1)
        )

    rides = get_completed_trips(trips).withColumn(
        "day", F.greatest(ceil_to_day("start_ts"), F.lit(first_day))
    )
    # Only a bike's last trip before each midnight matters, so the window processes at most one row per bike and day.
    latest_trips = first_per_key(
        rides.filter(F.col("day") <= last_day),
        ["bid", "day"],
        [F.desc("start_ts"), F.desc("seq")],
    )
    until = F.coalesce(
        F.lead("day").over(Window.partitionBy("bid").orderBy("day")),
        F.lit(last_day + timedelta(1)),
    )
    stale_from = F.greatest(
        "day", F.date_add(truncate_to_day(F.col("end_ts")), stale_days + 1)
    )
    return (
        latest_trips.withColumns(
            {"since": F.greatest("day", ceil_to_day("end_ts")), "until": until}
        )
        .filter(is_non_empty(F.col("dest")) & (F.col("since") < F.col("until")))
        .select(
            F.col("dest").alias("place"),
            "since",
            F.least(stale_from, "until").alias("stale_from"),
            "until",
        )
    )
