"""Reports on rider activity and charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.domain import (
    EVENING_HOURS,
    filter_arrivals_by_hour,
    get_completed_trips,
)
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.times import (
    Hours,
    elapsed_minutes,
    in_hours,
    truncate_to_month,
    parse_timestamp,
    seconds_between,
    truncate_to_week,
)
from spokeworks.operators.ordered import SlicedHistories, previous_row
from spokeworks.operators.ranking import mode, top_value
from spokeworks.plans.settlement import running_balances
from spokeworks.scratch import checkpoint

MORNING: Hours = (6, 9)


def statements(
    riders: DataFrame, trips: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return each registered rider's charges with the running balance, computed in order of trip end time."""
    charges = get_completed_trips(trips, tariff).select(
        "seq", "uid", "end_ts", "charge"
    )
    return running_balances(
        riders.select("uid", F.col("balance").alias("opening")),
        charges,
        ["end_ts", "seq"],
    )


def journeys(
    trips: DataFrame, tariff: Tariff = STANDARD_TARIFF, max_gap_seconds: int = 600
) -> DataFrame:
    """Sessionize trips that start at the rider's previous destination within ``max_gap_seconds`` of arrival.

    ``single_charge`` is what the whole journey would have cost as one trip.
    """
    rides = get_completed_trips(trips, tariff).select(
        "seq", "uid", "start_ts", "end_ts", "origin", "dest", "charge"
    )
    gap_seconds = seconds_between(F.col("before.end_ts"), F.col("start_ts"))
    is_continuation = (F.col("origin") == F.col("before.dest")) & gap_seconds.between(
        0, max_gap_seconds
    )
    histories = SlicedHistories.of(rides, ["uid"], ["start_ts", "seq"]).scan(
        before=previous_row("dest", "end_ts")
    )
    sessions = histories.runs(
        is_continuation,
        first=(F.min, F.struct("start_ts", "seq", "origin")),
        last=(F.max, F.struct("start_ts", "seq", "end_ts", "dest")),
        trips=(F.sum, F.lit(1)),
        charges=(F.sum, F.col("charge")),
    )
    return sessions.select(
        F.col("first.seq").alias("first_seq"),
        "uid",
        "first.start_ts",
        "last.end_ts",
        "first.origin",
        "last.dest",
        "trips",
        "charges",
        tariff.charge(
            elapsed_minutes(F.col("first.start_ts"), F.col("last.end_ts"))
        ).alias("single_charge"),
    )


def commutes(
    trips: DataFrame, evening: Hours = EVENING_HOURS, morning: Hours = MORNING
) -> DataFrame:
    """Count riders and direct trips per home-workplace pair (the most frequent evening and morning destinations)."""
    end = F.col("end_ts")
    route_counts = checkpoint(
        trips.dropna(subset=["end_ts", "dest"])
        .groupBy("uid", "origin", "dest")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(in_hours(end, evening)).alias("evening"),
            F.count_if(in_hours(end, morning)).alias("morning"),
        )
    )
    commuters = (
        route_counts.groupBy("uid", "dest")
        .agg(F.sum("evening").alias("evening"), F.sum("morning").alias("morning"))
        .groupBy("uid")
        .agg(
            top_value("dest", F.col("evening")).alias("home"),
            top_value("dest", F.col("morning")).alias("workplace"),
        )
        .dropna()
    )
    outbound_leg = F.struct(
        F.col("home").alias("origin"), F.col("workplace").alias("dest")
    )
    return_leg = F.struct(
        F.col("workplace").alias("origin"), F.col("home").alias("dest")
    )
    return (
        commuters.select(
            "*",
            F.posexplode(F.array_distinct(F.array(outbound_leg, return_leg))).alias(
                "leg_no", "leg"
            ),
        )
        .select("uid", "home", "workplace", "leg_no", "leg.*")
        .join(route_counts, ["uid", "origin", "dest"], "left")
        .groupBy("home", "workplace")
        .agg(
            F.count_if(F.col("leg_no") == 0).alias("riders"),
            F.zeroifnull(F.sum("trips")).alias("direct_trips"),
        )
    )


def home_periods(trips: DataFrame, evening: Hours = EVENING_HOURS) -> DataFrame:
    """Build an SCD Type 2 history of each rider's most frequent evening destination by month.

    The windows process one row per rider and month, regardless of the rider's trip count.
    """
    arrivals = filter_arrivals_by_hour(trips, evening).withColumn(
        "valid_from", truncate_to_month(F.col("end_ts"))
    )
    rider_window = Window.partitionBy("uid").orderBy("valid_from")
    monthly_homes = mode(arrivals, ["uid", "valid_from"], "dest").withColumns(
        {
            "moved": ~F.col("dest").eqNullSafe(F.lag("dest").over(rider_window)),
            "months_left": F.count("*").over(Window.partitionBy("uid"))
            - F.row_number().over(rider_window)
            + 1,
        }
    )
    return monthly_homes.filter("moved").select(
        "uid",
        F.col("dest").alias("location"),
        "valid_from",
        F.lead("valid_from").over(rider_window).alias("valid_until"),
        (F.col("months_left") - F.lead("months_left", 1, 0).over(rider_window)).alias(
            "months"
        ),
    )


def retention(records: DataFrame) -> DataFrame:
    """Compute weekly active riders and retention rates per cohort, defined by the week of the rider's first trip.

    The input does not need to be deduplicated, and each window partition holds one row per week.
    """
    active_weeks = (
        records.select(
            "uid", truncate_to_week(parse_timestamp(F.col("start_t"))).alias("week")
        )
        .dropna()
        .distinct()
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("uid"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("riders"))
        .withColumn(
            "retained",
            F.col("riders") / F.max("riders").over(Window.partitionBy("cohort_week")),
        )
    )
