"""Reports on rental revenue and peak concurrency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import get_billable_rentals
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.times import truncate_to_day
from spokeworks.operators.ordered import SlicedHistories, running_sum
from spokeworks.operators.ranking import top_value

ALTERNATIVE_TARIFFS = {
    "graded": Tariff(bounds=(15, 30, 45, 60, 120), prices=(0, 1, 2, 3, 5, 8)),
    "simple": Tariff(bounds=(45,), prices=(1, 3)),
}


def rollup(rentals: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Aggregate rentals, distinct accounts, minutes and revenue per day and tier, per day, per month and overall."""
    grain = (
        F.when(F.isnull("month_start"), "all")
        .when(F.isnull("end_day"), "month")
        .when(F.isnull("charge"), "day")
        .otherwise("tier")
    )
    day = truncate_to_day(F.col("end_time"))
    return (
        get_billable_rentals(rentals, tariff)
        .withColumns(
            {
                "month_start": F.trunc(day, "month"),
                "end_day": day,
                "paid": F.col("charge"),
            }
        )
        .rollup("month_start", "end_day", "charge")
        .agg(
            F.count("*").alias("rental_count"),
            F.countDistinct("uid").alias("accounts"),
            F.sum("minutes").alias("minutes"),
            F.sum("paid").alias("revenue"),
        )
        .select(grain.alias("grain"), "*")
    )


def compare_tariffs(
    rentals: DataFrame,
    tariffs: Mapping[str, Tariff],
    baseline: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute each tariff's revenue and count the accounts that would pay more, the same or less vs. ``baseline``.

    All tariffs are evaluated in a single pass, with one column per tariff.
    """
    minutes = F.col("minutes")
    has_uid = F.col("uid").isNotNull()
    baseline_bill = F.col("bill_now")
    repriced = [
        F.sum(tariff.charge(minutes)).alias(f"bill_{i}")
        for i, tariff in enumerate(tariffs.values())
    ]
    bills = (
        get_billable_rentals(rentals, baseline)
        .groupBy("uid")
        .agg(F.sum("charge").alias("bill_now"), *repriced)
    )

    def summarize_tariff(name: str, bill: Column) -> Column:
        return F.struct(
            F.lit(name).alias("tariff"),
            F.zeroifnull(F.sum(bill)).alias("revenue"),
            F.count_if(has_uid & (bill > baseline_bill)).alias("pay_more"),
            F.count_if(has_uid & (bill == baseline_bill)).alias("pay_same"),
            F.count_if(has_uid & (bill < baseline_bill)).alias("pay_less"),
        )

    summaries = F.array(
        *[summarize_tariff(name, F.col(f"bill_{i}")) for i, name in enumerate(tariffs)]
    )
    return bills.agg(summaries.alias("effects")).select(F.inline("effects"))


def daily_peaks(rentals: DataFrame) -> DataFrame:
    """Return each day's rental starts, the peak concurrency at any of those starts, and when it was first reached.

    Start and end events form a single fleet-wide history, so the running sum is computed in slices.
    """

    def build_event(ts_column: str, delta: int) -> Column:
        return F.struct(F.col(ts_column).alias("instant"), F.lit(delta).alias("change"))

    deltas = (
        rentals.filter(F.col("end_time") > F.col("start_time"))
        .select(
            F.inline(F.array(build_event("start_time", 1), build_event("end_time", -1)))
        )
        .groupBy("instant")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
        .withColumn("fleet", F.lit("all"))
    )
    concurrency = (
        SlicedHistories.of(deltas, ["fleet"], ["instant"])
        .scan(running=running_sum(F.col("net")))
        .rows
    )
    return (
        concurrency.filter(F.col("started") > 0)
        .groupBy(truncate_to_day(F.col("instant")).alias("start_day"))
        .agg(
            F.sum("started").alias("started"),
            F.max("running").alias("peak"),
            top_value("instant", F.col("running")).alias("peak_ts"),
        )
    )
