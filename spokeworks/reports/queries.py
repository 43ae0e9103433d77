"""Entry points that run the reports on a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeworks.domain import STANDARD_POLICY, Policy, read_riders, read_trips
from spokeworks.functions.tariffs import Tariff
from spokeworks.reports import companions, fleet, places, revenue, riders, spellings
from spokeworks.sources.datasets import read_dataset

FIRST_STOCK_DAY = date(2024, 1, 2)
REPORT_DAY = date(2024, 5, 1)


def rider_statement(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List each rider's charges with the running balance, flagging the trip that overdraws it."""
    return riders.statements(
        read_riders(spark, data_dir), read_trips(spark, data_dir), policy.tariff
    )


def rider_journeys(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Sessionize back-to-back trips into journeys, to show where long rides are split into cheaper ones."""
    return riders.journeys(read_trips(spark, data_dir), policy.tariff)


def commute_flows(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count riders per home-workplace pair, inferred from their most frequent destinations."""
    return riders.commutes(read_trips(spark, data_dir), policy.evening)


def home_location_history(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Track each rider's most frequent evening destination by month, as SCD Type 2 validity periods."""
    return riders.home_periods(read_trips(spark, data_dir), policy.evening)


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rider retention by weekly cohort."""
    return riders.retention(read_dataset(spark, data_dir, "trip_records"))


def riding_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of riders who repeatedly ride the same route at the same time."""
    return companions.find_companions(read_trips(spark, data_dir))


def fleet_status(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report usage and idle time for every registered bike, including bikes with no trips."""
    return fleet.bike_status(
        read_dataset(spark, data_dir, "bikes"), read_trips(spark, data_dir), report_day
    )


def repair_pickup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most used bikes parked at each place for the repair crew to pick up."""
    return fleet.pickup_list(read_trips(spark, data_dir))


def bike_service_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips after which each bike was due for service, every ten hours of riding."""
    return fleet.service_points(read_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bikes that were moved between two trips."""
    return fleet.relocations(read_trips(spark, data_dir))


def route_matrix(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Build the origin-destination matrix with volumes, revenue and exact duration percentiles."""
    return places.routes(read_trips(spark, data_dir), policy.tariff)


def place_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per place and hour, with the running surplus of bikes."""
    return places.hourly_flow(read_trips(spark, data_dir))


def place_midnight_stock(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STOCK_DAY,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Reconstruct midnight snapshots of the bike inventory at each place up to the report day."""
    return places.midnight_stock(read_trips(spark, data_dir), first_day, report_day)


def revenue_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report rentals, accounts, minutes and revenue by day and tier, with daily, monthly and grand totals."""
    return revenue.rollup(read_dataset(spark, data_dir, "rentals"), policy.tariff)


def tariff_comparison(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    alternatives: Mapping[str, Tariff] = revenue.ALTERNATIVE_TARIFFS,
) -> DataFrame:
    """Reprice all rentals under other tariffs, and show how revenue and bills would change."""
    tariffs = {"current": policy.tariff, **alternatives}
    return revenue.compare_tariffs(
        read_dataset(spark, data_dir, "rentals"), tariffs, policy.tariff
    )


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent rentals per day, to size the fleet."""
    return revenue.daily_peaks(read_dataset(spark, data_dir, "rentals"))


def collated_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per destination, ignoring case, accents and trailing spaces."""
    return spellings.spelling_groups(
        read_dataset(spark, data_dir, "trip_records"), "dest"
    )


def collated_home_location(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Infer home locations, ignoring case, accents and trailing spaces when matching IDs and places."""
    user_info = read_dataset(spark, data_dir, "user_info")
    records = read_dataset(spark, data_dir, "trip_records")
    return spellings.collated_home_locations(user_info, records, policy.evening)
