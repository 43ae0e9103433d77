"""Entry points that run the data-quality checks on a directory of input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    BIKES,
    RIDERS,
    STANDARD_POLICY,
    TRIPS,
    Policy,
    read_archived_lines,
    read_riders,
    read_trips,
    deduplicate_registrations,
)
from spokeworks.plans.loading import FEEDS, build_table_specs
from spokeworks.plans.rider_updates import parse_rider_delivery
from spokeworks.quality import billing, deliveries, trips
from spokeworks.scratch import output_folder
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import output_table


def _union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    labelled = [
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per delivered file, the lines that a bulk load inserts, skips, pads or truncates."""
    audits = {
        FEEDS[name]: deliveries.audit_load(
            read_archived_lines(spark, data_dir, FEEDS[name]), spec
        )
        for name, spec in build_table_specs().items()
    }
    return _union_with_labels("feed", audits)


def trip_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips that are valid for billing to a typed table; quarantine and return the rejected records."""
    folder = output_folder(spark, output_dir)
    clean = output_table(spark, folder, "clean_trips")
    quarantine = output_table(spark, folder, "quarantine")
    trips.quarantine_trips(
        read_dataset(spark, data_dir, "trip_records"), clean, quarantine
    )
    return quarantine.read().select("seq", *TRIPS.key, "reason")


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered rider and bike IDs referenced by trips, and suggest likely matches."""
    records = read_dataset(spark, data_dir, "trip_records")
    unknown_riders = trips.find_unregistered_ids(
        records, read_dataset(spark, data_dir, "user_info"), "uid"
    )
    unknown_bikes = trips.find_unregistered_ids(
        records, read_dataset(spark, data_dir, "bikes"), "bid"
    )
    return _union_with_labels("kind", {"rider": unknown_riders, "bike": unknown_bikes})


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trip columns: missing values, lengths, distinct counts and the most frequent value."""
    return trips.profile_columns(
        read_dataset(spark, data_dir, "trip_records"), TRIPS.columns
    )


def rider_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the delivered riders that are new, and the changes that a bulk load would silently ignore."""
    stored = deduplicate_registrations(read_dataset(spark, data_dir, "user_info"))
    return deliveries.delivery_diff(
        stored, parse_rider_delivery(read_archived_lines(spark, data_dir, "user"))
    )


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that overlap an earlier trip on the same bike, a sign of misread tags or double billing."""
    return trips.overlapping_trips(read_trips(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delivery lag of each day's trips to determine when a day can be settled."""
    return deliveries.lateness_by_day(read_trips(spark, data_dir))


def double_billed_trips(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find trips that are billed twice because they were reported under two variants of their key."""
    return billing.find_double_billed_trips(read_trips(spark, data_dir), policy.tariff)


def recoverable_fares(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Price the trips that go unbilled only because their lock uses a different timestamp format."""
    return billing.find_recoverable_trips(read_trips(spark, data_dir), policy.tariff)


def charge_collection(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Reconcile each day's delivered trips with what settlement can collect, with the cause of each discrepancy."""
    return billing.collection_by_day(
        read_riders(spark, data_dir), read_trips(spark, data_dir), policy.tariff
    )


def inferred_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing trip destinations from the origin of the bike's next trip."""
    return trips.missing_destinations(read_trips(spark, data_dir))
