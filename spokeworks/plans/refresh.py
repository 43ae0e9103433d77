"""Incremental refreshes of stored results as new trips are delivered.

Each job deduplicates a delivery against its log of accepted trips and merges only the new trips into its
result, rewriting just the affected bikes or riders. Deliveries are identified by name, and processing them
is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    EVENING_HOURS,
    TIMED_KEY,
    TRIPS,
    filter_arrivals_by_hour,
    get_keyed_reports,
    with_fares,
    with_start_key,
)
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.times import Hours, truncate_to_day
from spokeworks.operators.intake import (
    append_delivery,
    find_duplicate_candidates,
    count_rows_per_day,
    materialize_affected_rows,
    iter_pending_deliveries,
)
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.ranking import latest_values, top_value
from spokeworks.operators.updates import update
from spokeworks.plans.enrichment import bike_sightings
from spokeworks.session import rebalance
from spokeworks.sources.filesystem import Location
from spokeworks.sources.tables import Table

DAILY_TRIPS_SCHEMA = (
    "seq bigint, bid string, uid string, origin string, start_t string, dest string, end_t string, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, minutes bigint, charge int, delivery string, start_day date"
)


def log_trips(base_dir: str, records: DataFrame, delivery_name: str) -> Table:
    """Append the new trips in ``records`` to the trip log in ``base_dir``."""
    reports = get_keyed_reports(records).select(
        *TIMED_KEY, "seq", "dest", "start_ts", "end_ts"
    )
    trip_log = Table(records.sparkSession, f"{base_dir}/trip_log")
    return append_delivery(
        trip_log,
        reports,
        TIMED_KEY,
        ["seq"],
        truncate_to_day(F.col("start_ts")),
        delivery_name,
    )


def refresh_repair_report(
    base_dir: str, records: DataFrame, delivery_name: str
) -> Table:
    """Merge a delivery into the ``repair`` table.

    A late-arriving trip adds its minutes, but updates the bike's location only if no stored trip ended later.
    ``added_time`` maps the latest delivery containing trips for a bike to the minutes that delivery added.
    """
    report = Table(records.sparkSession, f"{base_dir}/repair")
    for pending_name, trips in iter_pending_deliveries(
        log_trips(base_dir, records, delivery_name), report
    ):
        observations = bike_sightings(trips).withColumn(
            "added_time", F.col("used_time")
        )
        if report.exists:
            # A bike's minutes are repeated for each tied location, so deduplicate them to avoid double counting.
            existing_rows = materialize_affected_rows(report, trips, ["bid"])
            minutes = existing_rows.select("bid", "used_time").distinct()
            locations = existing_rows.drop("used_time", "added_time")
            observations = observations.unionByName(minutes, True).unionByName(
                locations, True
            )
        merged = latest_values(
            observations,
            "bid",
            "last_location",
            "last_end",
            ["used_time", "added_time"],
        )
        added_time = F.create_map(F.lit(pending_name), F.zeroifnull("added_time"))
        report.revise(
            merged.withColumn("added_time", added_time), ["bid"], pending_name
        )
    return report


def refresh_evening_counts(
    base_dir: str,
    records: DataFrame,
    delivery_name: str,
    evening_hours: Hours = EVENING_HOURS,
) -> Table:
    """Merge a delivery into the ``evening_counts`` table, which counts evening ``trips`` per ``uid`` and ``dest``."""
    counts = Table(records.sparkSession, f"{base_dir}/evening_counts")
    for pending_name, trips in iter_pending_deliveries(
        log_trips(base_dir, records, delivery_name), counts
    ):
        rows = filter_arrivals_by_hour(trips, evening_hours).select(
            "uid", "dest", F.lit(1).alias("trips")
        )
        rows = (
            rows.unionByName(materialize_affected_rows(counts, rows, ["uid", "dest"]))
            if counts.exists
            else rows
        )
        counts.revise(
            rows.groupBy("uid", "dest").agg(F.sum("trips").alias("trips")),
            ["uid", "dest"],
            pending_name,
        )
    return counts


def usual_destinations(counts: DataFrame) -> DataFrame:
    """Return each rider's most frequent evening ``location``, with its trip count and their evening trip total."""
    return counts.groupBy("uid").agg(
        top_value("dest", F.col("trips")).alias("location"),
        F.max("trips").alias("location_trips"),
        F.sum("trips").alias("evening_trips"),
    )


def refresh_rider_locations(
    riders: Table,
    base_dir: str,
    records: DataFrame,
    delivery_name: str,
    evening_hours: Hours = EVENING_HOURS,
) -> Table:
    """Update riders whose most frequent evening destination is new or changed. Only they pay the update fee."""
    if delivery_name in riders.changes:
        return riders
    if "location" not in riders.schema.names:
        riders.add_columns({"location": "string"})
    counts = refresh_evening_counts(base_dir, records, delivery_name, evening_hours)
    for pending_name, trips in iter_pending_deliveries(
        log_trips(base_dir, records, delivery_name), riders
    ):
        arrivals = filter_arrivals_by_hour(trips, evening_hours)
        top_destinations = usual_destinations(
            materialize_affected_rows(counts, arrivals, ["uid"])
        ).selectExpr("uid", "location AS usual")
        changed_riders = (
            materialize_affected_rows(riders, arrivals, ["uid"])
            .join(top_destinations, "uid")
            .filter("usual IS DISTINCT FROM location")
        )
        riders.revise(
            update(
                changed_riders, {"location": F.col("usual")}, riders.spec.on_update
            ).drop("usual"),
            ["uid"],
            pending_name,
        )
    return riders


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_TRIPS_SCHEMA).parquet(path)


def publish_by_day(
    path: str, records: DataFrame, delivery_name: str, tariff: Tariff = STANDARD_TARIFF
) -> None:
    """Append new trips, with parsed timestamps and fares, to plain Parquet partitioned by start day.

    Duplicates share a start time, so only the delivery's own days are scanned for existing keys, and only
    partitions with new trips are written to. After a failure, a rerun appends only the missing trips.
    """
    spark = records.sparkSession
    reports = get_keyed_reports(records.select("seq", *TRIPS.columns)).withColumn(
        "start_day", truncate_to_day(F.col("start_ts"))
    )
    duplicate_candidates = None
    if Location(spark, path).exists():
        published_trips = with_start_key(read_by_day(spark, path))
        epoch_day = F.unix_date("start_day")
        duplicate_candidates = find_duplicate_candidates(
            published_trips,
            reports,
            TIMED_KEY,
            epoch_day,
            count_rows_per_day(reports, epoch_day),
        )
    new_trips = with_fares(
        first_per_key(reports, TIMED_KEY, ["seq"], unless_in=duplicate_candidates).drop(
            "start_key"
        ),
        tariff,
    )
    # Rebalancing coalesces a small daily partition into one file and splits a large one across several tasks.
    trips_by_day = rebalance(
        new_trips.withColumn("delivery", F.lit(delivery_name)), "start_day"
    )
    trips_by_day.write.mode("append").partitionBy("start_day").parquet(path)
