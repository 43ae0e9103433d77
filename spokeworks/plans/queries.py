"""Batch jobs that run on a directory of input tables.

Each job writes its tables to ``output_dir`` (a new directory by default), leaves the input unchanged,
and returns a DataFrame read back from its output.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    BIKES,
    CUTOFF,
    RIDERS,
    STANDARD_POLICY,
    TRIPS,
    Policy,
    read_archived_lines,
    read_riders,
    read_trips,
    deduplicate_registrations,
    split_by_delivery_date,
    with_fares,
    with_timestamps,
)
from spokeworks.operators.inserts import insert_all_or_nothing, insert_new_keys
from spokeworks.operators.keys import first_per_key
from spokeworks.plans import refresh, rider_updates, settlement
from spokeworks.plans.editing import update_table
from spokeworks.plans.statements import run_statement
from spokeworks.scratch import materialize, output_folder
from spokeworks.session import create_local_df
from spokeworks.sources.datasets import SCHEMAS, dataset_fingerprint, read_dataset
from spokeworks.sources.filesystem import Location
from spokeworks.sources.tables import Table, output_table, publish

RIDER_SEARCH_SQL = """
WITH found AS (
    SELECT uid, min_by(uname, seq) AS uname FROM user_info WHERE uid IS NOT NULL GROUP BY uid
), activity AS (
    SELECT uid, count(*) AS trip_rows, count(DISTINCT bid) AS bikes_used FROM trip_records GROUP BY uid
)
SELECT uid, uname, coalesce(trip_rows, 0) AS trip_rows, coalesce(bikes_used, 0) AS bikes_used
FROM found LEFT JOIN activity USING (uid)
WHERE contains(uname, :name_part)
"""


def rental_fare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute each rental's fare from its start and end timestamps."""
    priced_rentals = with_fares(
        read_dataset(spark, data_dir, "rentals"),
        policy.tariff,
        "start_time",
        "end_time",
    )
    return publish(priced_rentals, output_dir, "rentals").select(
        "rent_id", "uid", "minutes", "charge"
    )


def settle_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Deduct each account's rental charges from its balance."""
    accounts = read_dataset(spark, data_dir, "accounts")
    rentals = read_dataset(spark, data_dir, "rentals")
    return publish(
        settlement.settle_accounts(accounts, rentals, policy.tariff),
        output_dir,
        "accounts",
    )


def settle_trip_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute each rider's closing balance by deducting the location update fee and all trip charges."""
    settled_riders = settlement.close_rider_books(
        read_riders(spark, data_dir), read_trips(spark, data_dir), policy
    )
    return publish(settled_riders, output_dir, "settled_riders")


def settle_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Settle the accounts into a monthly ledger, stopping after the first month and then resuming.

    Rentals that arrive after their month has been closed are written to ``late_rentals``.
    """
    base_dir = output_folder(spark, output_dir)
    accounts = read_dataset(spark, data_dir, "accounts")
    charges, months = settlement.monthly_charges(
        read_dataset(spark, data_dir, "rentals"), policy.tariff
    )
    for months_to_settle in (months[:1], months):
        monthly_ledger = settlement.MonthlyLedger(
            output_table(spark, base_dir, "books"), accounts
        )
        monthly_ledger.settle_open_months(charges, months_to_settle)
    publish(monthly_ledger.late_rentals(charges), base_dir, "late_rentals")
    return monthly_ledger.ledger()


def repair_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Build the repair table from the trips delivered before the cutoff, then merge the later ones in."""
    base_dir = output_folder(spark, output_dir)
    initial_batch, incremental_batch = split_by_delivery_date(
        read_dataset(spark, data_dir, "trip_records"), cutoff
    )
    refresh.refresh_repair_report(base_dir, initial_batch, f"before {cutoff}")
    report = (
        refresh.refresh_repair_report(base_dir, incremental_batch, f"from {cutoff}")
        .read()
        .drop("last_end")
    )
    return report.withColumn(
        "added_time", F.zeroifnull(F.col("added_time")[f"from {cutoff}"])
    )


def home_location_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Infer riders' home locations from trips delivered before the cutoff, then apply changes from later trips."""
    base_dir = output_folder(spark, output_dir)
    initial_batch, incremental_batch = split_by_delivery_date(
        read_dataset(spark, data_dir, "trip_records"), cutoff
    )
    riders = get_or_create_riders(spark, data_dir, base_dir, policy)
    refresh.refresh_rider_locations(
        riders, base_dir, initial_batch, f"before {cutoff}", policy.evening
    )
    refresh.refresh_rider_locations(
        riders, base_dir, incremental_batch, f"from {cutoff}", policy.evening
    )
    initial_locations = (
        riders.as_of(f"before {cutoff}")
        .read()
        .select("uid", F.col("location").alias("first_location"))
    )
    return initial_locations.join(
        riders.read().select("uid", "location", "balance"), "uid"
    )


def publish_trips_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write priced trips by start day, append those delivered on or after the cutoff, and return daily totals."""
    path = f"{output_folder(spark, output_dir)}/trips_by_day"
    initial_batch, incremental_batch = split_by_delivery_date(
        read_dataset(spark, data_dir, "trip_records"), cutoff
    )
    refresh.publish_by_day(path, initial_batch, f"before {cutoff}", policy.tariff)
    refresh.publish_by_day(path, incremental_batch, f"from {cutoff}", policy.tariff)
    trips_by_day = refresh.read_by_day(spark, path).groupBy("start_day")
    return trips_by_day.agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("delivery") == f"from {cutoff}").alias("added_trips"),
        F.zeroifnull(F.sum("minutes")).alias("minutes"),
        F.zeroifnull(F.sum("charge")).alias("charges"),
    )


def get_or_create_riders(
    spark: SparkSession, data_dir: str, output_dir: str | None, policy: Policy
) -> Table:
    """Return the rider table in the output directory, creating it from the registrations if it doesn't exist."""
    table = output_table(spark, output_dir, "user_info")
    return (
        table
        if table.exists
        else table.create(read_riders(spark, data_dir), policy.rider_spec.unchecked)
    )


def upsert_riders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Upsert the delivered rider files into the rider table."""
    riders = get_or_create_riders(spark, data_dir, output_dir, policy)
    return rider_updates.merge_delivery(
        riders, read_archived_lines(spark, data_dir, "user")
    ).read()


def update_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Normalize all riders' names and phone numbers in a single update, charging each rider the fee once."""
    spec = policy.rider_spec.unchecked
    return publish(
        rider_updates.normalize_contacts(read_riders(spark, data_dir), spec),
        output_dir,
        "user_info",
        spec,
    )


def update_from(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Set riders' balances by joining to the update log, updating each rider at most once."""
    riders = read_riders(spark, data_dir)
    updates = read_dataset(spark, data_dir, "user_updates")
    spec = policy.rider_spec.unchecked
    return publish(
        rider_updates.apply_latest_balances(riders, updates, spec),
        output_dir,
        "user_info",
        spec,
    )


def on_update_rule(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Replay the update log in order, charging the fee per update, and return each rider's version history."""
    updates = read_dataset(spark, data_dir, "user_updates")
    return rider_updates.rider_versions(
        read_riders(spark, data_dir), updates, policy.fee
    )


def add_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Add end time, minutes and charge columns to a table of pre-cutoff reports, then append the later reports."""
    initial_batch, incremental_batch = split_by_delivery_date(
        read_dataset(spark, data_dir, "trip_records"), cutoff
    )
    table = output_table(spark, output_dir, "reports").create(initial_batch)
    table.add_columns({"end_ts": "timestamp_ntz", "minutes": "bigint", "charge": "int"})
    table.append(
        with_fares(with_timestamps(incremental_batch), policy.tariff).drop("start_ts")
    )
    return table.read().select("seq", "uid", "end_t", "end_ts", "minutes", "charge")


def create_rider_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a table from each rider's first registration; fail if the table already exists."""
    return (
        output_table(spark, output_dir, "user_info")
        .create(read_riders(spark, data_dir), RIDERS.unchecked)
        .read()
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    output_dir: str | None = None,
    stored: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a SQL statement against the input tables and those in ``stored``, a mapping of table name to path.

    The output is written to the ``result`` table. On failure, the error is raised and that table is unchanged.
    """
    input_files = Location(spark, data_dir).children()
    tables = {
        name: read_dataset(spark, data_dir, name)
        for name in SCHEMAS
        if f"{name}.parquet" in input_files
    }
    tables |= {name: Table(spark, path).read() for name, path in (stored or {}).items()}
    outcome = run_statement(
        statement, parameters or {}, tables, output_table(spark, output_dir, "result")
    )
    if not outcome.succeeded:
        raise outcome.error
    return outcome.rows


def search_riders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name_part: str = "O'",
) -> DataFrame:
    """Find riders by name substring with a parameterized query, including their trip record and bike counts."""
    return run_sql(
        spark, data_dir, RIDER_SEARCH_SQL, {"name_part": name_part}, output_dir
    )
