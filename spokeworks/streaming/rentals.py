"""Streaming jobs over completed rentals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeworks.domain import get_billable_rentals
from spokeworks.functions.amounts import deduct
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.times import epoch_seconds, truncate_to_hour
from spokeworks.operators.intake import materialize_affected_rows
from spokeworks.operators.joins import salted_join
from spokeworks.operators.keys import first_per_key
from spokeworks.plans.settlement import running_balances
from spokeworks.scratch import materialize
from spokeworks.session import settings
from spokeworks.sources.tables import Table
from spokeworks.streaming.runner import start

REVENUE_STATE_PARTITIONS = 4
SESSION_GAP = timedelta(minutes=30)


def track_hourly_revenue(
    rentals: DataFrame,
    folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain rental count, minutes and revenue per hour and fare tier in the ``hourly_revenue`` table.

    The aggregation state grows with time rather than data volume, so it is kept in Spark's state store. Each
    batch contains the updated totals for the hours it affects, which makes the write idempotent.
    """
    totals = (
        get_billable_rentals(rentals, tariff)
        .groupBy(truncate_to_hour(F.col("end_time")).alias("hour_ts"), "charge")
        .agg(
            F.count("*").alias("rental_count"),
            F.sum("minutes").alias("minutes"),
            F.sum("charge").alias("revenue"),
        )
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        table = Table(batch.sparkSession, f"{folder}/hourly_revenue")
        combined = batch.unionByName(table.read()) if table.exists else batch
        table.replace(
            first_per_key(combined, ["hour_ts", "charge"], [F.desc("rental_count")])
        )

    # The partition count is fixed when a query first starts, and each batch writes one state file per partition.
    with settings(
        rentals.sparkSession, {"spark.sql.shuffle.partitions": REVENUE_STATE_PARTITIONS}
    ):
        return start(totals, folder, process_batch, every)


def debit_accounts(
    accounts: DataFrame, rentals: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Apply the charges for new rentals to ``accounts`` in ``rent_id`` order."""
    charges = (
        get_billable_rentals(rentals, tariff)
        .dropna(subset=["uid"])
        .select("uid", "rent_id", "charge")
    )
    active_accounts = accounts.join(charges.select("uid").distinct(), "uid")
    opening_balances = active_accounts.select("uid", F.col("money").alias("opening"))
    activity = (
        running_balances(opening_balances, charges, ["rent_id"])
        .groupBy("uid")
        .agg(
            F.count("*").alias("new_rentals"),
            F.sum("charge").alias("new_charges"),
            F.min(F.when(F.col("overdraws"), F.col("rent_id"))).alias("new_overdraft"),
        )
    )
    new_charges = F.zeroifnull("new_charges")
    return accounts.join(activity, "uid", "left").select(
        "uid",
        (F.col("rental_count") + F.zeroifnull("new_rentals")).alias("rental_count"),
        (F.col("charged") + new_charges).alias("charged"),
        deduct(F.col("money"), new_charges).alias("money"),
        F.coalesce("overdrawn_by", "new_overdraft").alias("overdrawn_by"),
    )


def track_accounts(
    rentals: DataFrame,
    folder: str,
    accounts: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    every: str | None = None,
) -> StreamingQuery:
    """Debit the ``accounts`` table as rentals complete, recording the rental that overdraws each account.

    The ``accounts`` argument provides the opening balances and is read only when the table is first created.
    """
    path = f"{folder}/accounts"
    zero = F.lit(0).cast("long")
    accounts_table = Table(accounts.sparkSession, path)
    if not accounts_table.exists:
        initial_state = accounts.select(
            "uid", zero.alias("rental_count"), zero.alias("charged"), "money"
        )
        accounts_table.create(
            initial_state.withColumn("overdrawn_by", F.lit(None).cast("long"))
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        table = Table(batch.sparkSession, path)
        if label not in table.changes:
            table.revise(
                debit_accounts(
                    materialize_affected_rows(table, batch, ["uid"]), batch, tariff
                ),
                ["uid"],
                label,
            )

    return start(rentals, folder, process_batch, every)


def merge_sessions(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each account's start-time intervals (single rentals or sessions) that are at most ``gap`` apart.

    Intervals starting in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated.
    The window then processes one row per bucket, no matter how many rentals a shared account has.
    """
    session_aggs = [
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("rental_count").alias("rental_count"),
        F.sum("charges").alias("charges"),
    ]
    time_bucket = F.floor(
        epoch_seconds(F.col("first_start")) / (gap // timedelta(seconds=1))
    )
    window = Window.partitionBy("uid").orderBy("first_start")
    session_cutoff = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        intervals.groupBy("uid", time_bucket.alias("stretch"))
        .agg(*session_aggs)
        .withColumn(
            "opens", F.when(F.col("first_start") <= session_cutoff, 0).otherwise(1)
        )
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy("uid", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def track_sessions(
    rentals: DataFrame,
    folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize rentals per account into the ``sessions`` table, merging sessions that a late rental connects.

    Only the sessions that a batch creates, extends or merges are written.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        table = Table(batch.sparkSession, f"{folder}/sessions")
        if label in table.changes:
            return
        intervals = get_billable_rentals(batch.dropna(subset=["uid"]), tariff).select(
            "uid",
            F.col("start_time").alias("first_start"),
            F.col("start_time").alias("last_start"),
            F.lit(1).alias("rental_count"),
            F.col("charge").alias("charges"),
        )
        if not table.exists:
            table.replace(merge_sessions(intervals, gap), label)
            return
        bounds = intervals.groupBy("uid").agg(
            F.min("first_start").alias("earliest"), F.max("last_start").alias("latest")
        )
        within_gap = (F.col("earliest") - F.col("last_start") <= gap) & (
            F.col("first_start") - F.col("latest") <= gap
        )
        candidates = salted_join(
            materialize_affected_rows(table, intervals, ["uid"]),
            bounds,
            ["uid"],
            spread_by=["first_start"],
        )
        existing = materialize(candidates.filter(within_gap).select(*intervals.columns))
        merged = materialize(merge_sessions(intervals.union(existing), gap))
        key = ["uid", "first_start"]
        table.revise(
            merged.subtract(existing),
            key,
            label,
            removed=existing.join(merged, key, "left_anti"),
        )

    return start(rentals, folder, process_batch, every)
