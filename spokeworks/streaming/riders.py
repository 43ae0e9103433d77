"""Streaming job for rider updates that may be late, out of order or duplicated.

For each value, the rider table stores the version (issue time and id) of the update that set it in a ``*_stamp``
column. This lets a late update be applied in event-time order: it overwrites only columns with an older version,
and it incurs the fee only if no later update has reset the balance.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeworks.domain import UPDATE_FEE
from spokeworks.functions.amounts import parse_amount, deduct
from spokeworks.functions.times import truncate_to_day
from spokeworks.operators.intake import (
    append_delivery,
    read_prior_deliveries,
    materialize_affected_rows,
    iter_pending_deliveries,
)
from spokeworks.operators.joins import salted_join
from spokeworks.operators.keys import build_key_prefilter
from spokeworks.plans.rider_updates import UPDATE_ORDER
from spokeworks.scratch import materialize
from spokeworks.sources.tables import Table
from spokeworks.streaming.runner import start

_VALUE_COLUMNS = ("uname", "phone", "balance")
_STAMP_TYPE = "struct<issued_at: timestamp_ntz, update_id: bigint>"


def track_riders(
    updates: DataFrame,
    folder: str,
    riders: DataFrame,
    fee: Decimal | int = UPDATE_FEE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``user_info`` table as if every update had been applied exactly once, in issue order.

    ``riders`` provides the initial state and is read only when the table is first created.
    """
    path = f"{folder}/user_info"
    riders_table = Table(riders.sparkSession, path)
    if not riders_table.exists:
        version_columns = {
            f"{column}_stamp": F.lit(None).cast(_STAMP_TYPE)
            for column in _VALUE_COLUMNS
        }
        riders_table.create(
            riders.withColumns({"updates": F.lit(0).cast("long"), **version_columns})
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        table = Table(batch.sparkSession, path)
        update_log = Table(batch.sparkSession, f"{folder}/update_log")
        valid_updates = batch.dropna(subset=["uid"]).withColumn(
            "delivery", F.lit(label)
        )
        append_delivery(
            update_log,
            valid_updates,
            ["update_id"],
            ["issued_at"],
            truncate_to_day(F.col("issued_at")),
            label,
        )
        for delivery, new_updates in iter_pending_deliveries(update_log, table):
            merged = materialize(
                _apply_newer_values(
                    materialize_affected_rows(table, new_updates, ["uid"]), new_updates
                )
            )
            # Only a balance that was just reset must be charged again for the logged updates issued after it.
            reset_riders = merged.filter("reset")
            first_day = reset_riders.agg(
                F.min(F.unix_date(truncate_to_day(F.col("balance_stamp.issued_at"))))
            ).first()[0]
            logged_updates = build_key_prefilter(reset_riders, ["uid"])(
                read_prior_deliveries(update_log, delivery, first_day)
            )
            table.revise(
                _apply_update_fees(
                    merged, new_updates.union(logged_updates), delivery, fee
                ),
                ["uid"],
                delivery,
            )

    return start(updates, folder, process_batch, every)


def _not_before(version: Column, other: Column) -> Column:
    """Check that ``version`` is non-null and no older than ``other``. Null denotes the initial registration."""
    return version.isNotNull() & (other.isNull() | (version >= other))


def _apply_newer_values(riders: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Merge in the new updates, keeping the latest value per column. ``reset`` flags an overwritten balance."""
    latest_aggs, assignments = [], {}
    for column in _VALUE_COLUMNS:
        version = F.when(F.col(column).isNotNull(), F.struct(*UPDATE_ORDER))
        value = parse_amount(column) if column == "balance" else F.col(column)
        latest_aggs += [
            F.max_by(value, version).alias(f"new_{column}"),
            F.max(version).alias(f"new_{column}_stamp"),
        ]
        is_latest = _not_before(F.col(f"new_{column}_stamp"), F.col(f"{column}_stamp"))
        for name in (column, f"{column}_stamp"):
            assignments[name] = F.when(is_latest, F.col(f"new_{name}")).otherwise(
                F.col(name)
            )
    assignments["updates"] = F.col("updates") + F.zeroifnull("new_updates")
    assignments["reset"] = _not_before(
        F.col("new_balance_stamp"), F.col("balance_stamp")
    )
    changes = new_updates.groupBy("uid").agg(
        F.count("*").alias("new_updates"), *latest_aggs
    )
    return (
        riders.join(changes, "uid", "left")
        .withColumns(assignments)
        .select(*riders.columns, "reset")
    )


def _apply_update_fees(
    riders: DataFrame, updates: DataFrame, delivery: str, fee: Decimal | int
) -> DataFrame:
    """Deduct fees for updates since each balance was set: all if it was just reset, else only this delivery's."""
    is_unpaid = F.col("reset") | (F.col("delivery") == delivery)
    billable_counts = (
        salted_join(
            updates,
            riders.select("uid", "balance_stamp", "reset"),
            ["uid"],
            spread_by=["update_id"],
        )
        .filter(
            is_unpaid & _not_before(F.struct(*UPDATE_ORDER), F.col("balance_stamp"))
        )
        .groupBy("uid")
        .agg(F.count("*").alias("due"))
    )
    charged = riders.join(billable_counts, "uid", "left").withColumn(
        "balance", deduct(F.col("balance"), F.zeroifnull("due") * fee)
    )
    return charged.drop("due", "reset")
