"""Rider table updates: normalization, balance corrections, file upserts and update log replay."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import RIDERS, SEPARATOR, UPDATE_FEE, with_typed_balance
from spokeworks.functions.amounts import parse_amount, deduct
from spokeworks.functions.text import extract_digits
from spokeworks.operators.joins import salted_join
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.lines import FILE_ORDER, parse_fields, drop_empty
from spokeworks.operators.ordered import (
    SlicedHistories,
    last_non_null,
    next_row,
    running_sum,
)
from spokeworks.operators.updates import OUTCOME, UPDATED, merge, update
from spokeworks.scratch import materialize_with_count
from spokeworks.sources.tables import Table, TableSpec

UPDATE_ORDER = ("issued_at", "update_id")


def normalize_contacts(riders: DataFrame, spec: TableSpec = RIDERS) -> DataFrame:
    """Trim names and strip non-digit characters from phone numbers in a single update."""
    return update(
        riders,
        {"uname": F.trim("uname"), "phone": extract_digits(F.col("phone"))},
        spec.on_update,
    )


def apply_latest_balances(
    riders: DataFrame, updates: DataFrame, spec: TableSpec = RIDERS
) -> DataFrame:
    """Apply each rider's latest non-null balance update; ``matched`` flags the riders that had one."""
    source = with_typed_balance(updates.dropna(subset=["uid", "balance"])).select(
        "uid", "balance", *UPDATE_ORDER
    )
    merged = merge(
        riders,
        source,
        spec.key,
        spec.on_update,
        prefer=[F.desc(c) for c in UPDATE_ORDER],
    )
    return merged.withColumn("matched", F.col(OUTCOME) == UPDATED).drop(OUTCOME)


def parse_rider_delivery(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse a delivery's lines into string columns, keeping the first line for each rider."""
    rows = parse_fields(drop_empty(lines), RIDERS, separator)
    return first_per_key(rows, RIDERS.key, FILE_ORDER).select(*RIDERS.columns)


def merge_delivery(
    riders: Table, lines: DataFrame, separator: str = SEPARATOR
) -> Table:
    """Upsert riders, applying the table's update rule to existing ones; ``outcome`` records the action taken.

    Files are identified by name and ordered content, and ``<table>_merged_files`` tracks those already merged.
    These are skipped, so resending a file, alone or with new files, doesn't charge the fee again.
    """
    file_log = Table(riders.spark, f"{riders.path}_merged_files")
    # Files are logged before they are merged. If a job stopped in between, roll back its log entries.
    if file_log.current_change and not _was_applied(riders, file_log.current_change):
        file_log.replace(
            file_log.read().filter(F.col("delivery") != file_log.current_change)
        )
    digest = F.sum(F.xxhash64("position", "line").cast("decimal(38,0)")).alias("digest")
    files = lines.groupBy("file_name").agg(digest)
    new_files, new_file_count = materialize_with_count(
        files.join(file_log.read(), files.columns, "left_anti")
        if file_log.exists
        else files
    )
    if not new_file_count:
        return riders
    delivery_name = f"files merged into version {riders.version + 1}"
    file_log.append(
        new_files.withColumn("delivery", F.lit(delivery_name)), delivery_name
    )
    new_lines = salted_join(
        lines, new_files, ["file_name"], spread_by=["position"], how="left_semi"
    )
    source = with_typed_balance(parse_rider_delivery(new_lines, separator))
    merged = merge(
        riders.read().drop(OUTCOME),
        source,
        riders.spec.key,
        riders.spec.on_update,
        insert=True,
    )
    return riders.replace(merged, delivery_name)


def _was_applied(riders: Table, delivery_name: str) -> bool:
    version = int(delivery_name.rpartition(" ")[2])
    return (
        version <= riders.version
        and Table(riders.spark, riders.path, version).current_change == delivery_name
    )


def rider_versions(
    riders: DataFrame, updates: DataFrame, fee: Decimal | int = UPDATE_FEE
) -> DataFrame:
    """Replay the update log and return the rider's state after each update, with the time of the next update.

    A null in an update leaves that value unchanged, and every update deducts ``fee``. No loop is needed: each
    balance is the most recently set balance minus one fee per update, starting with the update that set it.
    """
    initial_state = riders.select(
        "uid",
        "uname",
        "phone",
        F.struct("balance").alias("set_to"),
        F.lit(0).alias("step"),
    )
    new_balance = F.when(
        F.col("balance").isNotNull(), F.struct(parse_amount("balance").alias("balance"))
    )
    changes = first_per_key(
        updates.dropna(subset=["uid"]), ["update_id"], ["issued_at"]
    ).select(
        *UPDATE_ORDER,
        "uid",
        "uname",
        "phone",
        new_balance.alias("set_to"),
        F.lit(1).alias("step"),
    )
    step = F.col("step")
    update_count = F.col("applied")
    baseline = F.when(
        F.col("set_to").isNotNull(),
        F.struct("set_to.balance", (update_count - step).alias("applied")),
    )
    versions = (
        SlicedHistories.of(
            changes.unionByName(initial_state, allowMissingColumns=True),
            ["uid"],
            UPDATE_ORDER,
        )
        .scan(
            registered=last_non_null(F.when(step == 0, True)),
            current_name=last_non_null(F.col("uname")),
            current_phone=last_non_null(F.col("phone")),
            applied=running_sum(step),
            following=next_row("issued_at"),
        )
        .scan(anchor=last_non_null(baseline))
    )
    return versions.rows.filter(F.col("registered") & (step == 1)).select(
        "update_id",
        "uid",
        "issued_at",
        F.col("current_name").alias("uname"),
        F.col("current_phone").alias("phone"),
        deduct(
            F.col("anchor.balance"), (update_count - F.col("anchor.applied")) * fee
        ).alias("balance"),
        F.col("following.issued_at").alias("valid_until"),
    )
