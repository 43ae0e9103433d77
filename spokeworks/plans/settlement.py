"""Settlement of ride charges against balances. Balances can go negative, and settlement incurs no update fee."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import STANDARD_POLICY, Policy, get_billable_rentals, with_fares
from spokeworks.functions.amounts import deduct
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.times import in_hours, truncate_to_month
from spokeworks.operators.ordered import SlicedHistories, last_non_null, running_sum
from spokeworks.scratch import materialize_with_metrics
from spokeworks.sources.tables import Table


def settle_accounts(
    accounts: DataFrame, rentals: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return each account's total rental charges (``charged``) and remaining balance (``money``)."""
    charges = (
        get_billable_rentals(rentals, tariff)
        .groupBy("uid")
        .agg(F.sum("charge").alias("charged"))
    )
    account_charges = accounts.join(charges, "uid", "left").fillna({"charged": 0})
    return account_charges.select(
        "uid", "charged", deduct(F.col("money"), F.col("charged")).alias("money")
    )


def close_rider_books(
    riders: DataFrame, trips: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each rider's ``opening`` balance, location update ``fee``, trip ``charges`` and ``closing`` balance.

    The fee depends only on whether a rider has an evening trip, so one pass over the trips gives fee and charges.
    """
    is_evening = F.col("dest").isNotNull() & in_hours(F.col("end_ts"), policy.evening)
    activity = (
        with_fares(trips, policy.tariff)
        .groupBy("uid")
        .agg(F.bool_or(is_evening).alias("located"), F.sum("charge").alias("charges"))
    )
    fee = int(policy.fee) if policy.fee == int(policy.fee) else policy.fee
    return (
        riders.join(activity, "uid", "left")
        .select(
            "uid",
            F.col("balance").alias("opening"),
            F.when(F.col("located"), fee).otherwise(0).alias("fee"),
            F.zeroifnull("charges").alias("charges"),
        )
        .withColumn(
            "closing", deduct(F.col("opening"), F.col("fee") + F.col("charges"))
        )
    )


def running_balances(
    opening_balances: DataFrame, charges: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``balance_after`` and ``overdraws`` to each ``charge`` whose ``uid`` has an ``opening`` balance.

    The opening balance is unioned in with null ordering columns, so it sorts first in the account's history.
    This avoids a join, where a heavily shared account would skew the load onto a single task.
    """
    opening_rows = opening_balances.select("uid", F.struct("opening").alias("_account"))
    histories = SlicedHistories.of(
        charges.unionByName(opening_rows, allowMissingColumns=True), ["uid"], order_cols
    )
    running_totals = histories.scan(
        _holder=last_non_null(F.col("_account")), _spent=running_sum(F.col("charge"))
    ).rows
    balance_after = F.col("balance_after")
    return (
        running_totals.filter(F.col("_account").isNull() & F.col("_holder").isNotNull())
        .select(
            *charges.columns,
            deduct(F.col("_holder.opening"), F.col("_spent")).alias("balance_after"),
        )
        .withColumn(
            "overdraws",
            F.coalesce(
                (balance_after < 0) & (balance_after + F.col("charge") >= 0),
                F.lit(False),
            ),
        )
    )


class MonthlyLedger:
    """A ledger of monthly account settlements.

    Settling a month writes one statement per account, in a single commit labeled with that month. The ledger
    consists of the statements that have rentals, and the account table of the latest month's statements.
    Both are read from the same stored rows, so an interrupted job can't leave them inconsistent.
    ``<table>_rentals`` records the rentals included in each month's settlement.
    """

    OPENING = "opening"

    def __init__(self, table: Table, accounts: DataFrame):
        """Open or create the ledger in ``table``. Opening balances are read from ``accounts`` only on creation."""
        self.table = table
        self._rentals = Table(table.spark, f"{table.path}_rentals")
        if not table.exists:
            statements = accounts.select(
                "uid",
                F.lit(None).cast("date").alias("month_start"),
                F.lit(0).cast("long").alias("rental_count"),
                F.lit(0).cast("long").alias("charged"),
                F.col("money").alias("money_after"),
            )
            table.append(statements, self.OPENING)

    @property
    def settled_months(self) -> list[date]:
        return [
            date.fromisoformat(label)
            for label in self.table.changes
            if label != self.OPENING
        ]

    def accounts(self) -> DataFrame:
        return self.table.read(change=self.table.changes[-1]).select(
            "uid", F.col("money_after").alias("money")
        )

    def ledger(self) -> DataFrame:
        return self.table.read().filter(F.col("rental_count") > 0)

    def settle(self, charges: DataFrame, month: date) -> bool:
        """Settle one month of :func:`monthly_charges`. If it is already settled, do nothing and return ``False``."""
        settled_months = self.settled_months
        if month in settled_months:
            return False
        if settled_months and month < settled_months[-1]:
            raise ValueError(
                f"{month:%Y-%m} can't be settled after {settled_months[-1]:%Y-%m}"
            )
        charges_due = charges.filter(F.col("month_start") == month)
        # Rentals are logged before the statements are written, so after a retry only the month's last list is valid.
        self._rentals.append(
            charges_due.select("rent_id"), f"{month} list {self._rentals.version}"
        )
        totals = charges_due.groupBy("uid").agg(
            F.count("*").alias("rental_count"), F.sum("charge").alias("charged")
        )
        statements = (
            self.accounts()
            .join(totals, "uid", "left")
            .fillna({"rental_count": 0, "charged": 0})
            .withColumns(
                {
                    "month_start": F.lit(month),
                    "money_after": deduct(F.col("money"), F.col("charged")),
                }
            )
        )
        self.table.append(statements.drop("money"), month.isoformat())
        return True

    def settle_open_months(self, charges: DataFrame, months: Sequence[date]) -> None:
        """Settle the ``months`` that follow the last settled month, in chronological order."""
        last_settled_month = max(self.settled_months, default=date.min)
        for month in sorted(months):
            if month >= last_settled_month:
                self.settle(charges, month)

    def late_rentals(self, charges: DataFrame) -> DataFrame:
        """Return rentals from :func:`monthly_charges` that are unpaid because they arrived after their month closed."""
        if not (settled_months := self.settled_months):
            return charges.limit(0)
        latest_labels = {
            label.partition(" ")[0]: label for label in self._rentals.changes
        }
        paid_rentals = reduce(
            DataFrame.union,
            [
                self._rentals.read(change=latest_labels[str(month)])
                for month in settled_months
            ],
        )
        return charges.filter(F.col("month_start") <= settled_months[-1]).join(
            paid_rentals, "rent_id", "left_anti"
        )


def monthly_charges(
    rentals: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> tuple[DataFrame, list[date]]:
    """Return each rental's charge and end month, plus the sorted distinct months, using a single scan."""
    month = truncate_to_month(F.col("end_time")).alias("month_start")
    charges = get_billable_rentals(rentals, tariff).select(
        "rent_id", "uid", month, "charge"
    )
    materialized_charges, metrics = materialize_with_metrics(
        charges.sortWithinPartitions("month_start"),
        months=F.collect_set(F.col("month_start").cast("string")),
    )
    return materialized_charges, sorted(map(date.fromisoformat, metrics["months"]))
