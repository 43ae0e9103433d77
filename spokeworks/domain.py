"""Trip, rider and rental definitions and business rules shared by the bike-share jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.functions.amounts import parse_amount, parse_amount_sql
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.text import is_non_empty, strip_trailing_cr
from spokeworks.functions.times import (
    Hours,
    elapsed_minutes,
    elapsed_seconds,
    epoch_seconds,
    in_hours,
    parse_timestamp,
)
from spokeworks.operators.keys import first_per_key
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import TableSpec

EVENING_HOURS: Hours = (18, 23)
UPDATE_FEE = Decimal(3)
SEPARATOR = ";"

# Default cutoff date for jobs that compare historical data with later data.
CUTOFF = date(2024, 4, 1)


def build_fee_update_rule(fee: Decimal | int) -> dict[str, str]:
    """Build the rider table's update rule, which deducts ``fee`` from a rider's balance on every update."""
    return (
        {"balance": f"{parse_amount_sql('balance')} - ({Decimal(fee):f})"}
        if fee
        else {}
    )


RIDERS = TableSpec(
    ("uid", "uname", "phone", "balance"), on_update=build_fee_update_rule(UPDATE_FEE)
)
TRIPS = TableSpec(
    ("bid", "uid", "origin", "start_t", "dest", "end_t"), key=("bid", "uid", "start_t")
)
BIKES = TableSpec(("bid",))

# The trip key, prefixed with a derived numeric sort key that increases with start time. Records arrive roughly
# in that order, so they sort faster and compress better with the prefix than with the trip key alone.
TIMED_KEY = ("start_key", *TRIPS.key)


@dataclass(frozen=True)
class Policy:
    """Configurable business rules: evening hours, ride tariff and update fee."""

    evening: Hours = EVENING_HOURS
    tariff: Tariff = STANDARD_TARIFF
    fee: Decimal | int = UPDATE_FEE

    def __post_init__(self) -> None:
        if not 0 <= self.evening[0] <= self.evening[1] <= 24:
            raise ValueError(
                "the evening needs a first and a last hour, in that order, within one day"
            )

    @property
    def rider_spec(self) -> TableSpec:
        return replace(RIDERS, on_update=build_fee_update_rule(self.fee))


STANDARD_POLICY = Policy()


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts``, parsed from ``start_t`` and ``end_t``. Invalid values become null."""
    return df.withColumns(
        {
            "start_ts": parse_timestamp(F.col("start_t")),
            "end_ts": parse_timestamp(F.col("end_t")),
        }
    )


def with_fares(
    rides: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    start_col: str = "start_ts",
    end_col: str = "end_ts",
) -> DataFrame:
    """Add ``minutes`` and ``charge``. Both are null if a timestamp is missing or the end precedes the start."""
    duration_df = rides.withColumn(
        "minutes", elapsed_minutes(F.col(start_col), F.col(end_col))
    )
    return duration_df.withColumn("charge", tariff.charge(F.col("minutes")))


def with_start_key(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "start_key",
        F.coalesce(epoch_seconds(F.col("start_ts")), F.xxhash64(*TRIPS.key)),
    )


def get_keyed_reports(records: DataFrame) -> DataFrame:
    """Drop records with a null key column, then add parsed timestamps and the ``start_key`` of ``TIMED_KEY``.

    Timestamps are parsed before any shuffle so that it moves numbers instead of strings. This also prevents
    later timestamp filters from being pushed down to the scan, where each would repeat the parsing.
    """
    return with_start_key(with_timestamps(records.dropna(subset=list(TRIPS.key))))


def deduplicate_trips(records: DataFrame) -> DataFrame:
    """Return the first record for each complete trip key, with parsed timestamps."""
    return first_per_key(get_keyed_reports(records), TIMED_KEY, ["seq"]).drop(
        "start_key"
    )


def deduplicate_registrations(user_info: DataFrame) -> DataFrame:
    """Return the first registration for each rider, leaving all columns as strings."""
    return first_per_key(user_info.dropna(subset=["uid"]), RIDERS.key, ["seq"]).select(
        *RIDERS.columns
    )


def with_typed_balance(riders: DataFrame) -> DataFrame:
    return riders.withColumn("balance", parse_amount("balance"))


def get_completed_trips(
    trips: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return trips with a valid duration, adding ``seconds``, ``minutes`` and ``charge``."""
    start, end = F.col("start_ts"), F.col("end_ts")
    return with_fares(trips.filter(end >= start), tariff).withColumn(
        "seconds", elapsed_seconds(start, end)
    )


def get_billable_rentals(
    rentals: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return rentals with a valid duration, adding ``minutes`` and ``charge``."""
    completed_df = rentals.filter(F.col("end_time") >= F.col("start_time"))
    return with_fares(completed_df, tariff, "start_time", "end_time")


def has_route() -> Column:
    """Return whether a trip has both a non-empty origin and a non-empty destination."""
    return is_non_empty(F.col("origin")) & is_non_empty(F.col("dest"))


def filter_arrivals_by_hour(
    trips: DataFrame, hours: Hours = EVENING_HOURS
) -> DataFrame:
    """Return trips that have a non-null destination and end within the given hour range."""
    return trips.filter(F.col("dest").isNotNull() & in_hours(F.col("end_ts"), hours))


def split_by_delivery_date(
    records: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split records into those delivered before ``cutoff`` and those delivered on or after it."""
    is_before_cutoff = F.col("delivered_on") < cutoff
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_trips(read_dataset(spark, data_dir, "trip_records"))


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per rider, with the balance parsed as a decimal."""
    return with_typed_balance(
        deduplicate_registrations(read_dataset(spark, data_dir, "user_info"))
    )


def read_archived_lines(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read raw lines from the ``file_lines`` archive as ``feed``, ``file_name``, ``position`` and ``line``."""
    lines = read_dataset(spark, data_dir, "file_lines").withColumnRenamed(
        "line_no", "position"
    )
    lines = lines.withColumn("line", strip_trailing_cr(F.col("line")))
    return lines if feed is None else lines.filter(F.col("feed") == feed)
