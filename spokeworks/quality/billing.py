"""Billing data quality checks for duplicate, missing and uncollected charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import get_completed_trips, with_fares
from spokeworks.functions.tariffs import STANDARD_TARIFF, Tariff
from spokeworks.functions.text import fold_ascii_case
from spokeworks.functions.times import parse_timestamp
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import checkpoint

# Alternate timestamp formats sent by some bike locks, e.g. 2024.03.05-08:07:09 or 2024-03-05 08:07:09.
ALTERNATE_TIME_PATTERN = (
    r"\A *([0-9]{4})[-./]([0-9]+)[-./]([0-9]+)[- T]([0-9]+:[0-9]+:[0-9]+) *\z"
)


def find_double_billed_trips(
    trips: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return priced trips that duplicate an earlier trip (``original_seq``) once their keys are normalized.

    Raw keys are compared as strings, so deduplication misses start times with different padding and IDs that
    differ in case or trailing spaces.
    """
    normalized_ids = {
        "bike": fold_ascii_case(F.col("bid")),
        "rider": fold_ascii_case(F.col("uid")),
    }
    output_cols = ["seq", "bid", "uid", "start_t", "charge"]
    key_cols = ["start_ts", *normalized_ids]
    completed_trips = checkpoint(
        get_completed_trips(trips, tariff)
        .withColumns(normalized_ids)
        .select(*output_cols, *key_cols)
    )
    originals = completed_trips.groupBy(*key_cols).agg(
        F.min("seq").alias("original_seq"), F.count("*").alias("spellings")
    )
    duplicates = salted_join(
        completed_trips,
        originals.filter(F.col("spellings") > 1),
        key_cols,
        spread_by=["seq"],
    )
    return duplicates.filter(F.col("seq") > F.col("original_seq")).select(
        *output_cols, "original_seq"
    )


def find_recoverable_trips(
    trips: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return unpriced trips whose timestamps parse unambiguously in an alternate format, with the resulting fares."""

    def reparse_timestamp(col_name: str) -> Column:
        return parse_timestamp(
            F.regexp_replace(col_name, ALTERNATE_TIME_PATTERN, "$1/$2/$3-$4")
        )

    unparsed_trips = trips.filter(F.isnull("start_ts") | F.isnull("end_ts"))
    reparsed_trips = unparsed_trips.withColumns(
        {"start_ts": reparse_timestamp("start_t"), "end_ts": reparse_timestamp("end_t")}
    )
    return get_completed_trips(reparsed_trips, tariff).select(
        "seq", "bid", "uid", "start_ts", "end_ts", "minutes", "charge"
    )


def collection_by_day(
    riders: DataFrame, trips: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate trips and charges by delivery date and outcome: ``collected``, or why settlement can't collect."""
    outcome = (
        F.when(~F.col("priced"), "unpriced")
        .when(F.isnull("has_balance"), "unknown_rider")
        .when(~F.col("has_balance"), "no_balance")
        .otherwise("collected")
    )
    return (
        with_fares(trips, tariff)
        .groupBy("uid", "delivered_on", F.isnotnull("charge").alias("priced"))
        .agg(F.count("*").alias("trips"), F.sum("charge").alias("charges"))
        .join(
            riders.select("uid", F.isnotnull("balance").alias("has_balance")),
            "uid",
            "left",
        )
        .groupBy("delivered_on", outcome.alias("outcome"))
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("riders"),
            F.sum("charges").alias("charges"),
        )
    )
