"""Validation, profiling and consistency checks for trip records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import (
    TIMED_KEY,
    TRIPS,
    get_completed_trips,
    get_keyed_reports,
    with_timestamps,
)
from spokeworks.functions.text import fold_ascii_case, is_non_empty
from spokeworks.functions.times import seconds_between
from spokeworks.operators.constraints import all_of, any_of
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.ordered import SlicedHistories, preceding_max, next_row
from spokeworks.operators.ranking import top_value
from spokeworks.session import create_local_df
from spokeworks.sources.tables import Table


def first_validation_error() -> Column:
    """Return the first row-level validation error, or null if the row is valid. Requires parsed timestamps."""
    start, end = F.col("start_ts"), F.col("end_ts")
    return (
        F.when(
            ~all_of([is_non_empty(F.col(column)) for column in TRIPS.key]),
            "missing_key",
        )
        .when(
            any_of([F.length(column) > TRIPS.max_length for column in TRIPS.columns]),
            "too_long",
        )
        .when(start.isNull() | end.isNull(), "bad_time")
        .when(end < start, "reversed")
        .when(
            ~is_non_empty(F.col("origin")) | ~is_non_empty(F.col("dest")),
            "missing_place",
        )
    )


def quarantine_trips(records: DataFrame, clean: Table, quarantine: Table) -> None:
    """Write each record to ``clean`` with parsed timestamps, or unchanged to ``quarantine`` with a reason.

    The first valid row per key is kept and its valid duplicates are quarantined as ``repeated``. Rejected rows
    are found by an anti-join against the clean table on the unique ``seq``, which avoids skew from hot keys.
    """
    # Ranking valid rows first and filtering afterwards parses each timestamp once instead of once per condition.
    flagged = get_keyed_reports(records).withColumn(
        "faulty", first_validation_error().isNotNull()
    )
    deduplicated = first_per_key(flagged, TIMED_KEY, ["faulty", "seq"])
    clean.replace(
        deduplicated.filter(~F.col("faulty")).drop("faulty", "start_key"), spec=TRIPS
    )
    rejected = with_timestamps(
        records.join(clean.read().select("seq"), "seq", "left_anti")
    )
    quarantine.replace(
        rejected.select(
            *records.columns,
            F.coalesce(first_validation_error(), F.lit("repeated")).alias("reason"),
        )
    )


def find_unregistered_ids(
    records: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Return the IDs in ``column`` missing from the reference table, suggesting a case-insensitive match if any."""
    referenced_ids = (
        records.dropna(subset=[column])
        .groupBy(F.col(column).alias("ref_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("delivered_on").alias("first_delivered"),
            F.max("delivered_on").alias("last_delivered"),
        )
    )
    registered_ids = (
        reference_df.select(F.col(column).alias("ref_id")).dropna().distinct()
    )
    normalized_id = fold_ascii_case(F.col("ref_id"))
    suggestions = registered_ids.groupBy(normalized_id.alias("folded")).agg(
        F.min("ref_id").alias("suggestion")
    )
    unmatched_ids = referenced_ids.join(registered_ids, "ref_id", "left_anti")
    return (
        unmatched_ids.withColumn("folded", normalized_id)
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in a single scan, one row each: missing and distinct counts, max length and mode."""
    value, n = F.col("value"), F.col("n")
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count seed rows guarantee one output row per column, even when the input is empty.
    seed_rows = create_local_df(
        df.sparkSession,
        [(c, None, 0) for c in columns],
        "column_name string, value string, n long",
    )
    frequency = F.when(value.isNotNull(), n).otherwise(0)
    return (
        seed_rows.union(counts)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("row_count"),
            F.sum(n - frequency).alias("null_count"),
            F.sum(F.when(value == "", n).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_chars"),
            top_value("value", frequency).alias("top_value"),
            F.max(frequency).alias("top_count"),
        )
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start before an earlier trip on the same bike has ended, with the overlap in seconds."""
    rides = get_completed_trips(trips).select("seq", "bid", "uid", "start_ts", "end_ts")
    scanned = SlicedHistories.of(rides, ["bid"], ["start_ts", "seq"]).scan(
        busy_until=preceding_max(F.col("end_ts"))
    )
    overlap = seconds_between(F.col("start_ts"), F.least("end_ts", "busy_until"))
    return scanned.rows.filter(F.col("start_ts") < F.col("busy_until")).select(
        "seq", "bid", "uid", "start_ts", "busy_until", overlap.alias("overlap_seconds")
    )


def missing_destinations(trips: DataFrame) -> DataFrame:
    """Infer missing destinations from the origin of the bike's next trip, with the idle time between the trips.

    All trips with a valid start are considered. The idle time is null if the end is null or precedes the start.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    derived_columns = F.when(end >= start, end).alias("end_ts"), is_non_empty(
        F.col("dest")
    ).alias("known")
    rides = trips.filter(start.isNotNull()).select(
        "seq", "bid", "origin", start, *derived_columns
    )
    scanned = SlicedHistories.of(rides, ["bid"], ["start_ts", "seq"]).scan(
        following=next_row("origin", "start_ts")
    )
    next_origin = F.col("following.origin")
    idle_seconds = seconds_between(end, F.col("following.start_ts"))
    return scanned.rows.filter(
        ~F.col("known") & is_non_empty(next_origin) & (F.zeroifnull(idle_seconds) >= 0)
    ).select(
        "seq",
        "bid",
        next_origin.alias("inferred_dest"),
        idle_seconds.alias("idle_seconds"),
    )
