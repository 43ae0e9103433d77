"""Streaming jobs over trips. Deduplication keeps each trip's first record, however late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeworks.domain import EVENING_HOURS, SEPARATOR, TRIPS, filter_arrivals_by_hour
from spokeworks.functions.times import Hours, truncate_to_day, parse_timestamp
from spokeworks.operators.intake import (
    DAY_NO,
    append_delivery,
    materialize_affected_rows,
    iter_pending_deliveries,
)
from spokeworks.operators.lines import FILE_ORDER, parse_fields
from spokeworks.plans.refresh import (
    log_trips,
    refresh_evening_counts,
    refresh_repair_report,
    usual_destinations,
)
from spokeworks.sources.tables import Table
from spokeworks.sources.text_files import with_line_positions
from spokeworks.streaming.runner import start


def load_trip_files(
    lines: DataFrame, folder: str, separator: str = SEPARATOR, every: str | None = None
) -> StreamingQuery:
    """Append new trips from a stream of delimited text files to the ``record`` table."""
    path = f"{folder}/record"
    Table(lines.sparkSession, path).define(
        TRIPS, {"file_name": "string", DAY_NO: "int"}
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        trips = parse_fields(with_line_positions(batch), TRIPS, separator).select(
            *TRIPS.columns, *FILE_ORDER
        )
        start_day = truncate_to_day(parse_timestamp(F.col("start_t")))
        append_delivery(
            Table(batch.sparkSession, path),
            trips,
            TRIPS.key,
            FILE_ORDER,
            start_day,
            label,
        )

    return start(lines, folder, process_batch, every)


def track_repairs(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each bike's last location and minutes of use in the ``repair`` table."""
    return start(
        records,
        folder,
        lambda batch, label: refresh_repair_report(folder, batch, label),
        every,
    )


def track_home_locations(
    records: DataFrame,
    folder: str,
    evening: Hours = EVENING_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each rider's most frequent evening destination in the ``locations`` table."""

    def process_batch(batch: DataFrame, label: str) -> None:
        counts = refresh_evening_counts(folder, batch, label, evening)
        locations = Table(batch.sparkSession, f"{folder}/locations")
        for delivery, trips in iter_pending_deliveries(
            log_trips(folder, batch, label), locations
        ):
            affected_counts = materialize_affected_rows(
                counts, filter_arrivals_by_hour(trips, evening), ["uid"]
            )
            locations.revise(usual_destinations(affected_counts), ["uid"], delivery)

    return start(records, folder, process_batch, every)
