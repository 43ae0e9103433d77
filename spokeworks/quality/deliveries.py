"""Data-quality checks on deliveries: load audits, change detection and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import RIDERS, SEPARATOR
from spokeworks.functions.times import truncate_to_day
from spokeworks.operators.constraints import any_of
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.lines import FILE_ORDER, parse_fields, drop_empty
from spokeworks.operators.quantiles import exact_percentiles
from spokeworks.sources.tables import TableSpec


def audit_load(
    lines: DataFrame, spec: TableSpec, separator: str = SEPARATOR
) -> DataFrame:
    """Count each file's lines by their outcome in a bulk load into an empty table. Every line is accounted for."""
    parsed = parse_fields(lines, spec, separator)
    num_columns = len(spec.columns)
    has_content = F.col("line") != ""
    num_fields = F.size("fields")
    is_truncated = any_of(
        [
            F.length(F.get("fields", index)) > spec.max_length
            for index in range(num_columns)
        ]
    )
    line_stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(~has_content).alias("empty_lines"),
        F.count_if(has_content & (num_fields < num_columns)).alias("short_lines"),
        F.count_if(num_fields > num_columns).alias("long_lines"),
        F.count_if(is_truncated).alias("cut_lines"),
    )
    deduplicated = first_per_key(drop_empty(parsed), spec.key, FILE_ORDER)
    loaded_counts = deduplicated.groupBy("file_name").agg(F.count("*").alias("loaded"))
    skipped = (F.col("line_count") - F.col("empty_lines") - F.col("loaded")).alias(
        "skipped"
    )
    return (
        line_stats.join(loaded_counts, "file_name", "left")
        .fillna({"loaded": 0})
        .select(
            "file_name",
            "line_count",
            "empty_lines",
            "loaded",
            skipped,
            "short_lines",
            "long_lines",
            "cut_lines",
        )
    )


def delivery_diff(
    stored: DataFrame, delivered: DataFrame, spec: TableSpec = RIDERS
) -> DataFrame:
    """Return the delivered keys that are ``new`` or ``changed``, with the columns that differ.

    Stored values are first normalized as in a load: nulls become empty strings and long values are truncated.
    """
    value_columns = [column for column in spec.columns if column not in spec.key]
    normalized = [
        F.substring(F.coalesce(c, F.lit("")), 1, spec.max_length).alias(c)
        for c in value_columns
    ]
    stored_row = F.col("_stored")
    changed_columns = F.concat_ws(
        ",", *[F.when(F.col(c) != stored_row[c], c) for c in value_columns]
    )
    return (
        delivered.join(
            stored.select(*spec.key, F.struct(*normalized).alias("_stored")),
            list(spec.key),
            "left",
        )
        .filter(stored_row.isNull() | (changed_columns != ""))
        .select(
            *spec.key,
            F.when(stored_row.isNull(), "new").otherwise("changed").alias("outcome"),
            F.when(stored_row.isNotNull(), changed_columns).alias("changed_columns"),
        )
    )


def lateness_by_day(trips: DataFrame) -> DataFrame:
    """Compute the number of late-arriving trips and the maximum and p99 delivery lag in days, per trip end date."""
    ended_trips = trips.dropna(subset=["end_ts"]).withColumn(
        "end_day", truncate_to_day(F.col("end_ts"))
    )
    lags = ended_trips.withColumn(
        "lag", F.greatest(F.datediff("delivered_on", "end_day"), F.lit(0))
    )
    late_count = F.sum(F.when(F.col("lag") > 0, F.col("frequency")).otherwise(0)).alias(
        "late_trips"
    )
    stats = exact_percentiles(
        lags,
        ["end_day"],
        "lag",
        {"p99_lag": 99},
        late_count,
        F.max("lag").alias("max_lag"),
    )
    return stats.select(
        "end_day", F.col("n").alias("trips"), "late_trips", "max_lag", "p99_lag"
    )
