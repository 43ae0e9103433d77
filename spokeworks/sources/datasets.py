"""Schemas and readers for the raw input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeworks.sources.filesystem import Location

SCHEMAS = {
    "trip_records": (
        "seq bigint, bid string, uid string, origin string, start_t string, dest string, end_t string, "
        "delivered_on date"
    ),
    "user_info": "seq bigint, uid string, uname string, phone string, balance string",
    "bikes": "bid string",
    "user_updates": (
        "update_id bigint, issued_at timestamp_ntz, uid string, uname string, phone string, balance string"
    ),
    "accounts": "uid bigint, money decimal(18,2)",
    "rentals": "rent_id bigint, uid bigint, start_time timestamp_ntz, end_time timestamp_ntz",
    "file_lines": "feed string, file_name string, line_no bigint, line string",
    "roster_workbooks": "file_name string, content binary",
    "roster_cells": "file_name string, sheet_no int, row_no int, col_no int, cell string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def dataset_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the named input tables' file metadata, for change detection."""
    return " ".join(
        f"{name}@{Location(spark, f'{data_dir}/{name}.parquet').stamp()}"
        for name in names
    )
