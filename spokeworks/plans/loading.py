"""Bulk loads of headerless delimited text into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeworks.domain import BIKES, SEPARATOR, STANDARD_POLICY, TRIPS, Policy
from spokeworks.operators.inserts import insert_new_keys
from spokeworks.operators.lines import FILE_ORDER, parse_fields
from spokeworks.session import run_concurrently
from spokeworks.sources.filesystem import Location
from spokeworks.sources.tables import Table, TableSpec
from spokeworks.sources.text_files import read_lines

# Input subdirectory for each table.
FEEDS = {"user_info": "user", "record": "record", "bike": "bike"}


def build_table_specs(policy: Policy = STANDARD_POLICY) -> dict[str, TableSpec]:
    return {"user_info": policy.rider_spec, "record": TRIPS, "bike": BIKES}


def read_delimited(
    spark: SparkSession, path: str, spec: TableSpec, separator: str = SEPARATOR
) -> DataFrame:
    """Parse each non-empty line into a row with ``file_name``, ``position`` and the table's columns."""
    return parse_fields(read_lines(spark, path), spec, separator).select(
        *FILE_ORDER, *spec.columns
    )


def load_files(table: Table, path: str, separator: str = SEPARATOR) -> Table:
    """Load files into a table, skipping existing keys and keeping the first row in file order for each new key.

    The load is idempotent. If the table has a ``loaded_from`` column, it is set to the name of
    each row's source file.
    """
    rows = read_delimited(table.spark, path, table.spec, separator)
    return insert_new_keys(
        table, rows.withColumn("loaded_from", rows["file_name"]), FILE_ORDER
    )


def load_table(
    spark: SparkSession,
    path: str,
    output_dir: str,
    name: str,
    columns: Sequence[str],
    key_cols: Sequence[str] = (),
    separator: str = SEPARATOR,
) -> Table:
    """Create a table of string columns if it doesn't exist, register it in Spark's catalog, and load files into it.

    The key defaults to the first column. An existing table keeps its own columns, key and rows.
    """
    table = Table(spark, f"{output_dir}/{name}").define(TableSpec(columns, key_cols))
    return load_files(table.register(name), path, separator)


def load_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    separator: str = SEPARATOR,
    policy: Policy = STANDARD_POLICY,
) -> dict[str, Table]:
    """Create the rider, trip and bike tables if they don't exist, and load each from its feed directory.

    The rider table is created with its update rule. Loading only inserts, so the rule doesn't fire.
    Missing feeds are skipped.
    """
    if not Location(spark, input_dir).exists():
        raise FileNotFoundError(input_dir)
    specs = build_table_specs(policy)

    def load_feed(name: str) -> Table:
        table = Table(spark, f"{output_dir}/{name}").define(specs[name])
        feed_dir = f"{input_dir}/{FEEDS[name]}"
        return (
            load_files(table, feed_dir, separator)
            if Location(spark, feed_dir).exists()
            else table
        )

    return dict(zip(specs, run_concurrently(spark, load_feed, specs)))
