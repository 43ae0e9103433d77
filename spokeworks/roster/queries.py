"""Entry points for the roster jobs, which read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeworks.domain import read_archived_lines
from spokeworks.operators.sheets import SHEET_ROW, sheet_lines, sheet_rows
from spokeworks.roster.dormitories import (
    ROSTER_COLUMNS,
    fee_mismatches,
    occupancy,
    phone_directory,
    phone_entries,
)
from spokeworks.scratch import checkpoint
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import publish
from spokeworks.sources.workbooks import decode_workbooks


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every cell of every roster workbook as text; list the others in ``unreadable_workbooks``."""
    scan = decode_workbooks(read_dataset(spark, data_dir, "roster_workbooks"))
    publish(scan.unreadable, output_dir, "unreadable_workbooks")
    return scan.cells


def ingest_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot roster cells into rows with named columns, dropping headers and flagging rows with too many values."""
    return sheet_rows(read_dataset(spark, data_dir, "roster_cells"), ROSTER_COLUMNS)


def cells_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each spreadsheet row into one line of text."""
    return sheet_lines(read_dataset(spark, data_dir, "roster_cells"))


def roster_phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dormitory phone number for each roster entry."""
    roster = checkpoint(
        ingest_sheet_rows(spark, data_dir).select(*SHEET_ROW, "sid", "dormitory")
    )
    return phone_directory(
        roster, phone_entries(read_archived_lines(spark, data_dir, "phone"))
    )


def dormitory_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resident counts, assignment conflicts and total fees per dormitory."""
    return occupancy(ingest_sheet_rows(spark, data_dir))


def dormitory_fee_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster entries whose fee differs from their dormitory's most common fee."""
    return fee_mismatches(ingest_sheet_rows(spark, data_dir))
