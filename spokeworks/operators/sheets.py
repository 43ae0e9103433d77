"""Convert spreadsheet cells (``file_name``, ``sheet_no``, ``row_no``, ``col_no``, ``cell``) to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.functions.text import is_non_empty

SHEET = ("file_name", "sheet_no")
SHEET_ROW = (*SHEET, "row_no")


def sheet_rows(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot cells into ``columns`` by position, so that empty cells don't shift later values.

    Empty rows and each sheet's header (its first non-empty row) are dropped. Missing cells become empty
    strings, and ``rejected`` flags rows that have a value outside the named columns.
    """
    non_empty_cells = cells.filter(is_non_empty(F.col("cell")))
    col_no = F.col("col_no")
    pivot_cols = [
        F.coalesce(F.max(F.when(col_no == index, F.col("cell"))), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    is_rejected = F.bool_or(~col_no.between(0, len(columns) - 1)).alias("rejected")
    headers = non_empty_cells.groupBy(*SHEET).agg(F.min("row_no").alias("row_no"))
    return (
        non_empty_cells.groupBy(*SHEET_ROW)
        .agg(*pivot_cols, is_rejected)
        .join(headers, list(SHEET_ROW), "left_anti")
    )


def sheet_lines(cells: DataFrame) -> DataFrame:
    """Concatenate each row's non-empty cells into a ``line``, in column order and each followed by a space.

    The list collected per row is bounded by the number of columns in the sheet.
    """
    indexed_cell = F.struct("col_no", F.concat("cell", F.lit(" ")).alias("text"))
    sorted_cells = F.sort_array(
        F.collect_list(F.when(is_non_empty(F.col("cell")), indexed_cell))
    )
    return cells.groupBy(*SHEET_ROW).agg(
        F.array_join(sorted_cells["text"], "").alias("line")
    )
