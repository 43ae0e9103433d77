"""Read Excel workbooks into a DataFrame of cells. Each file is decoded by a single executor task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.scratch import materialize
from spokeworks.sources import xls
from spokeworks.sources.filesystem import decode_file_name

# Serialize the decoder with the tasks, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xls)

Decoder = Callable[[bytes], Iterable[xls.Cell]]

_ROWS_PER_BATCH = 50_000


class WorkbookScan(NamedTuple):
    """Decoded ``cells`` (file_name, sheet_no, row_no, col_no, cell) and ``unreadable`` files (file_name, reason)."""

    cells: DataFrame
    unreadable: DataFrame


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as ``file_name`` and ``content``. Spark returns no row for an empty file."""
    files = spark.read.format("binaryFile").load(path)
    contents = files.select(
        decode_file_name(F.col("_metadata.file_name")).alias("file_name"), "content"
    )
    # Spark packs only about 30 small files into a task, too few to amortize the Python worker overhead.
    return contents.coalesce(
        max(spark.sparkContext.defaultParallelism, contents.rdd.getNumPartitions() // 8)
    )


def decode_workbooks(
    workbooks: DataFrame, decoder: Decoder = xls.decode_xls
) -> WorkbookScan:
    """Read every non-empty cell of every sheet, decoding each workbook once.

    ``decoder`` parses a file's bytes into (sheet, row, column, text) tuples and raises ``ValueError`` on failure.
    A file that fails produces no cells and is listed in ``unreadable`` with the reason; other files are unaffected.
    """
    if workbooks.rdd.getNumPartitions() < (
        parallelism := workbooks.sparkSession.sparkContext.defaultParallelism
    ):
        # A few compressed archive files can require far more decoding work than their size suggests.
        workbooks = workbooks.repartition(parallelism, "file_name")
    cells, files = _extract_from_workbooks(
        workbooks, decoder, "col_no int", "cell string"
    )
    return WorkbookScan(cells, files.dropna())


def decode_rows(
    workbooks: DataFrame, decoder: Decoder = xls.decode_xls
) -> tuple[DataFrame, DataFrame]:
    """Return the decoded data rows and a per-file status DataFrame with a ``reason`` for any failure.

    Each sheet's header is skipped. ``fields`` contains a row's values up to its last non-empty cell.
    """

    def extract_data_rows(content: bytes) -> Iterator[tuple]:
        current_sheet = None
        for (sheet, row), cells in groupby(
            sorted(decoder(content)), lambda cell: cell[:2]
        ):
            values = {column: text for _, _, column, text in cells}
            if sheet == current_sheet:
                yield sheet, row, [
                    values.get(column, "") for column in range(max(values) + 1)
                ]
            current_sheet = sheet

    return _extract_from_workbooks(workbooks, extract_data_rows, "fields array<string>")


def _extract_from_workbooks(
    workbooks: DataFrame, extract: Callable[[bytes], Iterable], *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Apply ``extract`` to each workbook. Return its records and a status row per file, with any failure ``reason``."""
    placeholders = [-1 if column.endswith(" int") else None for column in columns]

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                try:
                    records, reason = [
                        (name, *values, None) for values in extract(bytes(content))
                    ], None
                except ValueError as error:
                    records, reason = [], str(error)
                rows += [*records, (name, -1, -1, *placeholders, reason)]
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pd.DataFrame(rows)
                    rows = []
        if rows:
            yield pd.DataFrame(rows)

    schema = ", ".join(
        ["file_name string, sheet_no int, row_no int", *columns, "reason string"]
    )
    decoded_df = materialize(
        workbooks.select("file_name", "content").mapInPandas(decode_batches, schema)
    )
    is_status = F.col("row_no") < 0
    return decoded_df.where(~is_status).drop("reason"), decoded_df.where(
        is_status
    ).select("file_name", "reason")
