"""Read UTF-8 text files and track line order, regardless of how Spark splits the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeworks.functions.text import strip_trailing_cr
from spokeworks.scratch import checkpoint, materialize
from spokeworks.sources.filesystem import decode_file_name


def read_lines(
    spark: SparkSession, path: str | list[str], keep_empty: bool = False
) -> DataFrame:
    """Read text files or directories into ``folder``, ``file_name``, ``position`` and ``line`` columns.

    Lines end in LF or CRLF. ``position`` is a sort key within each file and requires no shuffle, but it
    is only valid for ordering; use :func:`read_numbered_lines` for actual line numbers.
    """
    return with_line_positions(
        spark.read.text(path, lineSep="\n").select("value", "_metadata"), keep_empty
    )


def with_line_positions(scan: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Convert an unshuffled text scan with a ``_metadata`` column to the output schema of :func:`read_lines`."""
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    if not keep_empty:
        scan = scan.filter(~F.col("value").isin("", "\r"))
    return scan.select(
        decode_file_name(folder).alias("folder"),
        decode_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("position"),
        strip_trailing_cr(F.col("value")).alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession, path: str | list[str], keep_empty: bool = False
) -> DataFrame:
    """Like :func:`read_lines`, but ``position`` numbers the retained lines of each file from 1.

    A line's number is its index within its split plus the row counts of the file's earlier splits, so no file
    has to pass through a single task. The scan is checkpointed because a rescan could produce different splits.
    """
    split_keys = ["folder", "file_name", "offset"]
    lines = checkpoint(
        read_lines(spark, path, keep_empty).select(
            "folder", "file_name", "position.*", "line"
        )
    )
    file_window = Window.partitionBy("folder", "file_name").orderBy("offset")
    line_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .select(
            *split_keys,
            (F.sum("size").over(file_window) - F.col("last_row")).alias("shift"),
        )
    )
    return lines.join(materialize(line_offsets), split_keys).select(
        "folder", "file_name", (F.col("row") + F.col("shift")).alias("position"), "line"
    )
