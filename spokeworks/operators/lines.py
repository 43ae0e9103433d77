"""Parse lines of text into fields.

The input has the columns ``file_name``, ``line`` and ``position``, where ``position`` is any sort key that
preserves the line order within a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.functions.text import drop_trailing_empty, literal_pattern
from spokeworks.sources.tables import TableSpec

FILE_ORDER = ("file_name", "position")
NULL_MARKER = "\\N"


def drop_empty(lines: DataFrame) -> DataFrame:
    """Remove null and empty lines. Whitespace-only lines are kept."""
    return lines.filter(F.col("line") != "")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Remove each file's first line. ``position`` must be a line number because it is used as a join key."""
    headers = lines.groupBy("file_name").agg(F.min("position").alias("position"))
    return lines.join(headers, list(FILE_ORDER), "left_anti")


def with_fields(lines: DataFrame, pattern: str) -> DataFrame:
    """Add a ``fields`` column by splitting each line on a regex and dropping trailing empty fields."""
    fields = F.col("fields")
    trimmed = F.when(
        F.element_at(fields, -1) == "", drop_trailing_empty(fields)
    ).otherwise(fields)
    return lines.withColumn("fields", F.split("line", pattern)).withColumn(
        "fields", trimmed
    )


def parse_fields(lines: DataFrame, spec: TableSpec, separator: str) -> DataFrame:
    """Parse headerless lines into a table's columns by position. Parsing is permissive: no line is rejected.

    Quoting is not supported. A missing field or ``\\N`` becomes an empty string, extra fields are dropped and
    long values are truncated. ``fields`` keeps the raw values, with any extras left unsplit in its last element.
    """
    raw_fields = F.split("line", literal_pattern(separator), len(spec.columns) + 1)

    def parse_field(index: int) -> Column:
        field = F.get("fields", index)
        return F.when(
            field != NULL_MARKER, F.substring(field, 1, spec.max_length)
        ).otherwise("")

    return lines.withColumn("fields", raw_fields).withColumns(
        {column: parse_field(index) for index, column in enumerate(spec.columns)}
    )
