"""File-level atomic imports of text files and workbooks that have a header row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import SEPARATOR
from spokeworks.operators.constraints import is_sound
from spokeworks.operators.inserts import get_candidate_keys
from spokeworks.operators.joins import salted_join
from spokeworks.operators.lines import drop_empty, drop_headers, with_fields
from spokeworks.scratch import materialize, materialize_with_count
from spokeworks.session import run_concurrently
from spokeworks.sources.filesystem import list_files
from spokeworks.sources.tables import Table
from spokeworks.sources.text_files import read_numbered_lines
from spokeworks.sources.workbooks import decode_rows, read_workbooks

FILE_TYPES = ("workbook", "text")
DIGEST = "file_digest"
ACCEPTED = "accepted"


class Ingested(NamedTuple):
    """``rows``: every data row with its position, ``field_count`` and a ``rejected`` flag for an invalid count.

    ``files``: every ``file_name``, with a ``reason`` if it couldn't be read.
    """

    rows: DataFrame
    files: DataFrame


class ImportResult(NamedTuple):
    table: Table
    rejected: Table
    files: Table


def IngestResult(
    spark: SparkSession,
    file_type: str,
    path: str,
    columns: Sequence[str],
    separator: str = SEPARATOR,
) -> Ingested:
    """Parse a file or directory of either file type into named columns, dropping blank rows and headers.

    Text lines are split on the ``separator`` regex and must have exactly one field per column; the raw text is
    kept as ``line``. Worksheet rows may have empty cells, but no values beyond the last column.
    """
    if file_type not in FILE_TYPES:
        raise ValueError(f"the file type is {file_type!r}, not one of {FILE_TYPES}")
    field_count = F.size("fields")
    files = list_files(spark, path)
    field_exprs = {name: F.get("fields", index) for index, name in enumerate(columns)}
    if file_type == "workbook":
        rows, decoded_files = decode_rows(read_workbooks(spark, path))
        field_exprs, is_rejected = {
            name: F.coalesce(value, F.lit("")) for name, value in field_exprs.items()
        }, field_count > len(columns)
        files = (
            files.join(decoded_files, "file_name", "left_anti")
            .fillna({"reason": "empty file"})
            .union(decoded_files)
        )
    else:
        lines = drop_headers(
            drop_empty(read_numbered_lines(spark, path, keep_empty=True))
        )
        rows = materialize(
            with_fields(
                lines.selectExpr("file_name", "position AS line_no", "line"), separator
            )
        )
        is_rejected = field_count != len(columns)
    rows = rows.withColumns(
        field_exprs | {"field_count": field_count, "rejected": is_rejected}
    ).drop("fields")
    return Ingested(
        rows, files.groupBy("file_name").agg(F.max("reason").alias("reason"))
    )


def import_files(
    spark: SparkSession,
    file_type: str,
    path: str,
    table_path: str,
    columns: Sequence[str],
    separator: str = SEPARATOR,
) -> ImportResult:
    """Append the rows of all valid files to a table, with their source position and file digest.

    ``<table>_files`` records each file's ``data_rows`` and its ``outcome``, the first of these that applies:
    ``unreadable``, ``field_count``, ``too_long``, ``already_imported``, ``repeated_key``, ``key_exists`` and
    ``accepted``. ``<table>_rejected`` lists the invalid rows and unreadable files with the ``reason``.

    Length and key constraints are checked if the table defines them. Files take precedence in name order, so the
    first accepted file containing a key supplies it. Files are identified by both name and content: a directory
    can be re-imported once its rejected files are fixed, and a new file may reuse an old name.
    """
    rows, files = IngestResult(spark, file_type, path, columns, separator)
    table = Table(spark, table_path)
    position_cols = ["sheet_no", "row_no"] if file_type == "workbook" else ["line_no"]
    if table.spec and (
        missing_cols := [name for name in table.spec.columns if name not in columns]
    ):
        raise ValueError(f"{table.path} needs the columns {missing_cols}")
    row_error = F.when(F.col("rejected"), "field_count")
    rows = rows.withColumn(
        "fault",
        row_error.when(~is_sound(table.spec), "too_long") if table.spec else row_error,
    )
    output_cols = ["file_name", *position_cols, *columns]
    if table.exists:
        column_types = dict(rows.select(*output_cols).dtypes) | {DIGEST: "string"}
        if new_cols := {
            name: column_types[name]
            for name in column_types
            if name not in (*table.schema.names, *columns)
        }:
            table.add_columns(new_cols)

    def get_file_rows(selected_files: DataFrame) -> DataFrame:
        return salted_join(
            rows,
            selected_files.select("file_name", DIGEST),
            ["file_name"],
            spread_by=position_cols,
        )

    files = materialize(
        _validate_files(rows, files, table, F.xxhash64(*position_cols, *columns))
    )
    field_count_message = F.format_string(
        f"%d fields instead of {len(columns)}", "field_count"
    )
    if file_type == "workbook":
        field_count_message = F.lit(f"more than {len(columns)} columns")
    reason = F.when(F.col("rejected"), field_count_message).otherwise(
        "a value is too long"
    )
    report_cols = [
        "file_name",
        *position_cols,
        *(["line"] if file_type == "text" else []),
    ]
    rejected_rows = rows.filter(F.col("fault").isNotNull()).select(
        *report_cols, reason.alias("reason")
    )
    if table.spec:
        conflicts = _find_key_conflicts(
            get_file_rows(files.filter(F.isnull("outcome"))), table, position_cols
        ).select(*report_cols, "clash")
        rejected_rows = rejected_rows.union(conflicts := materialize(conflicts))
        files = files.join(
            conflicts.groupBy("file_name").agg(F.max("clash").alias("clash")),
            "file_name",
            "left",
        )
        files = files.withColumn("outcome", F.coalesce("outcome", "clash"))
    files = files.fillna({"outcome": ACCEPTED})
    writes = [
        lambda: table.append(
            get_file_rows(files.filter(F.col("outcome") == ACCEPTED)).select(
                *output_cols, DIGEST
            )
        ),
        lambda: Table(spark, f"{table.path}_rejected").replace(
            rejected_rows.unionByName(
                files.select("file_name", "reason").dropna(), allowMissingColumns=True
            )
        ),
        lambda: Table(spark, f"{table.path}_files").replace(
            files.select("file_name", DIGEST, "data_rows", "outcome")
        ),
    ]
    return ImportResult(*run_concurrently(spark, lambda write: write(), writes))


def import_report(result: ImportResult) -> DataFrame:
    """Return each file's ``data_rows``, ``outcome`` and row count in the target table (``stored_rows``)."""
    stored_counts = (
        result.table.read()
        .groupBy("file_name", DIGEST)
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        result.files.read()
        .join(stored_counts, ["file_name", DIGEST], "left")
        .fillna({"stored_rows": 0})
        .drop(DIGEST)
    )


def _validate_files(
    rows: DataFrame, files: DataFrame, table: Table, row_hash: Column
) -> DataFrame:
    """Add each file's digest, ``data_rows`` and the ``outcome`` of all checks except the key checks."""
    digest = F.sum(row_hash.cast("decimal(38,0)")).cast("string").alias(DIGEST)
    file_stats = rows.groupBy("file_name").agg(
        digest, F.count("*").alias("data_rows"), F.min("fault").alias("fault")
    )
    files = files.join(file_stats, "file_name", "left")
    is_readable = F.isnull("reason")
    outcomes = [F.when(~is_readable, "unreadable"), F.col("fault")]
    if table.exists:
        imported_files = (
            table.read()
            .select("file_name", DIGEST, F.lit("already_imported").alias("known"))
            .distinct()
        )
        files = files.join(imported_files, ["file_name", DIGEST], "left")
        outcomes = [*outcomes, F.col("known")]
    data_rows = F.when(is_readable, F.zeroifnull("data_rows"))
    return files.withColumns({"data_rows": data_rows, "outcome": F.coalesce(*outcomes)})


def _find_key_conflicts(
    rows: DataFrame, table: Table, position_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key causes their file to be rejected, with the conflict type in ``clash``."""
    key_cols = list(table.spec.key)
    existing_keys = get_candidate_keys(table, rows).withColumn("_stored", F.lit(True))
    conflict_type = (
        F.when(F.col("_rows") > 1, "repeated_key")
        .when(F.col("_stored"), "key_exists")
        .alias("clash")
    )
    file_keys = materialize(
        rows.groupBy("file_name", *key_cols).agg(F.count("*").alias("_rows"))
    )
    file_keys = materialize(
        salted_join(file_keys, existing_keys, key_cols, ["file_name"], "left").select(
            "file_name", *key_cols, conflict_type
        )
    )
    conflicts = file_keys.dropna(subset=["clash"])
    conflicts = conflicts.union(
        _find_cross_file_conflicts(
            _exclude_files(file_keys, conflicts, key_cols), key_cols
        ).fillna({"clash": "key_exists"})
    )
    return salted_join(
        rows, conflicts, ["file_name", *key_cols], spread_by=position_cols
    )


def _find_cross_file_conflicts(file_keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the (file, key) pairs whose key also appears in an earlier accepted file.

    A file is accepted if it is the earliest pending file for all of its keys. Files that conflict with it are
    rejected, which may resolve conflicts on other keys. Each iteration therefore resolves many files at once, and
    only keys shared by multiple files carry over to the next.
    """
    conflicts = file_keys.limit(0)
    while True:
        key_stats = file_keys.groupBy(*key_cols).agg(
            F.min("file_name").alias("_first"), F.count("*").alias("_files")
        )
        shared_keys, shared_count = materialize_with_count(
            salted_join(
                file_keys, key_stats.filter("_files > 1"), key_cols, ["file_name"]
            )
        )
        if not shared_count:
            return conflicts
        duplicates = shared_keys.filter(F.col("file_name") != F.col("_first"))
        blocked_files = duplicates.select(F.col("file_name").alias("_first")).distinct()
        new_conflicts = salted_join(
            duplicates,
            blocked_files,
            ["_first"],
            spread_by=["file_name", *key_cols],
            how="left_anti",
        )
        new_conflicts = materialize(new_conflicts.select(*conflicts.columns))
        conflicts, file_keys = conflicts.union(new_conflicts), _exclude_files(
            shared_keys, new_conflicts, key_cols
        ).select(*conflicts.columns)


def _exclude_files(
    file_keys: DataFrame, excluded: DataFrame, key_cols: list[str]
) -> DataFrame:
    return salted_join(
        file_keys,
        excluded.select("file_name").distinct(),
        ["file_name"],
        spread_by=key_cols,
        how="left_anti",
    )
