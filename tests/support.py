"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spokeworks.definitions import get_query_sql, with_shared_ctes
from spokeworks.session import build_session
from spokeworks.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a small local Spark session in a time zone with daylight saving, which must not affect results."""
    test_config = {
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    spark = build_session("spokeworks-tests", "local[4]", test_config)
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return spark


def sample_data(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given input table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def make_trip(
    bid: str,
    uid: str,
    origin: str | None,
    dest: str | None,
    start: datetime,
    seconds: int,
) -> tuple:
    """Return the six raw string fields of a trip."""
    time_format = "%Y/%m/%d-%H:%M:%S"
    return (
        bid,
        uid,
        origin,
        f"{start:{time_format}}",
        dest,
        f"{start + timedelta(seconds=seconds):{time_format}}",
    )


def make_trip_records(
    trips: Iterable[tuple], first_seq: int = 1, delivered_on: date = date(2024, 1, 1)
) -> list[tuple]:
    """Build ``trip_records`` rows from raw trip fields, assigning sequence numbers in input order."""
    return [(seq, *trip, delivered_on) for seq, trip in enumerate(trips, first_seq)]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""

    def normalize(value: object) -> object:
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:4]}\nmissing: {list(expected_counts - actual_counts)[:4]}"


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query on the input tables in ``data_dir``. The query may reference the shared CTEs."""
    return open_database(data_dir).sql(with_shared_ctes(statement)).fetchall()


def assert_matches_definition(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    actual_df = query(spark, data_dir)
    connection = open_database(data_dir)
    expected = connection.sql(get_query_sql(query))
    assert actual_df.columns == expected.columns
    assert [_type_family(dtype) for _, dtype in actual_df.dtypes] == [
        _type_family(str(dtype)) for dtype in expected.types
    ]
    assert_rows(actual_df, expected.fetchall())


def _type_family(sql_type: str) -> str:
    """Normalize a Spark or DuckDB type to a common name, ignoring size and precision."""
    name = (
        "array" if sql_type.endswith("]") else re.match("[a-z]+", sql_type.lower())[0]
    )
    return "int" if "int" in name else {"varchar": "string"}.get(name, name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def count_shuffled_bytes(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run a multi-query job and return the total shuffle bytes written.

    Metrics come from an event log written to ``log_dir``, which must not already exist.
    """
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as log_file:
        tasks = [
            json.loads(line)
            for line in log_file
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    metrics = [task["Task Metrics"] for task in tasks if "Task Metrics" in task]
    return sum(
        metric["Shuffle Write Metrics"]["Shuffle Bytes Written"] for metric in metrics
    )
