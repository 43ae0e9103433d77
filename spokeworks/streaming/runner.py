"""Helpers for reading a landing directory as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spokeworks.sources.datasets import SCHEMAS


def table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files, oldest first, using the schema of the input table ``table_name``."""
    return (
        _reader(spark, files_per_batch).schema(SCHEMAS[table_name]).parquet(landing_dir)
    )


def text_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files, oldest file first, with the file metadata needed to order them."""
    lines = (
        _reader(spark, files_per_batch)
        .schema("value string")
        .text(landing_dir, lineSep="\n")
    )
    return lines.select("value", "_metadata")


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a label that is stable across replays.

    The checkpoint is stored in ``folder`` alongside the job's tables, so each job needs its own folder. ``every``
    is the trigger interval, such as ``"1 minute"``; if omitted, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, f"batch {batch_id}"))
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
