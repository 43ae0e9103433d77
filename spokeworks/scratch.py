"""Checkpoint and materialize intermediate results so that they survive executor loss.

All data is stored under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeworks.session import is_single_process
from spokeworks.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spokeworks-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/spokeworks/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a new scratch path for trial runs."""
    return output_dir or new_folder(spark, "output")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Configure Spark to write checkpoints to the shared directory."""
    shared_dir = shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    # Spark itself reads the setting only when the application starts.
    if checkpoint_dir is None or not Location(spark, shared_dir).holds(checkpoint_dir):
        spark.sparkContext.setCheckpointDir(shared_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, deleted on application exit, and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics. Spark then broadcasts it only if
    it is under the broadcast threshold, and size estimates don't compound across iterations.
    """
    spark = rows.sparkSession
    temp_dir = Location(spark, f"{shared_folder(spark)}/spokeworks").temporary_folder()
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows, or only those matching ``where`` if given."""
    materialized_df, metrics = materialize_with_metrics(
        rows, n=F.count("*") if where is None else F.count_if(where)
    )
    return materialized_df, metrics["n"]
