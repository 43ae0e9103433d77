"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spokeworks.llm.texts import Texts
from spokeworks.network.components import connected_components
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize
from spokeworks.session import settings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def compute_text_columns(
    compute_fn: Callable[..., Sequence],
    schema: str,
    text_col: Column | None = None,
    *extra_cols: Column,
) -> dict[str, Column]:
    """Apply ``compute_fn`` in an Arrow UDF and return the result columns by name.

    ``compute_fn`` takes a block of texts and the matching ``extra_cols`` values, and returns one array per
    field in ``schema``.
    """
    struct_type = StructType.fromDDL(schema)
    names = struct_type.names
    arrow_type = to_arrow_type(struct_type)

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        outputs = [
            compute_fn(block, *[column[rows] for column in columns])
            for rows, block in Texts.of(texts).blocks()
        ]
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, names).cast(arrow_type)
                for arrays in outputs
            ]
        )

    text_bytes = (F.col("text") if text_col is None else text_col).cast("binary")
    results = F.arrow_udf(process_batch, struct_type)(text_bytes, *extra_cols)
    return {name: results[name] for name in names}


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()],
    )


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any input column with the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {name: F.col("row")[name] for name in names} | result_cols
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each job. Use it when results are materialized."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def uniform(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample_bottom_k(
    rows: DataFrame, sample_key: Column, k: int, approx_count: int
) -> DataFrame:
    """Return the ``k`` rows with the lowest uniform ``sample_key``, out of roughly ``approx_count`` rows.

    Rows are pre-filtered, as otherwise every task would send ``k`` rows to the task that does the final sort.
    """
    return (
        rows.where(sample_key * approx_count < 2 * k + 50).orderBy(sample_key).limit(k)
    )


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label``, between 0 and 1, for each ``doc_id``. Null ids and labels are dropped."""
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_ids: int, *extra_cols: str
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and a pseudo-random ``draw`` for up to ``max_ids`` labelled ids.

    Only the sampled labels are broadcast, so no text is shuffled. Sampling depends only on the ids.
    """
    approx_count = (
        labels.dropna(subset=["label"])
        .agg(F.approx_count_distinct("doc_id"))
        .first()[0]
    )
    sampled_labels = sample_bottom_k(
        aggregate_labels(labels), uniform("doc_id"), max_ids, approx_count
    )
    sampled_docs = docs.select("doc_id", "text", *extra_cols).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.withColumn("draw", F.xxhash64("text", "doc_id"))


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the minimum ``first_id`` in its connected component.

    ``nodes`` has columns (node, first_id) and ``links`` has columns (a, b).
    """
    node_groups = nodes.select("node", "first_id").join(
        connected_components(links), "node", "left"
    )
    members = materialize(node_groups.withColumn("group", F.coalesce("group", "node")))
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(members, component_ids, ["group"], spread_by=["node"]).select(
        "node", "component_id"
    )
