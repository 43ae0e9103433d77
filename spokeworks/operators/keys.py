"""Deduplicate by key, both within a batch and against existing rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_SIEVE_ROWS = 2_000_000


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    unless_in: DataFrame | None = None,
) -> DataFrame:
    """Return the first row by ``order`` for each key, excluding keys present in ``unless_in``.

    Spark plans this ranking as a window group limit on both sides of the shuffle. Each map task therefore
    emits one row per key, so heavily duplicated keys don't cause skew.
    """
    columns, key = df.columns, list(key)
    if len(key) > 1 and isinstance(df.schema[key[0]].dataType, StringType):
        # Lead with a hash: sorting is fast when the 8-byte sort prefixes differ, and those of string IDs rarely do.
        df = df.withColumn("_key_hash", F.xxhash64(*key))
        if unless_in is not None:
            unless_in = unless_in.withColumn("_key_hash", F.xxhash64(*key))
        key = ["_key_hash", *key]
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    deduplicated = df.withColumn("_place", row_number).filter(F.col("_place") == 1)
    if unless_in is not None:
        deduplicated = deduplicated.join(unless_in.select(*key), key, "left_anti")
    return deduplicated.select(*columns)


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` during the scan to rows whose key hash is in ``batch``. False positives are possible.

    The key hashes are broadcast, so the caller must check that ``batch`` has at most ``MAX_SIEVE_ROWS`` rows.
    """
    key_hash = F.xxhash64(*key)
    return existing.join(
        F.broadcast(batch.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def build_key_prefilter(
    batch: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters rows by the keys of ``batch``, or a no-op if the batch is too large."""
    can_broadcast = batch.count() <= MAX_SIEVE_ROWS
    return lambda existing: (
        prefilter_by_keys(existing, batch, key) if can_broadcast else existing
    )
