"""Many-to-one joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.session import shuffle_partitions

MAX_HOT_KEYS = 1_000
ROWS_PER_SHARD = 5_000


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most frequent keys with more than ``ROWS_PER_SHARD`` rows, up to ``MAX_HOT_KEYS``."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    return (
        key_counts.filter(F.col("_rows") > ROWS_PER_SHARD)
        .orderBy(F.desc("_rows"), *key)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(dimension, key, how)``, salting the hot keys in ``facts``.

    Rows with a hot key are distributed across shards by hashing the ``spread_by`` columns, which should vary
    within a key. The matching dimension row is replicated once per shard. Only the hot key list is broadcast,
    at most ``MAX_HOT_KEYS`` rows. Any other key fits in one shard or holds less than ``1 / MAX_HOT_KEYS`` of
    the facts, and is joined without salting.

    Finding hot keys requires a scan of the key columns. If ``facts`` is expensive to compute, pass a
    materialized DataFrame with the same keys as ``keys_from``. Salting is skipped if the dimension is small
    enough for Spark to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    key = list(key)
    if _is_auto_broadcast(dimension):
        return facts.join(dimension, key, how)
    hot_key_shards = F.least(
        F.ceil(F.col("_rows") / ROWS_PER_SHARD),
        F.lit(8 * shuffle_partitions(facts.sparkSession)),
    )
    hot_keys = F.broadcast(
        find_hot_keys(facts if keys_from is None else keys_from, key).select(
            *key, hot_key_shards.alias("_shards")
        )
    )
    shard_count = F.coalesce("_shards", F.lit(1))
    salt_hash = F.xxhash64(*spread_by)
    has_null_key = F.array_contains(
        F.array(*[F.isnull(column) for column in key]), True
    )
    salt = F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, shard_count))
    salted_facts = facts.join(hot_keys, key, "left").withColumn("_shard", salt)
    replicated_dim = dimension.join(hot_keys, key, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    return (
        salted_facts.drop("_shards")
        .join(replicated_dim.drop("_shards"), [*key, "_shard"], how)
        .drop("_shard")
    )


def _is_auto_broadcast(rows: DataFrame) -> bool:
    """The planner's own check of the estimated size against ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
