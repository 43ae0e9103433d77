"""A split-block Bloom filter stored as a table, so it scales with the key count and need not fit on one machine.

Each row is a block of eight words, and each key sets one bit in every word of one block. The filter is built with
an aggregation and probed with a join. It uses under two bytes per key, with a false positive rate of about 0.4%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.operators.constraints import all_of
from spokeworks.operators.joins import salted_join

KEYS_PER_BLOCK = 40

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def build_bloom_filter(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the keys in ``df``, with ``block``, its word columns and the ``blocks`` count."""
    num_keys = df.agg(F.approx_count_distinct(F.xxhash64(*key_cols))).first()[0]
    num_blocks = num_keys // KEYS_PER_BLOCK + 1
    word_aggs = [
        F.bit_or(_bit_mask(index)).alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    return (
        _with_key_hashes(df, key_cols, num_blocks)
        .groupBy("block")
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], bloom_df: DataFrame, row_id: str
) -> DataFrame:
    """Return ``row_id`` and ``maybe_stored``, which is false only for keys that are definitely not in the filter."""
    first_row = bloom_df.select("blocks").first()
    probe_df = _with_key_hashes(df, key_cols, first_row["blocks"] if first_row else 1)
    all_bits_set = all_of(
        [
            F.col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        ]
    )
    joined_df = salted_join(
        probe_df, bloom_df, ["block"], spread_by=[row_id], how="left"
    )
    return joined_df.select(
        row_id, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_stored")
    )


def _with_key_hashes(
    df: DataFrame, key_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)),
            "_bits": F.xxhash64(F.lit(1), *key_cols),
        }
    )


def _bit_mask(index: int) -> Column:
    """Return the key's single-bit mask for one word, derived from six bits of its second hash."""
    return F.expr(f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * index}) & 63))")
