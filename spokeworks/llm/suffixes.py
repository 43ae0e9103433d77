"""Remove long duplicate byte substrings using merged Burrows-Wheeler transforms (BWTs).

A single merge over the whole corpus would need one shuffle per byte of match length. Instead, the text is first
partitioned by content so that all occurrences of a substring share a bucket (see ``minimisers``). Each bucket's
shards are suffix-sorted independently. Only their BWTs are shuffled, then merged by interleave refinement.
Intervals of the merged suffix order with a long enough common prefix identify the duplicates.

As the corpus grows, more segments share a minimiser without sharing a full window. Suffix sorting is the
expensive step, so each bucket is first trimmed to the text that may contain duplicates. Hashes are used only
to prune candidates, never to confirm equality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.llm import bwt
from spokeworks.llm.corpus import compute_text_columns, unnest_columns
from spokeworks.llm.minimisers import (
    SKEW_THRESHOLD_BYTES,
    LOCATION_COLUMNS,
    REMOVAL_SCHEMA,
    SPANS_SCHEMA,
    WindowConfig,
    span_coverage_mask,
    compute_removal_columns,
    windows_to_spans,
    with_repeated_spans,
)
from spokeworks.llm.texts import Texts, changes, lengths_to_offsets, concat_ranges

SHARDS_PER_BUCKET = 4

_SEGMENTS_SCHEMA = (
    "bucket long, doc long, version long, start long, text binary, copies long"
)
_SHARD_SCHEMA = "bucket long, transform binary, strings array<struct<doc: long, version: long, start: long, copies: long>>"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, crowded_bytes: int = SKEW_THRESHOLD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    a document boundary. ``crowded_bytes`` (the skew threshold) only affects partitioning, not the result.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges) and ``kept`` (the remaining bytes, which
    may contain partial characters). Nothing is removed from null, empty or short texts. Each row is a separate
    document regardless of its ID, so duplicate rows of at least ``length`` bytes have all their text removed.
    """

    def remove_spans(texts: Texts, spans: pa.Array) -> tuple:
        units = texts.as_bytes()
        return compute_removal_columns(units, span_coverage_mask(units, spans))

    docs_with_spans = _with_repeats(docs, length, crowded_bytes)
    n_bytes, n_removed, spans, kept_bytes = compute_text_columns(
        remove_spans, REMOVAL_SCHEMA, F.col("row.text"), F.col("spans")
    ).values()
    return unnest_columns(
        docs_with_spans,
        n_bytes=n_bytes,
        n_removed=n_removed,
        spans=spans,
        kept=kept_bytes,
    )


def deduplicate_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return ``docs`` with the duplicates found by :func:`remove_repeated_bytes` removed from ``text``.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Null texts stay null.
    """

    def remove_spans(texts: Texts, spans: pa.Array) -> tuple:
        units = texts.as_bytes()
        removal_mask = span_coverage_mask(units, spans)
        is_continuation = (texts.data & 0xC0) == 0x80
        is_continuation[texts.offsets[texts.offsets < len(is_continuation)]] = False
        continuation_indices = np.flatnonzero(is_continuation)
        while len(
            split_indices := continuation_indices[
                removal_mask[continuation_indices]
                != removal_mask[continuation_indices - 1]
            ]
        ):
            removal_mask[split_indices] = removal_mask[split_indices - 1] = True
        return compute_removal_columns(units, removal_mask)

    text = F.col("row.text")
    kept_text = F.when(
        text.isNotNull(),
        compute_text_columns(remove_spans, REMOVAL_SCHEMA, text, F.col("spans"))[
            "kept"
        ].cast("string"),
    )
    docs_with_spans = _with_repeats(docs, length, SKEW_THRESHOLD_BYTES)
    return unnest_columns(
        docs_with_spans.withColumn("row", F.col("row").withField("text", kept_text))
    )


def _with_repeats(docs: DataFrame, length: int, crowded_bytes: int) -> DataFrame:
    def trim_bucket(bucket: pa.Table) -> pa.Table:
        return _trim_segments(bucket, length)

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_repeated_intervals(shards, length)

    def find_repeated_spans(segments: DataFrame) -> DataFrame:
        end = F.col("start") + F.length("text")
        duplicate_spans = segments.filter(F.col("copies") > 1).select(
            *LOCATION_COLUMNS, end.alias("end")
        )
        trimmed = segments.groupBy("bucket").applyInArrow(trim_bucket, _SEGMENTS_SCHEMA)
        sharded = trimmed.withColumn(
            "shard", F.pmod(F.xxhash64(*LOCATION_COLUMNS), F.lit(SHARDS_PER_BUCKET))
        )
        transforms = sharded.groupBy("bucket", "shard").applyInArrow(
            _transform_shard, _SHARD_SCHEMA
        )
        return (
            transforms.groupBy("bucket")
            .applyInArrow(merge_shards, SPANS_SCHEMA)
            .union(duplicate_spans)
        )

    window_config = WindowConfig(Texts.as_bytes, length, max(1, length // 4))
    return with_repeated_spans(docs, window_config, find_repeated_spans, crowded_bytes)


def _trim_segments(bucket: pa.Table, length: int) -> pa.Table:
    """Trim each segment to the range covering its candidate duplicate windows, dropping segments with none.

    A window is a candidate if another has the same hash, unless all windows with that hash are known duplicates.
    """
    units = Texts.of(bucket["text"]).as_bytes()
    window_counts = np.diff(units.offsets) - length + 1
    starts, segment_indices = concat_ranges(
        units.offsets[:-1], window_counts
    ), np.repeat(np.arange(len(window_counts)), window_counts)
    _, hash_indices, hash_counts = np.unique(
        units.hashes(length)[starts], return_inverse=True, return_counts=True
    )
    is_candidate = (
        (hash_counts > 1)
        & (
            np.bincount(hash_indices, bucket["copies"].to_numpy()[segment_indices] == 1)
            > 0
        )
    )[hash_indices]
    starts, segment_indices = starts[is_candidate], segment_indices[is_candidate]
    is_group_start = changes(segment_indices)
    segment_indices, starts, ends = (
        segment_indices[is_group_start],
        starts[is_group_start],
        starts[np.roll(is_group_start, -1)] + length,
    )
    columns = {name: bucket[name].take(segment_indices) for name in bucket.column_names}
    trimmed_starts = (
        columns["start"].to_numpy() + starts - units.offsets[segment_indices]
    )
    return pa.table(
        columns | {"start": trimmed_starts, "text": units.cut(starts, ends)}
    )


def _transform_shard(segments: pa.Table) -> pa.Table:
    symbols, order = bwt.transform(Texts.of(segments["text"]))
    metadata = (
        segments.select([*LOCATION_COLUMNS, "copies"])
        .take(order)
        .to_struct_array()
        .combine_chunks()
    )
    metadata_list = pa.ListArray.from_arrays([0, len(metadata)], metadata)
    compressed = zstandard.compress(symbols.tobytes(), level=1)
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "transform": [compressed],
            "strings": metadata_list,
        }
    )


def _find_repeated_intervals(bucket: pa.Table, length: int) -> pa.Table:
    transforms = map(zstandard.decompress, bucket["transform"].to_pylist())
    shards = bwt.ShardedBWT.of(
        [np.frombuffer(symbols, np.uint16) for symbols in transforms]
    )
    metadata = pa.Table.from_struct_array(bucket["strings"].combine_chunks().flatten())
    order, lcp = shards.interleave(length)
    row_to_segment, suffix_lengths = shards.locate()
    interval_ids = np.cumsum(lcp < length)
    occurrences = np.bincount(
        interval_ids, metadata["copies"].to_numpy()[row_to_segment[order]]
    )
    duplicate_rows = order[occurrences[interval_ids] > 1]
    duplicate_rows = duplicate_rows[suffix_lengths[duplicate_rows] >= length]
    offsets = lengths_to_offsets(np.bincount(row_to_segment) - 1)
    starts = np.sort(
        offsets[row_to_segment[duplicate_rows] + 1] - suffix_lengths[duplicate_rows]
    )
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    return windows_to_spans(
        metadata, segment_indices, starts - offsets[segment_indices], length
    )
