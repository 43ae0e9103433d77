"""Remove repeated passages by counting word windows in super-k-mer partitions.

Consecutive windows that share a minimiser are shuffled to that minimiser's bucket as one packed string, as in
genomic k-mer counting (Deorowicz et al., "KMC 2", 2015). Each bucket unpacks its windows and sorts them by text,
so duplicates are adjacent, earliest first. Hashes are used only for bucketing, never to test equality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from spokeworks.llm.texts import Texts, concat_ranges


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    minimiser: int = 5,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by document ID, then by start position, so the first occurrence of a passage is kept.
    Words are split on ASCII whitespace and compared exactly. ``minimiser`` (a length in words) and
    ``crowded_bytes`` (the skew threshold) only affect partitioning, not the result.

    Adds ``n_words``, ``n_removed``, ``spans`` (the removed word ranges) and ``kept`` (the remaining words, joined
    by single spaces). Null, empty and short texts have no windows, so nothing is removed. Null IDs sort last.
    Rows with duplicate IDs are treated as separate documents, ordered by text hash; rows with the same ID and
    text are treated as one document and all get the same result.
    """

    def find_duplicate_windows(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([(name, "ascending") for name in LOCATION_COLUMNS])
        words = Texts.of(bucket["text"]).as_words()
        window_counts = np.diff(words.offsets) - window + 1
        starts = concat_ranges(words.offsets[:-1], window_counts)
        segment_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        windows = words.cut(starts, starts + window)
        # The sort is stable, so duplicate windows stay in corpus order.
        order = pc.sort_indices(windows).to_numpy()
        sorted_windows = windows.take(order)
        duplicate_indices = np.sort(
            order[1:][
                pc.equal(sorted_windows[1:], sorted_windows[:-1]).to_numpy(
                    zero_copy_only=False
                )
            ]
        )
        offsets = (starts - words.offsets[segment_indices])[duplicate_indices]
        return windows_to_spans(
            bucket, segment_indices[duplicate_indices], offsets, window
        )

    def find_repeated_spans(segments: DataFrame) -> DataFrame:
        return segments.groupBy("bucket").applyInArrow(
            find_duplicate_windows, SPANS_SCHEMA
        )

    def remove_spans(texts: Texts, spans: pa.Array) -> tuple:
        words = texts.as_words()
        return compute_removal_columns(words, span_coverage_mask(words, spans))

    window_config = WindowConfig(Texts.as_words, window, min(minimiser, window))
    docs_with_spans = with_repeated_spans(
        docs, window_config, find_repeated_spans, crowded_bytes
    )
    n_words, n_removed, spans, kept_text = compute_text_columns(
        remove_spans, REMOVAL_SCHEMA, F.col("row.text"), F.col("spans")
    ).values()
    return unnest_columns(
        docs_with_spans,
        n_words=n_words,
        n_removed=n_removed,
        spans=spans,
        kept=F.rtrim(kept_text.cast("string")),
    )
