"""Co-locate identical text windows without shuffling every window.

A window's *minimiser* is the minimum hash of its short substrings. Identical windows share a minimiser, and
adjacent windows usually do too, so a text can be split into *segments*: runs of windows with the same minimiser.
Each segment is shuffled as one string to its minimiser's bucket, along with every other occurrence of its windows.

Three steps keep the buckets small and balanced without missing any duplicates:

- Minimisers are counted first. A segment whose minimiser occurs only once in the corpus is not shuffled.
- Identical segments are deduplicated into one row with their count and first location.
- Segments with a skewed minimiser are split again using longer substrings. Eventually the substring is the whole
  window, at which point each minimiser has only one distinct segment.

A *location* consists of ``doc``, ``version`` and ``start``. The version is a hash of the text that distinguishes
rows with the same id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.llm.corpus import nest_columns, shuffle_cleanup
from spokeworks.llm.texts import (
    Texts,
    Units,
    changes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BUCKET_BYTES = 1 << 19
SKEW_THRESHOLD_BYTES = 1 << 18
NARROWING = 12
# Sized so that one step's hashes fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 15

LOCATION_COLUMNS = ["doc", "version", "start"]
SPANS_SCHEMA = "doc long, version long, start long, end long"
REMOVAL_SCHEMA = "size long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class WindowConfig:
    """Settings for windows of ``length`` bytes or words, with minimisers over substrings of ``anchor`` units."""

    units: Callable[[Texts], Units]
    length: int
    anchor: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.length:
            raise ValueError(
                "a minimiser needs at least one unit and must fit into the window"
            )

    def narrowed(self) -> WindowConfig:
        """Return a copy with a longer ``anchor``, leaving fewer candidate substrings per window."""
        return replace(
            self,
            anchor=self.length
            + 1
            - max(1, (self.length - self.anchor + 1) // NARROWING),
        )

    def segments(
        self, units: Units
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, end and minimiser, and whether the minimiser repeats within it."""
        chunks = [
            self._minimisers(units, first)
            for first in range(0, len(units) + 1, WINDOWS_PER_STEP)
        ]
        run_starts, minimisers, minimiser_positions = map(np.concatenate, zip(*chunks))
        start_limits = np.maximum(
            units.offsets[1:] - self.length + 1, units.offsets[:-1]
        )
        boundaries = np.union1d(
            run_starts[changes(minimisers)], np.append(units.offsets, start_limits)
        )
        in_bounds = (
            boundaries[:-1]
            < start_limits[np.searchsorted(units.offsets, boundaries[:-1], "right") - 1]
        )
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        # Runs are unbounded in periodic text, so split long runs into fixed-size parts.
        max_run_length = 2 * self.length
        part_counts = -((starts - stops) // max_run_length)
        starts = np.repeat(starts, part_counts) + max_run_length * concat_ranges(
            np.zeros_like(part_counts), part_counts
        )
        stops = np.minimum(np.repeat(stops, part_counts), starts + max_run_length)
        has_repeat = np.searchsorted(minimiser_positions, stops - 1) > np.searchsorted(
            minimiser_positions, starts
        )
        return (
            starts,
            stops + self.length - 1,
            minimisers[np.searchsorted(run_starts, starts, "right") - 1],
            has_repeat,
        )

    def _minimisers(
        self, units: Units, first: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one step's run starts, run minimisers, and positions of windows that start with their minimiser."""
        hashes = (
            units.part(first, first + WINDOWS_PER_STEP + self.length - 1)
            .hashes(self.anchor)
            .view(np.int64)
        )
        minimisers = _sliding_minimum(hashes, self.length - self.anchor + 1)
        run_starts = np.flatnonzero(changes(minimisers))
        return (
            first + run_starts,
            minimisers[run_starts],
            first + np.flatnonzero(hashes[: len(minimisers)] == minimisers),
        )


def with_repeated_spans(
    docs: DataFrame,
    config: WindowConfig,
    search: Callable[[DataFrame], DataFrame],
    crowded_bytes: int,
) -> DataFrame:
    """Nest the rows of ``docs`` and add ``spans``: unordered, overlapping ranges of repeated units, or null if none.

    Among identical segments, all but the first are marked as repeated in full. The first is passed to ``search``,
    which takes ``bucket``, the location columns, ``text`` and ``copies``, and returns the ranges to mark as
    ``SPANS_SCHEMA`` rows.
    """
    doc_id = F.col("doc_id").cast("long")
    nested_df = nest_columns(
        docs,
        doc=F.coalesce(doc_id, F.lit(2**63 - 1)),
        version=F.xxhash64("text", doc_id),
    )
    text = F.col("row.text").cast("binary").alias("text")
    one = F.lit(1).cast("long")
    pending_df = nested_df.select(
        "doc", "version", (one - 1).alias("start"), text, one.alias("copies")
    )
    span_dfs = []
    with shuffle_cleanup(docs.sparkSession):
        while pending_df is not None:
            segments = materialize(_find_candidate_segments(pending_df, config))
            distinct_df, metrics = materialize_with_metrics(
                segments.groupBy("minimiser", "text")
                .agg(
                    F.min(F.struct(*LOCATION_COLUMNS, "end")).alias("first"),
                    F.sum("copies").alias("copies"),
                )
                .select("minimiser", "first.*", "text", "copies"),
                size=F.sum(F.length("text")),
            )
            non_skewed_df, pending_df = _split_skewed_segments(
                distinct_df, config, crowded_bytes
            )
            bucket = F.pmod(
                F.xxhash64("minimiser"),
                F.lit((metrics["size"] or 0) // BUCKET_BYTES + 1),
            )
            matches_df = materialize(
                search(
                    non_skewed_df.select(
                        bucket.alias("bucket"), *LOCATION_COLUMNS, "text", "copies"
                    )
                )
            )
            span_dfs += [
                _serialize_spans(matches_df, 0),
                _serialize_spans(segments, config.anchor),
                _serialize_spans(distinct_df, config.anchor, True),
            ]
            config = config.narrowed()
        all_spans, first_spans = (
            F.collect_list(F.when(F.col("is_first") == flag, F.col("span")))
            for flag in (False, True)
        )
        by_document = reduce(DataFrame.union, span_dfs).groupBy("doc", "version")
        spans = materialize(
            by_document.agg(
                F.transform(F.array_except(all_spans, first_spans), _parse_span).alias(
                    "spans"
                )
            )
        )
    return nested_df.join(spans, ["doc", "version"], "left")


def windows_to_spans(
    locations: pa.Table, segment_indices: np.ndarray, offsets: np.ndarray, length: int
) -> pa.Table:
    """Merge runs of consecutive windows into ``SPANS_SCHEMA`` rows.

    Windows must be in order, each given by its segment's row in ``locations`` and its offset in that segment.
    """
    is_run_start = changes(segment_indices) | changes(offsets - np.arange(len(offsets)))
    run_locations = locations.select(LOCATION_COLUMNS).take(
        segment_indices[is_run_start]
    )
    base = run_locations["start"].to_numpy()
    starts = base + offsets[is_run_start]
    ends = base + offsets[np.roll(is_run_start, -1)] + length
    return pa.table(
        {
            "doc": run_locations["doc"],
            "version": run_locations["version"],
            "start": starts,
            "end": ends,
        }
    )


def span_coverage_mask(units: Units, spans: pa.Array) -> np.ndarray:
    """Return a mask of the units covered by any span, given a list of spans per text."""
    base = np.repeat(units.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    covered = np.zeros(len(units), bool)
    flat_spans = spans.flatten()
    for start, end in zip(
        *[
            (base + flat_spans.field(name).to_numpy()).tolist()
            for name in ("start", "end")
        ]
    ):
        covered[start:end] = True
    return covered


def compute_removal_columns(units: Units, removed: np.ndarray) -> tuple:
    """Return ``REMOVAL_SCHEMA`` columns: each text's unit count, removed count, merged spans and remaining bytes."""
    boundaries = np.union1d(np.flatnonzero(changes(removed)), units.offsets)
    is_removed = removed[boundaries[:-1]]
    run_offsets = np.searchsorted(boundaries, units.offsets)
    run_bytes = np.diff(units.bounds[boundaries])
    base = units.offsets[offsets_to_parent_indices(run_offsets)]
    spans = pa.StructArray.from_arrays(
        [(boundaries[:-1] - base)[is_removed], (boundaries[1:] - base)[is_removed]],
        ["start", "end"],
    )
    return (
        np.diff(units.offsets),
        np.diff(lengths_to_offsets(np.diff(boundaries) * is_removed)[run_offsets]),
        pa.ListArray.from_arrays(lengths_to_offsets(is_removed)[run_offsets], spans),
        Texts(
            units.data[np.repeat(~is_removed, run_bytes)],
            lengths_to_offsets(run_bytes * ~is_removed)[run_offsets],
        ).to_arrow(),
    )


def _serialize_spans(
    spans: DataFrame, anchor: int, is_first: bool = False
) -> DataFrame:
    """Serialize each range to a ``span`` string, since ``array_except`` takes quadratic time on structs.

    Including ``anchor`` distinguishes identical ranges from different segmentation passes.
    """
    span = F.concat_ws(" ", "start", "end", F.lit(anchor))
    return spans.select(
        "doc", "version", span.alias("span"), F.lit(is_first).alias("is_first")
    )


def _parse_span(span: Column) -> Column:
    fields = F.split(span, " ").cast("array<long>")
    return F.struct(fields[0].alias("start"), fields[1].alias("end"))


def _find_candidate_segments(strings: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the location, ``end``, ``minimiser``, ``text`` and ``copies`` of segments with a non-unique minimiser."""

    def iter_segmented_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).blocks():
                units = config.units(texts)
                starts, ends, minimisers, has_repeat = config.segments(units)
                text_indices = np.searchsorted(units.offsets, starts, "right") - 1
                yield batch[
                    rows
                ], units, text_indices, starts, ends, minimisers, has_repeat

    def count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (
            block,
            units,
            text_indices,
            starts,
            _,
            minimisers,
            has_repeat,
        ) in iter_segmented_blocks(batches):
            value_columns = [
                starts - units.offsets[text_indices],
                minimisers,
                block["copies"].to_numpy()[text_indices] + has_repeat,
            ]
            locations = block.select(LOCATION_COLUMNS).take(text_indices).columns
            yield pa.record_batch(
                [*locations, *value_columns],
                [*LOCATION_COLUMNS, "offset", "minimiser", "seen"],
            )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (
            block,
            units,
            text_indices,
            starts,
            ends,
            minimisers,
            _,
        ) in iter_segmented_blocks(batches):
            base = np.repeat(
                units.offsets[:-1],
                block["lone"].value_lengths().fill_null(0).to_numpy(),
            )
            is_candidate = ~np.isin(starts, base + block["lone"].flatten().to_numpy())
            text_indices = text_indices[is_candidate]
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            doc, version, start, copies = (
                block.select([*LOCATION_COLUMNS, "copies"]).take(text_indices).columns
            )
            shift = start.to_numpy() - units.offsets[text_indices]
            columns = [
                doc,
                version,
                starts + shift,
                ends + shift,
                minimisers[is_candidate],
                units.cut(starts, ends),
                copies,
            ]
            yield pa.record_batch(
                columns, [*LOCATION_COLUMNS, "end", "minimiser", "text", "copies"]
            )

    # Join back the minimisers that occur once, rather than the repeated ones, to avoid a skewed join key.
    singletons_df = (
        strings.mapInArrow(
            count_minimisers,
            "doc long, version long, start long, offset long, minimiser long, seen long",
        )
        .groupBy("minimiser")
        .agg(
            F.sum("seen").alias("seen"),
            *[F.min(name).alias(name) for name in (*LOCATION_COLUMNS, "offset")],
        )
        .filter(F.col("seen") == 1)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.collect_list(F.col("offset").cast("int")).alias("lone"))
    )
    return strings.join(singletons_df, LOCATION_COLUMNS, "left").mapInArrow(
        extract_candidates, f"{SPANS_SCHEMA}, minimiser long, text binary, copies long"
    )


def _split_skewed_segments(
    segments: DataFrame, config: WindowConfig, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed segments and those whose minimiser totals more than ``max_bytes`` (``None`` if none)."""
    if config.anchor == config.length:
        return segments, None
    sizes = segments.groupBy("minimiser").agg(F.sum(F.length("text")).alias("size"))
    skewed_keys, num_skewed = materialize_with_count(
        sizes.filter(F.col("size") > max_bytes).select("minimiser")
    )
    if not num_skewed:
        return segments, None
    non_skewed_df, skewed_df = (
        salted_join(segments, skewed_keys, ["minimiser"], LOCATION_COLUMNS, how)
        for how in ("left_anti", "left_semi")
    )
    return non_skewed_df, skewed_df.drop("minimiser", "end")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    buffer = np.empty_like(values)
    next_buffer = np.empty_like(values)
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(
            values[:-step], values[step:], out=buffer[: len(values[step:])]
        )
        current_width, buffer, next_buffer = current_width + step, next_buffer, buffer
    return values
