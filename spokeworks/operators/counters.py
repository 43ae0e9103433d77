"""A counter that resets to zero whenever it reaches a limit.

Each reset depends on the previous one, so a window function cannot compute them. However, the counter has
only ``limit`` possible values at the start of a slice. Each slice of a long history therefore computes its
final state for all of them, in parallel. Composing these small transition tables gives each slice its actual
initial state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeworks.operators.ordered import SLICE, SlicedHistories

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# State carried between rows: the counter value, the reset count, and the rows since the last reset.
_STATE = ("_counter", "_restarts", "_since")


def limit_crossings(
    histories: SlicedHistories, amount_col: str, limit: int
) -> DataFrame:
    """Return the rows where a key's running total of ``amount_col`` reaches ``limit`` and resets.

    Amounts must be non-negative integers. Any excess over the limit is discarded. Adds ``crossing_no``
    (1-based), ``reached`` (the counter before the reset) and ``row_count`` (the rows since the previous
    crossing, including the current row).
    """
    if limit < 1:
        raise ValueError("the limit must be positive")
    (key,) = histories.key
    columns = histories.rows.columns

    def find_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key, prev_state = None, None
        for batch in batches:
            prefix_sums, starts, ends = _prefix_sums_and_bounds(batch, key, amount_col)
            state = np.stack([batch[name].to_numpy()[starts] for name in _STATE])
            if batch[key][0].as_py() == prev_key:
                state[:, 0] = prev_state
            indices, *metrics = np.concatenate(
                list(_advance_counters(prefix_sums, starts, ends, state, limit)), axis=1
            )
            prev_key = batch[key][-1].as_py()
            prev_state = state[:, -1]
            crossings = batch.select(columns).take(indices)
            yield pa.record_batch(
                [*crossings.columns, *metrics],
                [*columns, "crossing_no", "reached", "row_count"],
            )

    # Safe to broadcast: at most two rows per slice, and no more slices than shuffle partitions.
    initial_states = F.broadcast(_entry_states(histories, amount_col, limit))
    metrics_schema = StructType.fromDDL(
        "crossing_no bigint, reached bigint, row_count bigint"
    )
    return (
        histories.by_slice()
        .join(initial_states, [SLICE, key], "left")
        .fillna(0, list(_STATE))
        .sortWithinPartitions(key, *histories.order)
        .mapInArrow(
            find_crossings,
            StructType([*histories.rows.schema.toNullable(), *metrics_schema]),
        )
    )


def _entry_states(histories: SlicedHistories, amount_col: str, limit: int) -> DataFrame:
    """Compute the initial state of each slice's first and last key. All other keys start from zero."""
    (key,) = histories.key
    key_ddl = (
        f"{SLICE} int, `{key}` {histories.sliced.schema[key].dataType.simpleString()}"
    )

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transitions = {}
        for batch in batches:
            prefix_sums, starts, ends = _prefix_sums_and_bounds(batch, key, amount_col)
            for start, end in sorted({(starts[0], ends[0]), (starts[-1], ends[-1])}):
                if (key_value := batch[key][start].as_py()) not in transitions:
                    if len(transitions) == 2:
                        transitions.popitem()
                    transitions[key_value] = batch.select([SLICE, key]).take(
                        [start]
                    ), np.outer([1, 0, 0], np.arange(limit))
                for _ in _advance_counters(
                    prefix_sums,
                    np.full(limit, start),
                    np.full(limit, end),
                    transitions[key_value][1],
                    limit,
                ):
                    pass
        for key_row, state in transitions.values():
            yield pa.record_batch(
                [*key_row.columns, *[[values] for values in state]],
                [SLICE, key, *_STATE],
            )

    def compose_transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        counter = 0
        resets = 0
        rows_since_reset = 0
        for batch in batches:
            initial_states = []
            for (
                slice_no,
                key_value,
                end_counters,
                slice_resets,
                trailing_rows,
            ) in batch.itertuples(index=False):
                if key_value != current_key:
                    current_key = key_value
                    counter = 0
                    resets = 0
                    rows_since_reset = 0
                initial_states.append(
                    (slice_no, key_value, counter, resets, rows_since_reset)
                )
                rows_since_reset = trailing_rows[counter] + (
                    0 if slice_resets[counter] else rows_since_reset
                )
                counter, resets = end_counters[counter], resets + slice_resets[counter]
            yield pd.DataFrame(initial_states)

    return (
        histories.by_slice()
        .select(SLICE, key, *histories.order, amount_col)
        .sortWithinPartitions(key, *histories.order)
        .mapInArrow(
            compute_transitions,
            ", ".join([key_ddl, *[f"{name} array<bigint>" for name in _STATE]]),
        )
        .repartition(key)
        .sortWithinPartitions(key, SLICE)
        .mapInPandas(
            compose_transitions,
            ", ".join([key_ddl, *[f"{name} bigint" for name in _STATE]]),
        )
    )


def _prefix_sums_and_bounds(
    batch: pa.RecordBatch, key: str, amount_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prefix sums of ``amount_col`` and each key's start and end offsets in a sorted batch."""
    key_codes = batch[key].dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.diff(key_codes, prepend=-1))
    prefix_sums = np.concatenate(
        [[0], np.cumsum(batch[amount_col].to_numpy(), dtype=np.int64)]
    )
    return prefix_sums, starts, np.append(starts[1:], len(key_codes))


def _advance_counters(
    prefix_sums: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    state: np.ndarray,
    limit: int,
) -> Iterator[np.ndarray]:
    """Advance a vector of counters, each over its own row range, one crossing at a time.

    Yields (row index, crossing number, counter value, row count) per step and updates ``state`` in place.
    """
    counter, resets, rows_since_reset = state
    sum_at_reset = prefix_sums[starts] - counter
    reset_offset = starts - rows_since_reset
    active = np.arange(len(starts))
    while len(active):
        offsets = np.searchsorted(prefix_sums, sum_at_reset[active] + limit)
        in_range = offsets <= ends[active]
        active = active[in_range]
        offsets = offsets[in_range]
        resets[active] += 1
        yield np.stack(
            [
                offsets - 1,
                resets[active],
                prefix_sums[offsets] - sum_at_reset[active],
                offsets - reset_offset[active],
            ]
        )
        sum_at_reset[active], reset_offset[active] = prefix_sums[offsets], offsets
    counter[:], rows_since_reset[:] = (
        prefix_sums[ends] - sum_at_reset,
        ends - reset_offset,
    )
