"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting their suffixes.

A BWT lists the symbol preceding each suffix, in sorted suffix order. The merge follows Holt and McMillan
("Merging of multi-string BWTs with applications", 2014). It computes longest common prefixes (LCP) and skips
resolved blocks as in Egidi and Manzini ("Lightweight BWT and LCP merging via the Gap algorithm", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spokeworks.llm.texts import Texts, changes

# Symbol 0 pads the end of a shard, END_MARKER terminates each string, and byte b is encoded as b + 2.
END_MARKER = 1
_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 7


def transform(strings: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and the string index of each of its leading rows (the empty suffixes)."""
    symbols = np.insert(
        strings.data.astype(np.uint16) + 2, strings.offsets[1:], END_MARKER
    )
    suffix_array = _build_suffix_array(symbols)
    return symbols[suffix_array - 1], np.searchsorted(
        np.flatnonzero(symbols == END_MARKER), suffix_array[: len(strings)]
    )


@dataclass(frozen=True)
class ShardedBWT:
    """The concatenated BWT rows of several shards.

    ``first`` is the first symbol of each row's suffix (the F column), and ``before`` is the preceding symbol
    (the L column). ``back`` is the LF mapping, which points to the row of the suffix that is one symbol longer.
    """

    before: np.ndarray
    first: np.ndarray
    back: np.ndarray

    @classmethod
    def of(cls, transforms: Sequence[np.ndarray]) -> ShardedBWT:
        last_column = np.concatenate(transforms)
        first_column = np.empty_like(last_column)
        lf_mapping = np.empty(len(last_column), np.int64)
        offset = 0
        for shard in transforms:
            lf_mapping[offset + np.argsort(shard, kind="stable")] = np.arange(
                offset, offset + len(shard)
            )
            offset += len(shard)
        first_column[lf_mapping] = last_column
        return cls(last_column, first_column, lf_mapping)

    def interleave(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices sorted by their first ``depth`` symbols, and the LCP array capped at ``depth``.

        Rows with the same prefix so far form a block. Each pass applies the LF mapping to the rows in their current
        order, which sorts the longer suffixes by one more symbol. A block can split only if the block it is
        mapped from has just split, so all other rows are skipped.
        """
        order = np.argsort(self.first, kind="stable")
        is_start = changes(self.first[order]) | (self.first[order] == END_MARKER)
        lcp = np.where(is_start, 0, depth)
        rows = order.copy()
        block_ids = _forward_fill(is_start, np.arange(len(order)))
        block_by_row = np.empty_like(order)
        block_by_row[rows] = block_ids
        for prefix_length in range(1, depth):
            symbols = self.before[rows]
            symbol_order = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == END_MARKER) :
            ]
            rows = self.back[rows[symbol_order]]
            block_starts = block_by_row[rows]
            is_start = changes(block_starts)
            is_split = changes(block_ids[symbol_order]) & ~is_start
            if not is_split.any():
                break
            group_ids = np.cumsum(is_start)
            has_split = np.zeros(group_ids[-1] + 1, bool)
            has_split[group_ids[is_split]] = True
            active = np.flatnonzero(has_split[group_ids])
            rows = rows[active]
            is_start = is_start[active]
            is_split = is_split[active]
            positions = block_starts[active] + active - _forward_fill(is_start, active)
            order[positions], lcp[positions[is_split]] = rows, prefix_length
            block_by_row[rows] = block_ids = _forward_fill(
                is_start | is_split, positions
            )
        return order, lcp

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string id and suffix length. Strings are numbered in empty-suffix row order."""
        string_ids = np.empty_like(self.back)
        suffix_lengths = np.empty_like(self.back)
        rows = np.flatnonzero(self.first == END_MARKER)
        active_ids, length = np.arange(len(rows)), 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows] = active_ids, length
            has_previous = self.before[rows] != END_MARKER
            rows = self.back[rows[has_previous]]
            active_ids = active_ids[has_previous]
            length = length + 1
        return string_ids, suffix_lengths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    num_symbols = len(symbols)
    padded = np.append(symbols, np.zeros(_PACKED_SYMBOLS, np.int64))
    sort_key = np.zeros(num_symbols, np.int64)
    for shift in range(_PACKED_SYMBOLS):
        sort_key = sort_key << _SYMBOL_BITS | padded[shift : shift + num_symbols]
    suffix_array = np.argsort(sort_key)
    sort_key = sort_key[suffix_array]
    rank = np.zeros(num_symbols + 1, np.int64)
    tied = np.arange(num_symbols)
    depth = _PACKED_SYMBOLS
    while len(tied):
        is_start = changes(sort_key)
        rank[suffix_array[tied]] = _forward_fill(is_start, tied) + 1
        tied = tied[~(is_start & np.roll(is_start, -1))]
        starts = suffix_array[tied]
        sort_key = (
            rank[starts] * (num_symbols + 1)
            + rank[np.minimum(starts + depth, num_symbols)]
        )
        order = np.argsort(sort_key, kind="stable")
        suffix_array[tied], sort_key, depth = starts[order], sort_key[order], 2 * depth
    return suffix_array


def _forward_fill(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Forward-fill ``values`` from the positions where ``mask`` is true. ``values`` must be non-decreasing."""
    return np.maximum.accumulate(values * mask)
