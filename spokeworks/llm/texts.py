"""Text batches stored as flat NumPy arrays for vectorised processing on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 512
SPACE = 0x20

# Odd 64-bit constants of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class Texts:
    """A batch of texts. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``: bytes, or code points after ``folded``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.data.itemsize),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def blocks(self) -> Iterator[tuple[slice, Texts]]:
        """Yield (row slice, block) pairs of whole texts, sized so that working arrays fit in the CPU cache."""
        start = 0
        while start < len(self):
            max_end = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + BLOCK_BYTES, "right"
                    )
                )
                - 1
            )
            end = min(max(max_end, start + 1), start + BLOCK_ROWS)
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end

    def strings(self) -> list[str]:
        return [
            raw.decode(errors="replace")
            for raw in slices(self.data, self.offsets[:-1], self.offsets[1:])
        ]

    def folded(self) -> Texts:
        """Return space-padded, lowercase code points. Anything but letters, marks and digits becomes a space."""
        strings = [f" {text} " for text in self.strings()]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
        lookup[code_points] = SPACE
        for code_point in np.flatnonzero(lookup):
            if unicodedata.category(chr(code_point))[0] in "LMN":
                lookup[code_point] = ord(chr(code_point).lower()[0])
        return Texts(
            lookup.take(code_points),
            lengths_to_offsets([len(text) for text in strings]),
        )

    def as_bytes(self) -> Units:
        return _Bytes(self.data, np.arange(len(self.data) + 1), self.offsets)

    def as_words(self) -> Units:
        """Split on ASCII whitespace into words, each with exactly one trailing space."""
        data = np.insert(self.data, self.offsets[1:], SPACE)
        data[(data >= 0x09) & (data <= 0x0D)] = SPACE
        in_word = data != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        normalized = data[in_word | is_word_end]
        offsets = np.searchsorted(
            np.flatnonzero(is_word_end), self.offsets + np.arange(len(self.offsets))
        )
        return Units(
            normalized, np.append(0, np.flatnonzero(normalized == SPACE) + 1), offsets
        )


@dataclass(frozen=True)
class Units:
    """Texts split into bytes or words. Unit ``u`` is ``data[bounds[u]:bounds[u + 1]]``; ``offsets`` index units."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, ngram_size: int = 1) -> np.ndarray:
        """Hash every n-gram, indexed by its first unit. Includes n-grams that cross text boundaries."""
        return span_hashes(
            self.data, self.bounds[:-ngram_size], self.bounds[ngram_size:]
        )

    def part(self, start: int, end: int) -> Units:
        """Return the units in ``[start, end)`` as a single text."""
        bounds = self.bounds[start : end + 1]
        return type(self)(
            self.data[bounds[0] : bounds[-1]],
            bounds - bounds[0],
            lengths_to_offsets([len(bounds) - 1]),
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given unit ranges as an Arrow binary array."""
        return pa.array(
            slices(self.data, self.bounds[starts], self.bounds[ends]), pa.binary()
        )


class _Bytes(Units):
    def hashes(self, ngram_size: int = 1) -> np.ndarray:
        """Hash fixed-width byte n-grams by combining pairs of shorter hashes, starting from up to eight bytes."""
        width = min(ngram_size, 8)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        hashes = np.ndarray(len(self) + 1, "<u8", padded, strides=(1,))[
            :-width
        ] << np.uint64(64 - 8 * width)
        buffer = np.empty_like(hashes)
        while True:
            hashes *= np.uint64(_MIX_MULTIPLIER)
            if not (step := min(width, ngram_size - width)):
                return hashes
            hashes ^= np.right_shift(hashes, np.uint64(32), out=buffer[: len(hashes)])
            combined = np.multiply(
                hashes[step:], np.uint64(_HASH_BASE), out=buffer[: len(hashes[step:])]
            )
            combined += hashes[:-step]
            hashes, buffer, width = combined, hashes, width + step


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute 64-bit polynomial hashes for ranges of ``data`` from a single prefix sum."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(_HASH_BASE, len(data)) * data, out=prefix[1:])
    return mix64(
        (prefix[ends] - prefix[starts])
        * _powers(pow(_HASH_BASE, -1, 2**64), len(prefix))[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche mixing step to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX_MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    low = np.uint64(base) ** np.arange(1024, dtype=np.uint64)
    high = np.uint64(pow(base, 1024, 2**64)) ** np.arange(
        count // 1024 + 1, dtype=np.uint64
    )
    return np.multiply.outer(high, low).ravel()[:count]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(-1, width)
