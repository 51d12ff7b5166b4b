"""NumPy hashing and ragged array utilities for vectorised processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Bytes of text per slice. Intermediate arrays are many times larger and should fit in CPU cache.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self), dtype)
        nonempty_rows = np.flatnonzero(self.lengths())
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=dtype
        )
        return totals

    def medians(self) -> np.ndarray:
        """Return the lower median of each row, or 0 for an empty row."""
        medians = np.zeros(len(self), self.values.dtype)
        for index, row in enumerate(self):
            if len(row):
                medians[index] = np.sort(row)[(len(row) - 1) // 2]
        return medians

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> Ragged:
    """Reinterpret the bytes of each string or binary value as ``dtype``. Nulls become empty rows."""
    column = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into one or more row slices, each at most ``max_bytes`` plus one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's index within its row: lengths 2, 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_value_counts(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within that row."""
    sorted_rows = rows.holding(rows.values.copy())
    for row in sorted_rows:
        row.sort()
    is_run_start = _mark_run_starts(sorted_rows)
    return sorted_rows.where(is_run_start[:-1]), np.diff(np.flatnonzero(is_run_start))


def occurrence_counts(rows: Ragged) -> np.ndarray:
    """Return, for each value, the number of times it occurs in its row."""
    sort_indices = np.repeat(rows.offsets[:-1], rows.lengths())
    for indices, row in zip(rows.holding(sort_indices), rows):
        indices += row.argsort()
    run_lengths = np.diff(
        np.flatnonzero(_mark_run_starts(rows.holding(rows.values[sort_indices])))
    )
    counts = np.empty(len(sort_indices), np.int64)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_bits(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers, reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + mix64(np.uint64([seed]))
    )


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each span, independent of the span's offset."""
    lengths = ends - starts
    hashes = (
        leading_bytes(data, starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_tail_chunks)
    offsets = 8 * positions_within_rows(num_tail_chunks) + 8
    tail_chunks = leading_bytes(
        data, starts[span_ids] + offsets, lengths[span_ids] - offsets
    )
    tail_chunks = mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return mix64(hashes)


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search an ascending array, returning a match flag and insertion index per query."""
    indices = np.searchsorted(sorted_values, queries)
    if not len(sorted_values):
        return np.zeros(queries.shape, bool), indices
    return sorted_values.take(indices, mode="clip") == queries, indices


def _mark_run_starts(sorted_rows: Ragged) -> np.ndarray:
    """Flag the start of each row and each run of equal values, with a trailing end sentinel."""
    is_run_start = np.ones(len(sorted_rows.values) + 1, bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[sorted_rows.offsets] = True
    return is_run_start
