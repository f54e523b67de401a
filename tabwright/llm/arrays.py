"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in a flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ID at each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start position of every sliding window that fits within a segment."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is much faster here than np.unique's hashing."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching queries and their first positions in ``sorted_values``."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    matched_indices = np.flatnonzero(sorted_values[positions] == queries)
    return matched_indices, positions[matched_indices]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any span. Spans may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges, each with a total size below ``limit`` plus one item."""
    return pairwise(
        run_offsets(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    values = np.ascontiguousarray(values)
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: ArrowColumn, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls become empty segments."""
    array = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_by_target(
    targets: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Group records by target, returning the distinct targets and one binary value per target.

    Shuffling packed batches takes far fewer rows and bytes than shuffling individual records.
    """
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    is_run_start = run_start_mask(targets)
    return targets[is_run_start].astype(np.int32), to_binary_array(
        records[order], run_offsets(is_run_start)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
