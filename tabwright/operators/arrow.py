"""Helpers for reading Arrow list columns as NumPy arrays inside Python tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``min_rows`` rows. The last may be smaller."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffered)


def flat_values(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array. Null elements become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def as_matrix(lists: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = flat_values(lists)
    return values.reshape(len(lists), len(values) // len(lists))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_layout(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's start offset in ``flat_values`` and each element's parent list index."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
