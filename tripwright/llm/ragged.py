"""NumPy helpers for ragged arrays, stored as flat values plus the ``offsets`` at which each list starts and ends."""

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists reduce to zero."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return reduced


def take_lists(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices of the lists at ``indices``, and the offsets of those lists in the result."""
    lengths = offsets[indices + 1] - offsets[indices]
    new_offsets = bounds_from_lengths(lengths)
    return (
        np.arange(new_offsets[-1])
        + np.repeat(offsets[indices] - new_offsets[:-1], lengths),
        new_offsets,
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate(([0], changes, [len(values)]))
        if len(values)
        else np.zeros(1, np.int64)
    )


def count_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each list, their counts within that list, and their offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    run_starts = np.flatnonzero(is_first)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def from_arrow(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to flat values and offsets. The column must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_arrow(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list, zero-padded to ``width``."""
    values, offsets = from_arrow(lists)
    matrix = np.zeros((len(offsets) - 1, width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_arrow(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
