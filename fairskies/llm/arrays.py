"""Helpers for hashing and for ragged arrays, stored as flat values plus row offsets (``bounds``)."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to each row's start offset, followed by the end offset of the last row."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[nonempty_rows] = np.add.reduceat(
        values[: bounds[-1]], bounds[nonempty_rows], dtype=dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the bytes of each row."""
    offsets = pa.array(np.asarray(bounds, np.int64) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as a zero-copy view) and row bounds of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
