"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mainwatch.functions.batches import lengths_to_offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as int64 or float64. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=sums.dtype
    )
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def add_tallies(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(values, counts)`` pairs into one, summing the counts of each distinct value."""
    values, counts = map(np.concatenate, zip(*tallies, strict=True))
    order = np.argsort(values, kind="stable")
    run_starts = run_offsets(values[order])[:-1]
    return values[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned values as dense integer codes, assigned in ascending value order.

    Return the index of one occurrence of each distinct value, in code order, and the code of every input value.
    """
    order, sorted_values = _fast_argsort(values.astype(np.uint64, copy=False))
    offsets = run_offsets(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return order[offsets[:-1]], codes


def _fast_argsort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted values.

    Sorts keys that pack each value's high bits with its index, which is several times faster than ``np.argsort``.
    """
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    keys = values << (64 - int(values.max(initial=1)).bit_length())
    keys &= ~index_mask
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = np.bitwise_and(keys, index_mask, out=keys).view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        fallback_order = np.argsort(sorted_values, kind="stable")
        return order[fallback_order], sorted_values[fallback_order]
    return order, sorted_values


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark can transfer without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by ``to_binary`` into its values and offsets."""
    segments = column.to_pylist()
    offsets = (
        lengths_to_offsets([len(segment) for segment in segments])
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(segments), dtype), offsets
