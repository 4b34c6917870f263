"""Conversions between Arrow columns and flat NumPy arrays inside a Spark task.

Variable-length rows are stored as one flat array plus offsets, `bounds`: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

CHUNK_BYTES = 1 << 20


def unpack_arrays(
    column: ArrowColumn, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat `dtype` values and row bounds. Null rows are treated as empty."""
    rows = to_contiguous(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack values into a binary column with one array per row, avoiding per-element serialization in Spark."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def iter_text_chunks(
    texts: ArrowColumn, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, chunked to limit the size of intermediate arrays. Nulls become empty strings."""
    texts = to_contiguous(texts).fill_null("")
    for row_slice in slices_by_size(np.diff(unpack_arrays(texts)[1]) + 1, chunk_bytes):
        yield texts[row_slice]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. A slice may exceed `limit` by less than its last item's size."""
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(flag_run_starts(values)), len(values))


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data` and at `padding` zero-filled offsets after it."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values
