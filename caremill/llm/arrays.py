"""Vectorised utilities for ragged arrays: runs, ranges, hashes and Arrow lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    run_starts, run_lengths = find_runs(is_start)
    return starts[run_starts], max_ends[run_starts + run_lengths - 1]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= factor
    hashes ^= hashes >> 31
    return hashes


def eight_byte_view(data: bytes) -> np.ndarray:
    """Return a zero-padded, little-endian uint64 window at every byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_list_array(
    sizes: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array of structs from one array per field, segmented as in ``to_list_array``."""
    return to_list_array(sizes, pa.record_batch(fields).to_struct_array())


def pack_binary(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each consecutive segment of ``values`` into one binary value, which Spark copies in bulk."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary``, returning the value count of each row and the flattened values."""
    segments = column.to_pylist()
    byte_sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    return byte_sizes // np.dtype(dtype).itemsize, np.frombuffer(
        b"".join(segments), dtype
    )
