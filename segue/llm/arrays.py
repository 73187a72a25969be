"""NumPy and Arrow helpers for executor-side text kernels."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Limit the text per batch, since kernels use tens of bytes of memory per input byte.
_SLICE_BYTES = 1 << 20
# SplitMix64 increment and multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, given the segment `offsets`."""
    return np.searchsorted(bounds, positions, side="right") - 1


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into `(start, end)` slices that exceed `limit` by at most the last item."""
    starts = np.flatnonzero(run_starts(offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = _SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries so each has roughly `limit` bytes in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in bounded_slices(sizes, limit):
            yield batch[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` unsigned values by doubling."""
    if width == 1:
        return values
    modulus = 1 << 8 * values.itemsize
    half = width // 2
    count = max(len(values) - width + 1, 0)
    half_hashes = window_hashes(values, half)
    hashes = (
        half_hashes[:count] * pow(_GOLDEN, half, modulus) + half_hashes[half:][:count]
    )
    return hashes * (_GOLDEN % modulus) + values[width - 1 :] if width % 2 else hashes


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Hashes are compared by their upper 32 bits, with ties broken by the lowest index.
    """
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row `offsets` of a string or binary column, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string column from UTF-8 bytes and row `offsets`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)


def list_items(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column and return its elements with their parent row indices."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)
