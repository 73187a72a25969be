"""Executor-side conversions between Arrow columns and NumPy matrices."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = _combine_chunks(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value to avoid per-element overhead in Spark."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack_rows(rows: ArrowColumn, dtype: type) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix."""
    rows = _combine_chunks(rows)
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(rows), -1)


def to_npy(array: np.ndarray) -> bytes:
    """Serialize an array to NPY bytes, preserving its shape and dtype."""
    buffer = io.BytesIO()
    np.save(buffer, np.ascontiguousarray(array))
    return buffer.getvalue()


def from_npy(value: pa.BinaryScalar) -> np.ndarray:
    """Deserialize an array written by `to_npy`."""
    return np.load(io.BytesIO(value.as_py()))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def scatter_add_weighted(
    totals: np.ndarray,
    targets: np.ndarray,
    vectors: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add `vectors[:, sources] * weights` to `totals[:, targets]` in place, summing duplicates."""
    targets = targets.astype(np.intp)
    sources = sources.astype(np.intp)
    weights = weights.astype(float)
    for total, vector in zip(totals, vectors):
        np.add.at(total, targets, vector.take(sources) * weights)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(value, indices)` for each distinct value, in ascending order."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order])) + 1
    for indices in np.split(order, starts) if len(order) else ():
        yield int(values[indices[0]]), indices


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
