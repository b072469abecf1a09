"""Conversions between Arrow list columns and NumPy arrays, and record batch serialization."""

import numpy as np
import pyarrow as pa


def flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy()


def unflatten(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths)])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten(lists).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return unflatten(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def serialize_batch(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize a batch to Arrow IPC bytes, which Spark treats as an opaque binary value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a batch written by :func:`serialize_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_next_batch()
