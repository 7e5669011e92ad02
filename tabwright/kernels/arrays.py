"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix, with nulls as NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_points(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty vector column to a matrix. Accepts lists or structs with bit-packed binary dimensions."""
    if not pa.types.is_struct(vectors.type):
        return to_matrix(vectors)
    dense_values, packed_bits, binary_mask = vectors.flatten()
    dense_values, binary_mask = to_matrix(dense_values), binary_mask[0].as_py()
    num_dims = dense_values.shape[1] + binary_mask.bit_count()
    packed_bytes = packed_bits.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    points = np.unpackbits(
        packed_bytes, axis=1, count=num_dims, bitorder="little"
    ).astype(np.float64)
    points[:, [axis for axis in range(num_dims) if not binary_mask >> axis & 1]] = (
        dense_values
    )
    return points


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_blobs(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialise consecutive slices of ``records`` to blobs, which shuffle much faster than one row per record."""
    offsets = np.concatenate([[0], np.cumsum(lengths) * records.itemsize]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_blobs(blobs: ArrowColumn, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``target_bytes``. The last table may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows, returning the first index of each distinct row and the code of every row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    rows = pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), buffers
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1], codes


def splitmix64(hashes: np.ndarray, stream: int) -> np.ndarray:
    """Derive a pseudo-random uint64 from each hash with SplitMix64. Each ``stream`` gives independent values."""
    value = hashes.view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (stream + 1) % 2**64
    )
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))
