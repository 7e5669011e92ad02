"""Helpers for ragged arrays stored as consecutive runs in a flat array, such as the words of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_run_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole runs, each covering about ``chunk_size`` values."""
    chunk_ids = lengths_to_offsets(lengths)[:-1] // chunk_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(lengths)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each run with ``ufunc``, such as ``np.add``. Empty runs reduce to 0."""
    non_empty = lengths > 0
    reduced = ufunc.reduceat(values, lengths_to_offsets(lengths)[:-1][non_empty])
    result = np.zeros((len(lengths), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def pack_integers(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, splitting them into byte planes so that small values compress well."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").ravel()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` so that no key is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.Table.from_batches(pending)
