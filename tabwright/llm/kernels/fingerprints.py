"""SimHash text fingerprinting and near-duplicate matching within grid cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tabwright.llm.kernels.runs import lengths_to_offsets, concat_ranges, reduce_runs
from tabwright.llm.kernels.words import lower_case_words, texts_to_bytes

_BIT_OF_EACH_HALF = np.uint64(1 | 1 << 32)


def compute_simhashes(texts: pa.Array, shingle_size: int, seed: int) -> pa.Array:
    """Return each text's SimHash as a signed 64-bit integer: the bits set in over half of its word shingle hashes."""
    words, word_counts = lower_case_words(texts)
    widths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    data, offsets = texts_to_bytes(words, ending=" ")
    buffer = data.tobytes()
    spans = zip(
        offsets[shingle_starts].data,
        (offsets[shingle_starts + np.repeat(widths, shingle_counts)] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:stop], seed) for start, stop in spans), np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    thresholds = (shingle_counts // 2).astype(np.uint64)
    for bit in range(32):
        bit_counts = reduce_runs(
            np.add, (hashes >> bit) & _BIT_OF_EACH_HALF, shingle_counts
        )
        fingerprints |= ((bit_counts & 0xFFFFFFFF) > thresholds).astype(
            np.uint64
        ) << bit
        fingerprints |= ((bit_counts >> 32) > thresholds).astype(np.uint64) << (
            bit + 32
        )
    return pa.array(fingerprints.view(np.int64))


def find_spanning_edges(
    cells: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as the near-duplicate pairs within cells.

    Rows must be sorted by cell. ``points`` encodes the segment counts in unary, so the Hamming distance between two
    points equals their Manhattan distance. Pairs that pass this lower-bound filter are verified on the fingerprints.
    """
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    points = points.view(np.uint64)
    fingerprints = fingerprints.view(np.uint64)
    roots = np.arange(len(distinct))
    remaining_in_cell = (
        np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    )
    rows = np.arange(len(cells))
    for offset in range(1, remaining_in_cell.max(initial=0) + 1):
        rows = rows[remaining_in_cell[rows] >= offset]
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _merged(roots, nodes[matches], nodes[matches + offset])
    is_non_root = roots != np.arange(len(distinct))
    return distinct[is_non_root], distinct[roots[is_non_root]]


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``(left, right)`` pair and return ``roots``, mapping each node to the smallest in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
