"""Neighbour counts for the Ross (2014) mutual information estimator, on one sorted run of one feature.

A position is a complex number: the quantised value, plus tie-breaking noise as the imaginary part. NumPy orders
complex numbers by real and then imaginary part, and both parts hold integers, so all comparisons are exact. Adding
noise to the value itself would exhaust float precision once a few hundred thousand rows share that value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tabwright.kernels.arrays import splitmix64, to_blobs, to_matrix

POINT_DTYPE = np.dtype([("at", np.complex128), ("label", np.int8)])
RANKED_POINT_DTYPE = np.dtype([("at", np.complex128), ("rank", np.int32)])
_SENTINEL_DISTANCE = 1e300

FeaturePoints = tuple[int, np.ndarray]


def iter_feature_points(
    blocks: Iterable[pa.RecordBatch | pa.Table], steps: Sequence[float]
) -> Iterator[FeaturePoints]:
    """Yield per-feature points for each block of ``vector``, ``label`` and ``hash``. The hash seeds the noise."""
    for block in blocks:
        values = to_matrix(block["vector"])
        hashes = block["hash"].to_numpy()
        labels = block["label"].to_numpy()
        for feature, step in enumerate(steps):
            points = np.empty(len(values), POINT_DTYPE)
            points["at"].real = np.rint(values[:, feature] / step)
            points["at"].imag = splitmix64(hashes, feature) >> np.uint64(14)
            points["label"] = labels
            yield feature, points


def partition_by_range(
    points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Range-partition points by the sorted ``bounds``. Return the non-empty partitions' ids and one blob for each."""
    partition_ids = bounds.searchsorted(points["at"], "right").astype(
        np.min_scalar_type(len(bounds))
    )
    sizes = np.bincount(partition_ids)
    return np.flatnonzero(sizes), to_blobs(
        points.take(np.argsort(partition_ids, kind="stable")), sizes[sizes > 0]
    )


def sort_points(points: np.ndarray) -> np.ndarray:
    by_noise = points.take(np.argsort(points["at"].imag))
    return by_noise.take(np.argsort(by_noise["at"].real, kind="stable"))


def kth_neighbour_distance(positions: np.ndarray, k: int) -> np.ndarray:
    """Return each sorted position's k-th neighbour distance: the minimum radius over all left/right splits of k."""
    padded = np.concatenate(
        [np.full(k, -_SENTINEL_DISTANCE), positions, np.full(k, _SENTINEL_DISTANCE)]
    )
    size = len(positions)
    return np.minimum.reduce(
        [
            np.maximum(
                positions - padded[k - left : k - left + size],
                padded[2 * k - left : 2 * k - left + size] - positions,
            )
            for left in range(k + 1)
        ]
    )


def sum_interior_digamma_terms(
    points: np.ndarray, k_by_label: dict[int, int], is_only_run: bool
) -> float:
    """Sum the digamma terms of the sorted ``points`` whose neighbourhoods lie entirely within this run.

    Unless this is the feature's only run, each class's first and last ``k`` points are skipped, as they may have
    neighbours in other runs.
    """
    positions = np.ascontiguousarray(points["at"])
    total = 0.0
    if positions[0].real == positions[-1].real:
        # When all values are equal only the noise matters, and real comparisons are several times faster.
        positions = positions.imag.copy()
    for label, k in k_by_label.items():
        class_positions = positions[points["label"] == label]
        interior = slice(None) if is_only_run else slice(k, -k)
        centres = class_positions[interior]
        radii = kth_neighbour_distance(class_positions, k)[interior]
        counts = positions.searchsorted(
            centres + radii, "left"
        ) - positions.searchsorted(centres - radii, "right")
        histogram = np.bincount(np.maximum(counts, 1))
        total += (histogram[histogram > 0] * digamma(np.flatnonzero(histogram))).sum()
    return float(total)


def get_run_boundaries(
    points: np.ndarray, k_by_label: dict[int, int]
) -> tuple[list[tuple], bytes]:
    """Return the boundary points and the serialised margin needed to count neighbours across runs.

    The boundary points are each class's first and last ``2k`` points, as ``(value, noise, label, is_open)``: the
    unresolved points (``is_open``) and their candidate neighbours. The margin holds every point in those boundary
    regions, of any class, with its rank.
    """
    boundary_points = []
    in_margin = np.zeros(len(points), bool)
    for label, k in k_by_label.items():
        indices = np.flatnonzero(points["label"] == label)
        if len(indices) > 4 * k:
            indices = np.concatenate([indices[: 2 * k], indices[-2 * k :]])
            in_margin[: indices[2 * k - 1] + 1] = in_margin[indices[2 * k] :] = True
        else:
            in_margin[:] = True
        for i, position in enumerate(points["at"][indices].tolist()):
            boundary_points.append(
                (position.real, position.imag, label, not k <= i < len(indices) - k)
            )
    ranks = np.flatnonzero(in_margin)
    margin = np.empty(len(ranks) + 1, RANKED_POINT_DTYPE)
    margin["at"], margin["rank"] = np.append(
        points["at"][ranks], _SENTINEL_DISTANCE
    ), np.append(ranks, len(points))
    return boundary_points, margin.tobytes()


def digamma(x, log=np.log):
    """Compute the digamma function for x >= 1, to ten decimals. Pass Spark's ``log`` to apply it to a Column."""
    shifted = x + 8.0
    inverse_square = 1 / (shifted * shifted)
    series = inverse_square * (
        1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    )
    return (
        log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (x + float(step)) for step in range(8))
    )
