"""Spatial partitioning and k-nearest-neighbour search with a k-d tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabwright.kernels.arrays import factorize_rows, group_indices

# Squared distances are compared at this resolution, so that floating-point error does not break ties.
DISTANCE_RESOLUTION = 1e-9
MAX_ID = np.iinfo(np.int64).max
_LEAF_SIZE = 256
_QUERIES_PER_SCAN = 4096
_QUERIES_PER_WALK = 16384


class SplitTree(NamedTuple):
    """A binary tree of axis-aligned splits.

    ``children`` holds the index of each node's left child; the right child follows it. A leaf cell has axis -1.
    """

    axes: np.ndarray
    places: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, most: int) -> SplitTree:
        """Build a tree by splitting until no cell has more than ``most`` points, unless they are all identical."""
        nodes = [(-1, 0.0, 0)]
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, point_idx = stack.pop()
            if len(point_idx) > most and (
                split := _find_median_split(points, point_idx)
            ):
                axis, threshold = split
                is_left = points[point_idx, axis] < threshold
                nodes[node] = (axis, threshold, len(nodes))
                stack += [
                    (len(nodes), point_idx[is_left]),
                    (len(nodes) + 1, point_idx[~is_left]),
                ]
                nodes += [(-1, 0.0, 0)] * 2
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        nodes = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while len(active := active[self.axes[nodes[active]] >= 0]):
            parents = nodes[active]
            nodes[active] = self.children[parents] + (
                points[active, self.axes[parents]] >= self.places[parents]
            )
        return nodes


class TopKNeighbours(NamedTuple):
    """Each query's current top ``k``, ordered by rounded squared distance and then id. Empty slots have position -1."""

    distances: np.ndarray
    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def within(
        cls,
        queries: int,
        k: int,
        distance: np.ndarray | float = np.inf,
        id_: np.ndarray | int = MAX_ID,
    ):
        """Create ``k`` empty slots per query, with ``(distance, id_)`` as the inclusive search bound."""
        return cls(
            *(np.full((k, queries), value).T.copy() for value in (distance, id_, -1))
        )

    def of(self, queries: np.ndarray | slice) -> TopKNeighbours:
        return TopKNeighbours(*(values[queries] for values in self))

    def admits(
        self, queries: np.ndarray, distances: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_distance = self.distances[queries, -1]
        return (distances < kth_distance) | (
            (distances == kth_distance) & (ids <= self.ids[queries, -1])
        )

    def offer(self, queries: np.ndarray, *candidates: np.ndarray) -> None:
        """Merge candidate distances, ids and positions in place, keeping the top ``k`` for each query."""
        accepted = self.admits(queries, *candidates[:2])
        updated_idx = np.unique(queries[accepted])
        k = self.ids.shape[1]
        query_idx = np.concatenate([queries[accepted], np.repeat(updated_idx, k)])
        merged = [
            np.concatenate([new[accepted], old[updated_idx].ravel()])
            for new, old in zip(candidates, self)
        ]
        order = np.lexsort((merged[1], merged[0], query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        for current, values in zip(self, merged):
            current[updated_idx] = values[top_k_idx]


class KDTree:
    """A k-d tree over the cells of ``split_tree``, storing the bounding box and minimum id of each subtree.

    A node is pruned if it is too far away or could only tie with higher ids. This avoids all-pairs comparisons in a
    cluster of near-identical points. A point may represent a whole bounding box, from ``lows`` to ``highs``.
    """

    def __init__(
        self,
        split_tree: SplitTree,
        points: np.ndarray,
        ids: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ):
        self._cuts = split_tree
        self._points = points
        self._ids = ids
        self._members = dict(group_indices(split_tree.locate(points)))
        self._low, self._high = np.empty((2, len(split_tree.axes), points.shape[1]))
        self._first_id = np.empty(len(split_tree.axes), np.int64)
        for node in reversed(range(len(split_tree.axes))):
            if split_tree.axes[node] < 0:
                low, high, min_ids = (
                    values[self._members[node]] for values in (lows, highs, ids)
                )
            else:
                children = slice(
                    split_tree.children[node], split_tree.children[node] + 2
                )
                low = self._low[children]
                high = self._high[children]
                min_ids = self._first_id[children]
            self._low[node], self._high[node], self._first_id[node] = (
                low.min(axis=0),
                high.max(axis=0),
                min_ids.min(),
            )

    @classmethod
    def of(cls, points: np.ndarray, ids: np.ndarray) -> KDTree:
        return cls(SplitTree.of(points, _LEAF_SIZE), points, ids, points, points)

    def search(self, queries: np.ndarray, top_k: TopKNeighbours) -> TopKNeighbours:
        """Fill the empty slots of ``top_k`` in place. Duplicate queries with the same bounds are searched once."""
        keys = [
            queries.astype(np.float64, copy=False),
            top_k.distances[:, -1],
            top_k.ids[:, -1],
        ]
        unique_idx, codes = factorize_rows(
            np.column_stack([key.view(np.int64) for key in keys])
        )
        results = self._search_each(queries[unique_idx], top_k.of(unique_idx))
        for current, values in zip(top_k, results):
            current[:] = values[codes]
        return top_k

    def _search_each(
        self, queries: np.ndarray, top_k: TopKNeighbours
    ) -> TopKNeighbours:
        """Scan each query's own cell first, then only the cells that could still contain a better neighbour."""
        home_cells = self._cuts.locate(queries)
        for cell, query_idx in group_indices(home_cells):
            self._scan(cell, queries, query_idx, top_k)
        for start in range(0, len(queries), _QUERIES_PER_WALK):
            batch = slice(start, start + _QUERIES_PER_WALK)
            for cell, query_idx, _ in self.within_reach(
                queries[batch], top_k.of(batch)
            ):
                self._scan(
                    cell,
                    queries,
                    start + query_idx[home_cells[start + query_idx] != cell],
                    top_k,
                )
        return top_k

    def within_reach(
        self, queries: np.ndarray, top_k: TopKNeighbours
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each candidate cell, the indices of the queries that cannot prune it, and their squared distances.

        Cells are yielded in order of minimum id, and the caller may tighten ``top_k`` between iterations.
        """
        heap = [(self._first_id[0], 0, np.arange(len(queries)))]
        while heap:
            _, node, query_idx = heapq.heappop(heap)
            offsets = queries.take(query_idx, axis=0)
            offsets -= np.minimum(
                np.maximum(offsets, self._low[node]), self._high[node]
            )
            distances = _round_distances(
                np.einsum("ij,ij->i", offsets, offsets) * (1 - 1e-12)
            )
            in_bounds = top_k.admits(query_idx, distances, self._first_id[node])
            if self._cuts.axes[node] < 0:
                yield node, query_idx[in_bounds], distances[in_bounds]
            elif in_bounds.any():
                for child in self._cuts.children[node] + np.arange(2):
                    heapq.heappush(
                        heap, (self._first_id[child], child, query_idx[in_bounds])
                    )

    def _scan(
        self,
        cell: int,
        queries: np.ndarray,
        query_idx: np.ndarray,
        top_k: TopKNeighbours,
    ) -> None:
        """Prefilter the cell's points with a matrix product, then compute exact distances for the few that remain."""
        point_idx = self._members[cell]
        k = top_k.ids.shape[1]
        for start in range(0, len(query_idx), _QUERIES_PER_SCAN):
            batch_idx = query_idx[start : start + _QUERIES_PER_SCAN]
            estimate, error = _estimate_distances(
                queries[batch_idx], self._points[point_idx]
            )
            limit = top_k.distances[batch_idx, -1] + error
            in_bounds = estimate.min(axis=1) <= limit
            if in_bounds.any():
                batch_idx = batch_idx[in_bounds]
                estimate = estimate[in_bounds]
                limit = limit[in_bounds]
                if len(point_idx) > k:
                    limit = np.minimum(
                        limit,
                        np.partition(estimate, k - 1, axis=1)[:, k - 1]
                        + 2 * error[in_bounds],
                    )
                rows, columns = np.nonzero(estimate <= limit[:, None])
                pair_query_idx = batch_idx[rows]
                pair_point_idx = point_idx[columns]
                exact = np.cumsum(
                    (queries[pair_query_idx] - self._points[pair_point_idx]) ** 2,
                    axis=1,
                )[:, -1]
                top_k.offer(
                    pair_query_idx,
                    _round_distances(exact),
                    self._ids[pair_point_idx],
                    pair_point_idx,
                )


def _round_distances(distances: np.ndarray) -> np.ndarray:
    return np.floor(distances / DISTANCE_RESOLUTION + 0.5) * DISTANCE_RESOLUTION


def _find_median_split(
    points: np.ndarray, point_idx: np.ndarray
) -> tuple[int, float] | None:
    """Return the highest-variance splittable axis and a threshold between the distinct values nearest its median."""
    variances = points[point_idx[:: max(1, len(point_idx) // 256)]].var(axis=0)
    for axis in np.argsort(-variances, kind="stable").tolist():
        values = np.sort(points[point_idx, axis])
        boundaries = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(boundaries):
            split_idx = boundaries[np.abs(2 * boundaries - len(values)).argmin()]
            below = values[split_idx - 1]
            above = values[split_idx]
            return axis, float(max(below / 2 + above / 2, np.nextafter(below, above)))
    return None


def _estimate_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate squared distances with one matrix product.

    Also return a per-query bound on how far the estimates are from the rounded exact distances.
    """
    queries = queries - points[0]
    points = points - points[0]
    query_norms = np.einsum("ij,ij->i", queries, queries)
    point_norms = np.einsum("ij,ij->i", points, points)
    estimate = queries @ (-2 * points.T)
    estimate += point_norms
    estimate += query_norms[:, None]
    return (
        estimate,
        1e-15 * (points.shape[1] + 4) * (query_norms + point_norms.max())
        + DISTANCE_RESOLUTION,
    )
