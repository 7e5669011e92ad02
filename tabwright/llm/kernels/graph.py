"""A directed proximity graph over one shard of vectors, with batched construction and search.

Based on Vamana (Subramanya et al., 2019): greedy search finds a node's candidate neighbours, and robust pruning drops
those already covered by a closer neighbour. Adjacency lists are padded with the node count as a sentinel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ENTRY_POINTS = 32
_EXPANDED_PER_HOP = 4
_NODES_PER_BATCH = 256
_VISITED_BYTES = 2**25


@dataclass
class Graph:
    """A proximity graph with every node reachable from ``entries``. The last row of ``points`` is zero padding."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray) -> Graph:
        points = np.vstack(
            [vectors / np.abs(vectors).max(), np.zeros(vectors.shape[1])]
        ).astype(np.float32)
        return cls(
            points, np.vstack([edges, np.full(edges.shape[1], len(edges))]), entries
        )

    @property
    def size(self) -> int:
        return len(self.points) - 1

    def search(
        self, queries: np.ndarray, beam: int, by_distance: bool = False
    ) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, ranked by inner product, or distance if ``by_distance``."""
        bias = -0.5 * np.einsum("nd,nd->n", self.points, self.points) * by_distance
        bias[-1] = -np.inf
        batch_size = min(_NODES_PER_BATCH, max(1, _VISITED_BYTES // len(self.points)))
        return np.vstack(
            [
                self._walk(queries[i : i + batch_size], beam, bias)
                for i in range(0, len(queries), batch_size)
            ]
        )

    def _walk(self, queries: np.ndarray, beam: int, bias: np.ndarray) -> np.ndarray:
        """Run beam search, expanding each beam's best unexpanded nodes on every hop until none remain."""
        result = np.empty((len(queries), beam), np.int64)
        visited = np.zeros(len(queries) * len(self.points), bool)
        active = np.arange(len(queries))
        nodes = np.full((len(active), beam), self.size)
        scores, priority = bias[nodes], bias[nodes]
        candidate_lists = [
            np.broadcast_to(self.entries, (len(active), len(self.entries)))
        ]
        while len(active):
            new_nodes = []
            for candidates in candidate_lists:
                visited_indices = active[:, None] * len(self.points) + candidates
                new_nodes.append(
                    np.where(visited[visited_indices], self.size, candidates)
                )
                visited[visited_indices] = True
            new_nodes = np.hstack(new_nodes)
            new_scores = (
                self.points.take(new_nodes, axis=0) @ queries[active, :, None]
            )[:, :, 0] + bias[new_nodes]
            rows = np.arange(len(active))[:, None]
            scores = np.hstack([scores, new_scores])
            top_indices = (
                np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
                + rows * scores.shape[1]
            )
            nodes = np.hstack([nodes, new_nodes]).take(top_indices)
            scores = scores.take(top_indices)
            priority = np.hstack([priority, new_scores]).take(top_indices)

            done = priority.max(axis=1) == -np.inf
            result[active[done]] = np.take_along_axis(
                nodes[done], np.argsort(-scores[done], axis=1), axis=1
            )
            active = active[~done]
            nodes = nodes[~done]
            scores = scores[~done]
            priority = priority[~done]
            candidate_lists, rows = [], np.arange(len(active))
            for _ in range(_EXPANDED_PER_HOP):
                to_expand = priority.argmax(axis=1)
                priority[rows, to_expand] = -np.inf
                candidate_lists.append(self.edges[nodes[rows, to_expand]])
        return result


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float, seed: int
) -> Graph:
    """Build the graph by inserting vectors in random order, in batches no larger than the current graph."""
    num_nodes = len(vectors)
    order = np.random.default_rng(seed).permutation(num_nodes)
    # Reserve extra slots for reverse edges to avoid pruning a node every time one is added.
    graph = Graph.over(
        vectors, np.full((num_nodes, degree + degree // 2 + 1), num_nodes), order[:1]
    )
    num_inserted = 1
    while num_inserted < num_nodes:
        batch = order[num_inserted : num_inserted + min(num_inserted, _NODES_PER_BATCH)]
        _prune_edges(
            graph,
            batch,
            graph.search(graph.points[batch], beam, by_distance=True),
            degree,
            alpha,
        )
        _add_reverse_edges(graph, batch, degree, alpha)
        num_inserted += len(batch)
        graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
    overfull_nodes = np.flatnonzero(graph.edges[:, degree] < num_nodes)
    _prune_edges(graph, overfull_nodes, graph.edges[overfull_nodes], degree, alpha)
    graph.edges = graph.edges[:, : degree + 1]
    _connect_unreachable_nodes(graph)
    return graph


def _prune_edges(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> None:
    """Replace each node's neighbours with at most ``degree`` of its candidates, using robust pruning.

    Candidates are visited nearest first and skipped if they are closer to a selected neighbour than to the node. A
    second pass fills the remaining slots, skipping only those closer to a selected neighbour by a factor of ``alpha``.
    """
    for start in range(0, len(nodes), _NODES_PER_BATCH):
        batch = nodes[start : start + _NODES_PER_BATCH]
        sorted_candidates, sq_dists = _sort_by_distance(
            graph, batch, candidates[start : start + _NODES_PER_BATCH]
        )
        deltas = graph.points[sorted_candidates] - graph.points[batch, None]
        pairwise_sq_dists = (
            sq_dists[:, :, None]
            + sq_dists[:, None, :]
            - 2 * deltas @ deltas.transpose(0, 2, 1)
        )
        selected = np.zeros(sorted_candidates.shape, bool)
        free_slots = np.full(len(batch), degree)
        sq_dists_to_selected = np.full(sorted_candidates.shape, np.inf, np.float32)
        for factor in (1, alpha**2):
            for i in range(sorted_candidates.shape[1]):
                accepted = (
                    (factor * sq_dists_to_selected[:, i] > sq_dists[:, i])
                    & (free_slots > 0)
                    & ~selected[:, i]
                )
                selected[:, i] |= accepted
                free_slots -= accepted
                np.minimum(
                    sq_dists_to_selected,
                    pairwise_sq_dists[:, i],
                    out=sq_dists_to_selected,
                    where=accepted[:, None],
                )
        neighbours = np.sort(np.where(selected, sorted_candidates, graph.size), axis=1)[
            :, :degree
        ]
        graph.edges[batch] = graph.size
        graph.edges[batch, : neighbours.shape[1]] = neighbours


def _sort_by_distance(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's candidates, nearest first, and their squared distances (infinite for padding)."""
    deltas = graph.points[candidates] - graph.points[nodes, None]
    sq_dists = np.where(
        candidates < graph.size, np.einsum("ncd,ncd->nc", deltas, deltas), np.inf
    )
    order = np.argsort(sq_dists, axis=1)
    return np.take_along_axis(candidates, order, axis=1), np.take_along_axis(
        sq_dists, order, axis=1
    )


def _add_reverse_edges(
    graph: Graph, batch: np.ndarray, degree: int, alpha: float
) -> None:
    """Add the reverse of each new edge. If an adjacency list overflows, prune it and retry the remaining edges."""
    rows, slots = np.nonzero(graph.edges[batch] < graph.size)
    sources = batch[rows]
    targets = graph.edges[batch[rows], slots]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    while len(targets):
        rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
        slots = (graph.edges[targets] < graph.size).sum(axis=1) + rank_in_target
        fits = slots < graph.edges.shape[1]
        graph.edges[targets[fits], slots[fits]] = sources[fits]
        sources, targets = sources[~fits], targets[~fits]
        full_nodes = np.unique(targets)
        _prune_edges(graph, full_nodes, graph.edges[full_nodes], degree, alpha)


def _connect_unreachable_nodes(graph: Graph) -> None:
    """Reconnect each node that pruning left unreachable, using the spare last edge slot of a reachable node."""
    reachable = np.zeros(graph.size + 1, bool)
    frontier = np.append(graph.entries, graph.size)
    while len(frontier):
        reachable[frontier] = True
        frontier = np.unique(graph.edges[frontier])
        frontier = frontier[~reachable[frontier]]
    unreachable_nodes = np.flatnonzero(~reachable)
    sources = np.concatenate([np.flatnonzero(reachable[:-1]), unreachable_nodes])[
        : len(unreachable_nodes)
    ]
    graph.edges[sources, -1] = unreachable_nodes
