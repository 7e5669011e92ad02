"""Per-cell steps of the distributed k-NN search: routing rows to child cells, planning probes and searching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabwright.kernels.arrays import to_list_array, to_points
from tabwright.kernels.neighbours import SplitTree, TopKNeighbours, KDTree

CELL, HOME = "_cell", "_home"
# The distance and id of a query's current k-th neighbour. Candidates that sort after this bound can be pruned.
SEARCH_BOUND_COLUMNS = ("_reach", "_last_id")

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_EMPTY_PROBES = (np.zeros(0, np.int64),) * 3


def move_down(rows: pa.Table, level: pa.Table) -> pa.Table:
    """Assign each row to the child cell containing its vector. Rows are unchanged if the cell is not split."""
    if not level.num_rows:
        return rows
    return _with_cell_ids(
        rows, _compute_cell_ids(level, _cuts(level).locate(to_points(rows["vector"])))
    )


def visit_below(rows: pa.Table, level: pa.Table, k: int, most: int | None) -> pa.Table:
    """Replicate each row once per child cell that it needs to probe."""
    if not level.num_rows:
        return rows
    rows, query_idx, cells = _plan_probes(rows, level, k, most)
    return _with_cell_ids(rows.take(query_idx), cells)


def search_cell(rows: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Append each row's nearest points within its search bound as ``neighbours``, and update the bound."""
    tree = KDTree.of(to_points(points["vector"]), points["id"].to_numpy())
    top_k = tree.search(to_points(rows["vector"]), _init_neighbours(rows, k))
    found = top_k.positions >= 0
    tags = points["tag"].combine_chunks().take(top_k.positions[found])
    neighbours = pa.StructArray.from_arrays(
        [top_k.distances[found], top_k.ids[found], tags], ["distance", "id", "tag"]
    )
    return _with_search_bounds(rows, top_k).append_column(
        "neighbours", to_list_array(neighbours, found.sum(axis=1))
    )


def search_home(
    rows: pa.Table, points: pa.Table, first_level: pa.Table, k: int, most: int | None
) -> pa.Table:
    """Run :func:`search_cell` and append ``_visits``, the first-level cells that each row probes next."""
    results, query_idx, cells = _plan_probes(
        search_cell(rows, points, k), first_level, k, most
    )
    return results.append_column(
        "_visits",
        to_list_array(pa.array(cells), np.bincount(query_idx, minlength=rows.num_rows)),
    )


def _plan_probes(
    rows: pa.Table, level: pa.Table, k: int, most: int | None
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the rows and their probes, as parallel arrays of row indices and child cell ids.

    A row probes the child cells, other than its home cell, that could contain a closer point. The cells'
    representative points (``delegates``) tighten the search bounds of the few rows that need probes. If ``most`` is
    set, a row that already has ``k`` neighbours probes at most that many of the closest cells. It may then skip the
    cells of those representatives, so it keeps its original bound.
    """
    ids, *vectors = level["delegates"][0].values.flatten()
    points, lows, highs = map(to_points, vectors)
    tree = KDTree(_cuts(level), points, ids.to_numpy(), lows, highs)
    queries = to_points(rows["vector"])
    top_k = _init_neighbours(rows, k)
    home_cells = rows[HOME].to_numpy()

    def find_probes(row_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = tree.within_reach(queries[row_idx], top_k.of(row_idx))
        probes = [
            (np.full(len(idx), node), row_idx[idx], box_distances)
            for node, idx, box_distances in candidates
        ]
        nodes, query_idx, distances = map(np.concatenate, zip(_EMPTY_PROBES, *probes))
        cells = _compute_cell_ids(level, nodes)
        non_home = np.flatnonzero(cells != home_cells[query_idx])
        order = non_home[
            np.lexsort((nodes[non_home], distances[non_home], query_idx[non_home]))
        ]
        return query_idx[order], cells[order]

    probing_idx = np.unique(find_probes(np.arange(rows.num_rows))[0])
    for current, tightened in zip(
        top_k, tree.search(queries[probing_idx], top_k.of(probing_idx))
    ):
        current[probing_idx] = tightened
    query_idx, cells = find_probes(probing_idx)
    if most is None:
        return _with_search_bounds(rows, top_k), query_idx, cells
    within_limit = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < most
    )
    probe_mask = (
        within_limit | np.isinf(rows[SEARCH_BOUND_COLUMNS[0]].to_numpy())[query_idx]
    )
    return rows, query_idx[probe_mask], cells[probe_mask]


def _with_search_bounds(rows: pa.Table, top_k: TopKNeighbours) -> pa.Table:
    for name, values in zip(SEARCH_BOUND_COLUMNS, top_k):
        rows = rows.set_column(
            rows.column_names.index(name), name, pa.array(values[:, -1])
        )
    return rows


def _init_neighbours(rows: pa.Table, k: int) -> TopKNeighbours:
    return TopKNeighbours.within(
        rows.num_rows, k, *(rows[name].to_numpy() for name in SEARCH_BOUND_COLUMNS)
    )


def _cuts(level: pa.Table) -> SplitTree:
    return SplitTree(*(level[name][0].values.to_numpy() for name in SplitTree._fields))


def _compute_cell_ids(level: pa.Table, nodes: np.ndarray) -> np.ndarray:
    """Derive cell ids from the parent cell id and the node index, so levels need no coordination."""
    return level[CELL].to_numpy() * _HASH_MULTIPLIER + nodes + 1


def _with_cell_ids(rows: pa.Table, cells: np.ndarray) -> pa.Table:
    return rows.set_column(rows.column_names.index(CELL), CELL, pa.array(cells))
