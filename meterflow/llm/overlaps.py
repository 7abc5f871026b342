"""Exact pairwise comparison of two bounded-size blocks of shingle sets."""

from collections.abc import Sequence

import numpy as np

_COLUMNS_PER_BATCH = 2048


def overlap_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    shared_shingles = np.intersect1d(np.concatenate(left), np.concatenate(right))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not len(shared_shingles):
        return overlaps
    incidences = [
        (len(sets), *_incidence(sets, shared_shingles)) for sets in (left, right)
    ]
    for start in range(0, len(shared_shingles), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(shared_shingles))
        dense_blocks = []
        for n_sets, rows, columns in incidences:
            batch_slice = slice(*columns.searchsorted([start, end]))
            dense_blocks.append(np.zeros((n_sets, end - start), np.float32))
            dense_blocks[-1][rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += (dense_blocks[0] @ dense_blocks[1].T).astype(np.int64)
    return overlaps


def spanning_links(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest of a bipartite graph, as row and column indices.

    ``is_linked`` is the graph's boolean biadjacency matrix.
    """
    adjacency = is_linked, is_linked.T
    unvisited = [matrix.any(axis=1) for matrix in adjacency]
    edges = []
    for root in range(len(is_linked)):
        frontier = [(0, root)] if unvisited[0][root] else []
        unvisited[0][root] = False
        while frontier:
            side, node = frontier.pop()
            neighbors = np.flatnonzero(
                adjacency[side][node] & unvisited[1 - side]
            ).tolist()
            unvisited[1 - side][neighbors] = False
            frontier += [(1 - side, neighbor) for neighbor in neighbors]
            edges += [
                (neighbor, node) if side else (node, neighbor) for neighbor in neighbors
            ]
    rows, columns = np.array(edges, np.int64).reshape(-1, 2).T
    return rows, columns


def _incidence(
    sets: Sequence[np.ndarray], shared_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinates of the sparse incidence matrix, sorted by column.

    Rows index ``sets`` and columns index ``shared_shingles``.
    """
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])
    columns = shared_shingles[:-1].searchsorted(shingles)
    match_indices = np.flatnonzero(shared_shingles[columns] == shingles)
    order = match_indices[np.argsort(columns[match_indices])]
    return rows[order], columns[order]
