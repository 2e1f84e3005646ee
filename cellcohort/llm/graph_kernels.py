"""NumPy kernels for the nearest-neighbour graph of a single shard, with zero-based node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NODES_PER_STEP = 128
PAIRS_PER_STEP = 1024
NODES_PER_EXPANSION = 12
NODE_MASK = (1 << 16) - 1


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(float)
    )


def scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale so products cannot overflow, then cast to float32, which is enough for graph search."""
    return (matrix / np.abs(matrix).max(axis, keepdims=True)).astype(np.float32)


def explode_to_pairs(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Explode the lists in ``column`` into parallel arrays of ``node`` ids and list entries."""
    entries = table[column].combine_chunks()
    nodes = np.repeat(table["node"].to_numpy(), entries.value_lengths().to_numpy())
    return nodes.astype(np.int64), entries.flatten().to_numpy().astype(np.int64)


def select_top_candidates(
    vectors: np.ndarray, candidate_lists: pa.Table, degree: int
) -> np.ndarray:
    """Select each node's top ``degree`` candidates by inner product, excluding the node itself.

    ``candidate_lists`` must list at least ``degree`` other nodes as ``candidates`` for every node.
    """
    n_nodes = len(vectors)
    neighbours = np.empty((n_nodes, degree), np.int16)
    candidate_lists = candidate_lists.sort_by("node")
    node_ids = candidate_lists["node"].to_numpy().astype(np.int64)
    for start in range(0, n_nodes, NODES_PER_STEP):
        block = vectors[start : start + NODES_PER_STEP]
        lo, hi = node_ids.searchsorted([start, start + len(block)])
        nodes, candidates = explode_to_pairs(candidate_lists[lo:hi], "candidates")
        is_candidate = np.zeros(len(block) * n_nodes, bool)
        is_candidate[(nodes - start) * n_nodes + candidates] = nodes != candidates
        rows, candidates = np.divmod(np.flatnonzero(is_candidate), n_nodes)
        scores = _to_padded_matrix(
            rows, _products(block, rows, vectors, candidates), len(block), -np.inf
        )
        top_indices = np.argsort(-scores, axis=1)[:, :degree]
        neighbours[start : start + len(block)] = np.take_along_axis(
            _to_padded_matrix(rows, candidates, len(block), 0), top_indices, axis=1
        )
    return neighbours


def build_adjacency(neighbours: np.ndarray) -> np.ndarray:
    """Build the adjacency lists used for search, padded with the node count as a sentinel.

    Each node has edges to its neighbours, to at most as many reverse neighbours (those that rank it
    highest), and to the next node by id. That last edge forms a ring, keeping the graph connected.
    """
    n_nodes, degree = neighbours.shape
    targets_by_rank = neighbours.T.ravel().astype(np.int64)
    order = np.argsort(targets_by_rank, kind="stable")
    targets = targets_by_rank[order]
    sources = order % n_nodes
    is_top_ranked = _positions_within_rows(targets) < degree
    incoming = _to_padded_matrix(
        targets[is_top_ranked], sources[is_top_ranked], n_nodes, n_nodes
    )
    edges = np.sort(
        np.column_stack([neighbours, incoming, (np.arange(n_nodes) + 1) % n_nodes]),
        axis=1,
    )
    edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = n_nodes
    return edges


def greedy_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Find each query's top ``beam_width`` nodes by beam search, starting from the lowest node ids.

    Each iteration expands the best few unexpanded nodes, until the whole beam has been expanded.
    """
    n_nodes = len(vectors)
    beam_width = min(beam_width, len(vectors))
    beams = _encode_beam_entries(
        np.einsum("qd,nd->qn", queries, vectors[:beam_width]), np.arange(beam_width)
    )
    visited = np.zeros((len(queries), n_nodes + 1), bool)
    visited[:, :beam_width] = visited[:, n_nodes] = True
    while True:
        beams = np.sort(beams, axis=1)[:, :beam_width].copy()
        bits = beams.view(np.int64)
        unexpanded = (bits & 1).astype(bool)
        to_expand = (
            unexpanded & (unexpanded.cumsum(axis=1) <= NODES_PER_EXPANSION)
        ).nonzero()
        if not len(to_expand[0]):
            return bits >> 1 & NODE_MASK
        bits[to_expand] -= 1
        reached = (
            to_expand[0][:, None] * (n_nodes + 1)
            + edges[bits[to_expand] >> 1 & NODE_MASK]
        ).ravel()
        unvisited = np.sort(reached.compress(~visited.take(reached)))
        visited.put(unvisited, True)
        rows, nodes = np.divmod(
            unvisited.compress(np.diff(unvisited, prepend=-1)), n_nodes + 1
        )
        new_entries = _encode_beam_entries(
            _products(queries, rows, vectors, nodes), nodes
        )
        beams = np.hstack(
            [beams, _to_padded_matrix(rows, new_entries, len(queries), np.inf)]
        )


def exhaustive_search(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` nodes by inner product, breaking ties by lowest node id."""
    return np.argsort(-np.einsum("qd,nd->qn", queries, vectors), axis=1, kind="stable")[
        :, :k
    ]


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack beam entries into doubles that sort by descending score.

    The unused low bits hold the node id and a flag that is 1 while the node is unexpanded.
    """
    return ((-scores).astype(np.float64).view(np.int64) | nodes << 1 | 1).view(
        np.float64
    )


def _products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute row-wise inner products of ``left[left_rows]`` and ``right[right_rows]``.

    Pairs are processed in batches that fit in the CPU cache.
    """
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(left_rows), PAIRS_PER_STEP):
        batch = slice(start, start + PAIRS_PER_STEP)
        pairs = left.take(left_rows[batch], axis=0), right.take(
            right_rows[batch], axis=0
        )
        products[batch] = np.einsum("pd,pd->p", *pairs)
    return products


def _positions_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its row. ``rows`` must be sorted ascending."""
    counts = np.bincount(rows)
    return np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, n_rows: int, fill_value: float
) -> np.ndarray:
    """Group ``values`` by row index into a matrix, right-padded with ``fill_value``."""
    cols = _positions_within_rows(rows)
    matrix = np.full((n_rows, cols.max(initial=-1) + 1), fill_value, values.dtype)
    matrix[rows, cols] = values
    return matrix
