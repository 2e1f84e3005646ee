"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as two parallel lists: its ``nodes``, root first, and their incoming ``edges``.
An edge is encoded as the parent's index times 65 plus the Hamming distance to the parent, so a
parent has at most one child per distance. The root's edge is -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cellcohort.llm.text import prefix_sums

FINGERPRINT_BITS = 64
NUM_DISTANCES = FINGERPRINT_BITS + 1
PROBES_PER_STEP = 1024


def grow(trees: pa.ListArray) -> pa.ListArray:
    """Build the BK-tree edges for each list of fingerprints, as if they were inserted in order."""
    nodes, offsets = _flatten(trees)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(nodes), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * NUM_DISTANCES + _hamming_distance(
            nodes[pending], nodes[parents]
        )
        unique_edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        inserted = pending[first_indices]
        edges[inserted] = unique_edges - roots[inserted] * NUM_DISTANCES
        pending = np.delete(pending, first_indices)
        parents = np.delete(inserted[inverse], first_indices)
    return pa.ListArray.from_arrays(offsets, edges)


def search(
    trees: pa.ListArray, edges: pa.ListArray, probes: pa.ListArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, node) pairs from the same row within Hamming distance ``radius``.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees with
    edge distances from d - radius to d + radius. All other subtrees are pruned.
    """
    nodes, offsets = _flatten(trees)
    local_edges, _ = _flatten(edges)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edge_keys = np.where(local_edges < 0, -1, local_edges + roots * NUM_DISTANCES)
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    probe_values, probe_offsets = _flatten(probes)
    probe_roots = np.repeat(offsets[:-1], np.diff(probe_offsets))
    for start in range(0, len(probe_values), PROBES_PER_STEP):
        batch = slice(start, start + PROBES_PER_STEP)
        active_probes = probe_values[batch]
        frontier = probe_roots[batch]
        while len(active_probes):
            distance = _hamming_distance(active_probes, nodes[frontier])
            is_match = distance <= radius
            yield active_probes[is_match], nodes[frontier[is_match]]
            low = edge_keys.searchsorted(
                frontier * NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = edge_keys.searchsorted(
                frontier * NUM_DISTANCES
                + np.minimum(distance + radius, FINGERPRINT_BITS),
                "right",
            )
            fanout = high - low
            active_probes = np.repeat(active_probes, fanout)
            frontier = children[
                np.repeat(high - np.cumsum(fanout), fanout)
                + np.arange(len(active_probes))
            ]


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), prefix_sums(lists.value_lengths().to_numpy())


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
