"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Every edge points from a ``child`` to a smaller ``parent``. The steps redirect edges towards each
component's smallest node without adding edges, and a path takes a number of passes logarithmic in
its length. Between passes, each task applies path compression to bounded batches of edges, much
like a map-side combiner in an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.runtime import checkpoint

EDGES_PER_BATCH = 250_000


def connected_components(
    df: DataFrame, src: str, dst: str, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Nodes with no edge to another node are omitted.
    """
    edges = checkpoint(
        df.filter(f"{src} <> {dst}")
        .selectExpr(
            f"greatest({src}, {dst}) AS child", f"least({src}, {dst}) AS parent"
        )
        .distinct()
    )
    n_partitions = edges.count() // edges_per_batch + 1
    combine_fn = partial(combine_batches, limit=edges_per_batch)
    edges = checkpoint(
        edges.coalesce(n_partitions).mapInArrow(combine_fn, edges.schema)
    )
    while not _is_star_forest(edges):
        updated = _small_star(_large_star(edges))
        edges = checkpoint(
            updated.coalesce(n_partitions).mapInArrow(combine_fn, edges.schema)
        )
    roots = edges.selectExpr("parent AS child", "parent").distinct()
    return edges.union(roots).toDF("node", "component")


def _min_parents(edges: DataFrame, key: str) -> DataFrame:
    return aggregate(edges, [f"child AS {key}"], "min(parent) AS lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = join_skewed(edges, _min_parents(edges, "parent"), ["parent"], "left")
    return joined.selectExpr("child", "nvl(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each child's smallest parent, and attach its other parents to that node."""
    joined = join_skewed(edges, _min_parents(edges, "child"), ["child"])
    redirected = joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return redirected.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, making its parent the component's root."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = aggregate(
        endpoints, ["node"], "any(is_child) AND count(*) > 1 AS is_unsettled"
    )
    return nodes.filter("is_unsettled").isEmpty()


def combine_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges to stars in chunks of ``limit`` to bound each task's memory use."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        while buffer.num_rows >= limit:
            yield _contract_to_stars(buffer.slice(0, limit))
            buffer = buffer.slice(limit)
    if buffer is not None and buffer.num_rows:
        yield _contract_to_stars(buffer)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node directly to the smallest node it is connected to."""
    nodes = (
        pa.chunked_array(edges["child"].chunks + edges["parent"].chunks).unique().sort()
    )
    child, parent = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[child] != root[parent]).any():
        endpoint_roots = root[child], root[parent]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(root[non_roots])], edges.schema
    )
