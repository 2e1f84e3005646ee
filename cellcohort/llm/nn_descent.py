"""Approximate nearest neighbour search by inner product, using NN-descent graphs.

NN-descent (Dong et al., 2011) starts from a random graph. Each pass self-joins the graph to generate
two-hop candidates, and each node keeps the best ones. Vectors are hash-partitioned into shards of
bounded size with one graph per shard, so a pass never shuffles vectors along edges and recall does
not degrade as the table grows. Each query runs a greedy search on every shard's graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from cellcohort.llm import graph_kernels as kernels
from cellcohort.llm.tables import stored
from cellcohort.operators.grouping import aggregate

NUM_NEIGHBOURS = 20
DEGREE = 20
BEAM_WIDTH = 160
SHARD_SIZE = 8192
MAX_SHARD_SIZE = 30_000
NUM_PASSES = 4
QUERIES_PER_BLOCK = 8192
QUERIES_PER_STEP = 512
GRAPH_SCHEMA = (
    "shard int, node smallint, neighbours array<smallint>, is_new array<boolean>"
)
COPARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Maps a query matrix to shard-local node ids, one row per query.
NodeFinder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NeighbourIndex:
    """Distinct vectors (``points``) and their neighbours (``graph``), by ``shard`` and ``node``.

    Rows with a null key are excluded, as are vectors that are null, empty, all zero or contain a
    null or non-finite component. Only vectors of the same dimension are compared. A key identifies
    one item: duplicate rows count once, and a key with several vectors gets its best score. Other
    columns are ignored, and an empty table yields no neighbours.
    """

    points: DataFrame
    graph: DataFrame
    n_shards: int
    k: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        k: int = NUM_NEIGHBOURS,
        degree: int = DEGREE,
        shard_size: int = SHARD_SIZE,
        passes: int = NUM_PASSES,
    ) -> NeighbourIndex:
        """Build an index over ``df`` for top-``k`` neighbour searches.

        Duplicate vectors share one node, which stores their ``k + 1`` smallest keys. Ties go to the
        smallest key, so no other duplicate could be returned. Only larger shards need more
        ``passes``.
        """
        if shard_size > MAX_SHARD_SIZE:
            raise ValueError(
                f"Node numbers have 16 bits, which allows {MAX_SHARD_SIZE} a shard."
            )
        ranked = _filter_valid_vectors(df, key, vector).selectExpr(
            "*", "row_number() OVER (PARTITION BY vector ORDER BY id) AS place"
        )
        distinct = stored(
            aggregate(
                ranked.where(f"place <= {k + 1}"), ["vector"], "collect_list(id) AS ids"
            )
        )
        n_points = distinct.count()
        n_shards = max(1, math.ceil(n_points / shard_size))
        shard_expr = f"int(size(vector) * {n_shards} + pmod(xxhash64(vector), {n_shards})) AS shard"
        node_expr = (
            "row_number() OVER (PARTITION BY shard ORDER BY hash(vector), vector) - 1"
        )
        points = distinct.selectExpr("*", shard_expr).selectExpr(
            "*", f"smallint({node_expr}) AS node"
        )
        points = stored(points)

        vectors = _repartition_by_shard(points.drop("ids"), n_shards).groupBy("shard")
        graph = stored(_init_random_graph(vectors, degree))
        with _allow_copartitioned_joins(df.sparkSession):
            for _ in range(passes if n_points > degree + 1 else 0):
                proposals = _neighbours_of_neighbours(
                    _repartition_by_shard(graph, n_shards), degree
                )
                cogrouped = proposals.groupBy("shard").cogroup(vectors)
                graph = stored(cogrouped.applyInArrow(_refine_neighbours, GRAPH_SCHEMA))
        return cls(points, graph, n_shards, k)

    def search(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        beam: int = BEAM_WIDTH,
        skip_own: bool = True,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``neighbour_id`` and ``score``. The score is
        the double-precision inner product, and ties go to the smallest key. A wider ``beam``
        improves recall. ``skip_own`` excludes the query's own key.
        """
        return self._nearest(
            stored(_filter_valid_vectors(queries, key, vector)),
            max(beam, self.k + 1),
            skip_own,
        )

    def recall(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        beam: int = BEAM_WIDTH,
    ) -> float:
        """Return the recall of ``search`` on ``queries``, or 1 if there are no true neighbours.

        The ground truth comes from multiplying query blocks with every shard. Use this to tune
        ``beam`` for a new kind of vector.
        """
        valid_queries = stored(_filter_valid_vectors(queries, key, vector))
        join_keys = ["query_id", "neighbour_id"]
        approximate = self._nearest(valid_queries, max(beam, self.k + 1), skip_own=True)
        ground_truth = self._nearest(valid_queries, beam=None, skip_own=True).select(
            join_keys
        )
        joined = ground_truth.join(approximate, join_keys, "left")
        n_found, n_true = joined.selectExpr("count(rank)", "count(*)").first()
        return n_found / n_true if n_true else 1.0

    def _nearest(self, asked: DataFrame, beam: int | None, skip_own: bool) -> DataFrame:
        n_blocks = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
        first_shard = f"size(vector) * {self.n_shards}"
        query_blocks = asked.selectExpr(
            "*",
            f"int(pmod(xxhash64(id, vector), {n_blocks})) AS block",
            f"explode(sequence({first_shard}, {first_shard} + {self.n_shards - 1})) AS shard",
        )
        shards = self.points.join(
            self.graph.drop("is_new"), ["shard", "node"]
        ).selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
        grouped = [
            df.repartition(self.n_shards * n_blocks, "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (query_blocks, shards)
        ]
        search_shard = partial(_search_shard, self.k, beam, skip_own)
        candidates = (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(
                search_shard, "query_id bigint, neighbour_id bigint, score double"
            )
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbour_id) AS rank"
        return (
            aggregate(candidates, ["query_id", "neighbour_id"], "max(score) AS score")
            .selectExpr("query_id", rank_expr, "neighbour_id", "score")
            .where(f"rank <= {self.k}")
        )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return distinct ``(id, vector)`` rows with a non-null id and a finite, non-zero vector."""
    vectors = df.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    valid = vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid.distinct()


def _repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    return df.repartitionById(n_shards, "shard")


@contextmanager
def _allow_copartitioned_joins(spark: SparkSession) -> Iterator[None]:
    """Let joins on shard and node reuse a partitioning by shard alone, avoiding a shuffle."""
    previous = spark.conf.get(COPARTITION_SETTING)
    spark.conf.set(COPARTITION_SETTING, False)
    try:
        yield
    finally:
        spark.conf.set(COPARTITION_SETTING, previous)


def _neighbours_of_neighbours(graph: DataFrame, degree: int) -> DataFrame:
    """Return the one-hop and two-hop ``candidates`` reached through each edge of each ``node``.

    Edges are followed in both directions, but a hub keeps reverse edges only to the ``degree``
    nodes that rank it highest. Two-hop paths already evaluated in an earlier pass are skipped.
    """
    edges = graph.selectExpr(
        "shard",
        "node AS source",
        "posexplode_outer(arrays_zip(neighbours, is_new)) AS (rank, edge)",
    )
    bidirectional = edges.selectExpr(
        "shard",
        "rank",
        "edge.is_new",
        "stack(2, source, edge.neighbours, true, edge.neighbours, source, false) "
        "AS (node, via, is_own)",
    ).where("node IS NOT NULL")
    rank_expr = "row_number() OVER (PARTITION BY shard, node ORDER BY is_own DESC, rank, via) AS place"
    top_edges = bidirectional.selectExpr("*", rank_expr).where(f"place <= {2 * degree}")
    second_hop = aggregate(
        top_edges,
        ["shard", "node"],
        "collect_list(via) AS every",
        "collect_list(via) FILTER (WHERE is_new) AS new",
    ).withColumnRenamed("node", "via")
    candidates_expr = (
        "if(via IS NULL, array(), array_append(if(is_new, every, new), via))"
    )
    return top_edges.join(
        second_hop.hint("shuffle_hash"), ["shard", "via"], "left"
    ).selectExpr(
        "shard",
        "node",
        "if(is_own, via, NULL) AS current",
        f"{candidates_expr} AS candidates",
    )


def _init_random_graph(shards: GroupedData, degree: int) -> DataFrame:
    def sample_neighbours(points: pa.Table) -> pa.Table:
        shard = points["shard"][0].as_py()
        size = len(points)
        rng = np.random.default_rng(shard)
        offsets = [
            rng.choice(size - 1, min(degree, size - 1), replace=False)
            for _ in range(size)
        ]
        neighbours = (np.arange(size)[:, None] + 1 + np.array(offsets)) % size
        return _to_graph_table(shard, neighbours, np.ones_like(neighbours, bool))

    return shards.applyInArrow(sample_neighbours, GRAPH_SCHEMA)


def _refine_neighbours(proposals: pa.Table, points: pa.Table) -> pa.Table:
    vectors = kernels.scale_to_float32(
        kernels.to_matrix(points.sort_by("node")["vector"])
    )
    out_edges = proposals.select(["node", "current"]).drop_null().sort_by("node")
    current = out_edges["current"].to_numpy().reshape(len(points), -1)
    neighbours = kernels.select_top_candidates(
        vectors, proposals, degree=current.shape[1]
    )
    is_new = (neighbours[:, :, None] != current[:, None, :]).all(axis=2)
    return _to_graph_table(points["shard"][0].as_py(), neighbours, is_new)


def _to_graph_table(shard: int, neighbours: np.ndarray, is_new: np.ndarray) -> pa.Table:
    size, degree = neighbours.shape
    offsets = np.arange(size + 1) * degree
    return pa.table(
        {
            "shard": np.full(size, shard, np.int32),
            "node": np.arange(size, dtype=np.int16),
            "neighbours": pa.ListArray.from_arrays(
                offsets, neighbours.astype(np.int16).ravel()
            ),
            "is_new": pa.ListArray.from_arrays(offsets, is_new.ravel()),
        }
    )


def _search_shard(
    k: int, beam: int | None, skip_own: bool, asked: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return one shard's top ``k`` keys for each query in a block; exact if ``beam`` is None."""
    if not len(asked) or not len(shard):
        return pa.table({})
    shard = shard.sort_by("node").combine_chunks()
    vectors = kernels.to_matrix(shard["vector"])
    queries = kernels.to_matrix(asked["vector"])
    find_nodes = (
        _make_graph_finder(shard, vectors, beam)
        if beam
        else _make_exhaustive_finder(shard, vectors, k + 1)
    )
    results = []
    for start in range(0, len(queries), QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)
        nodes = find_nodes(queries[batch])
        scores = [
            (vectors[row] * query).sum(axis=1)
            for row, query in zip(nodes, queries[batch])
        ]
        ids = shard["ids"].take(nodes.ravel()).combine_chunks()
        id_counts = ids.value_lengths().to_numpy()
        hits = pd.DataFrame(
            {
                "query_id": asked["id"]
                .to_numpy()[batch]
                .repeat(nodes.shape[1])
                .repeat(id_counts),
                "neighbour_id": ids.flatten().to_numpy(),
                "score": np.ravel(scores).repeat(id_counts),
            }
        )
        if skip_own:
            hits = hits[hits["query_id"] != hits["neighbour_id"]]
        hits = hits.sort_values(["score", "neighbour_id"], ascending=[False, True])
        results.append(
            hits.drop_duplicates(["query_id", "neighbour_id"])
            .groupby("query_id")
            .head(k)
        )
    return pa.Table.from_pandas(pd.concat(results), preserve_index=False)


def _make_graph_finder(shard: pa.Table, vectors: np.ndarray, beam: int) -> NodeFinder:
    adjacency = kernels.build_adjacency(
        kernels.explode_to_pairs(shard, "neighbours")[1].reshape(len(shard), -1)
    )
    scaled = kernels.scale_to_float32(vectors)
    return lambda asked: kernels.greedy_search(
        scaled, adjacency, kernels.scale_to_float32(asked, 1), beam
    )


def _make_exhaustive_finder(
    shard: pa.Table, vectors: np.ndarray, n_keys: int
) -> NodeFinder:
    """Build an exact finder whose top nodes cover ``n_keys`` keys, even if keys span nodes."""
    keys = shard["ids"].to_pylist()
    min_keys = np.array(list(map(min, keys)))
    key_order = np.argsort(min_keys)
    n_nodes = n_keys + len(keys) - len(np.unique(min_keys))
    sorted_vectors = vectors[key_order]
    return lambda asked: key_order[
        kernels.exhaustive_search(sorted_vectors, asked, n_nodes)
    ]
