from __future__ import annotations

import math

import numpy as np
import pytest

from cellcohort.llm import jobs, nn_descent
from cellcohort.llm.nn_descent import NeighbourIndex
from cellcohort.llm.tables import read_table
from tests.llm.corpus import read_shared_rows, write_corpus
from tests.support import assert_same_rows, get_shared_data_dir, tuples


def brute_force_neighbours(vectors: dict[int, list[float]], k: int = 20) -> list[tuple]:
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        candidates = {
            vec_id
            for vec_id in vectors
            if len(vectors[vec_id]) == len(vectors[query_id])
        } - {query_id}
        ranked = sorted(
            (-math.sumprod(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def assert_recall(
    actual: list[tuple], vectors: dict[int, list[float]], min_recall: float
) -> None:
    expected = brute_force_neighbours(vectors)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    hits = {row[::2] for row in actual} & {row[::2] for row in expected}
    assert len(hits) >= min_recall * len(expected)


def test_recall_on_shared_embeddings(spark):
    vectors = dict(read_shared_rows("embeddings", "vec_id", "embedding", scale="sf0.1"))
    assert_recall(
        tuples(jobs.nearest_embeddings(spark, get_shared_data_dir("sf0.1"))),
        vectors,
        0.95,
    )


def test_sharded_recall_with_clusters_unequal_norms_and_duplicate_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(nn_descent, "QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))[rng.integers(12, size=1500)]
    matrix = (centres + rng.normal(0, 0.2, centres.shape)) * rng.uniform(
        0.5, 3, (1500, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings = read_table(
        spark, write_corpus(tmp_path, "embeddings", vectors.items()), "embeddings"
    )
    index = NeighbourIndex.build(embeddings, shard_size=500, degree=10)
    assert_recall(
        tuples(index.search(embeddings.filter("vec_id % 20 = 0"), beam=48)),
        vectors,
        0.95,
    )


def test_reported_recall_matches_brute_force_calculation(spark, tmp_path):
    matrix = np.random.default_rng(2).integers(-2, 3, (600, 24)).astype(float)
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = read_table(
        spark, write_corpus(tmp_path, "embeddings", vectors.items()), "embeddings"
    )
    low_recall_index = NeighbourIndex.build(
        embeddings, shard_size=300, degree=2, passes=0
    )
    queries = embeddings.filter("vec_id % 20 = 0")
    actual = {row[::2] for row in tuples(low_recall_index.search(queries, beam=1))}
    expected = {row[::2] for row in brute_force_neighbours(vectors)}
    assert (
        low_recall_index.recall(queries, beam=1)
        == len(actual & expected) / len(expected)
        < 0.9
    )
    assert low_recall_index.recall(queries.filter("false")) == 1


def test_nn_descent_converges_to_nearest_neighbours(spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(400, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    data_dir = write_corpus(tmp_path, "embeddings", enumerate(matrix.tolist()))
    index = NeighbourIndex.build(read_table(spark, data_dir, "embeddings"), degree=8)
    nodes = sorted(index.points.join(index.graph, "node").collect())
    node_vectors = np.array([node.vector for node in nodes])
    exact_neighbours = np.argsort(-node_vectors @ node_vectors.T)[:, 1:9]
    assert (
        np.mean(
            [
                np.isin(row, node.neighbours)
                for row, node in zip(exact_neighbours, nodes)
            ]
        )
        > 0.95
    )


def test_skips_invalid_and_duplicate_rows_and_returns_all_candidates_below_k(
    spark, tmp_path
):
    valid_vectors = {
        0: [1.0, 2.0],
        20: [-1.0, 0.5],
        5: [2.0, 1.0],
        3: [2.0, 1.0],
        4: [0.0, 2.0],
    }
    valid_vectors |= {
        6: [2.0**120, 0.0],
        40: [1.0, 1.0, 1.0],
        41: [0.0, 0.0, -1.0],
        60: [1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (5, [2.0, 1.0]),
        (0, [1.0, 2.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(100 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    actual = jobs.nearest_embeddings(spark, write_corpus(tmp_path, "embeddings", rows))
    assert actual.dtypes == [
        *(
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        )
    ]
    assert_same_rows(actual, brute_force_neighbours(valid_vectors))


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.nearest_embeddings(spark, empty_corpus).collect() == []


def test_vector_with_unique_dimension_does_not_affect_results(spark, tmp_path):
    vectors = {n: [float(n % 7), float(n % 5) - 2, 1.0] for n in range(30)} | {
        40: [1.0]
    }
    actual = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, "embeddings", vectors.items())
    )
    assert_same_rows(actual, brute_force_neighbours(vectors))
