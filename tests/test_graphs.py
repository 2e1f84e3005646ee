"""Test connected components and nearest neighbours against brute-force results."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from cellcohort.operators.components import connected_components
from cellcohort.operators.neighbours import find_nearest_neighbours
from cellcohort.runtime import create_small_dataframe
from tests.support import assert_same_rows


def test_connected_components_handles_chains_stars_and_cycles_across_batches(
    spark, many_tasks
):
    nodes = [f"n{i:03d}" for i in np.random.default_rng(2).permutation(160)]
    chain = nodes[:100]
    star = nodes[100:150]
    cycle = [*nodes[150:], "é", "Z"]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
    ]
    edges += [("alone", "alone"), ("dangling", None)]
    edges_df = create_small_dataframe(spark, edges, "a string, b string")
    assert_same_rows(
        connected_components(edges_df, "a", "b", edges_per_batch=8),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


def find_neighbours(spark, queries: np.ndarray, points: np.ndarray, **options):
    def to_df(coordinates: np.ndarray):
        rows = [(i, *point) for i, point in enumerate(coordinates.tolist())]
        return create_small_dataframe(spark, rows, "id bigint, x double, y double")

    knn_df = find_nearest_neighbours(
        to_df(queries), to_df(points), "id", ["x", "y"], 5, **options
    )
    return knn_df.select("id", "position", "neighbour.id", "distance")


def brute_force_neighbours(queries: np.ndarray, points: np.ndarray) -> list[tuple]:
    distances = np.sqrt(((queries[:, None] - points) ** 2).sum(axis=2))
    return [
        (query_id, position, int(point_id), row[point_id])
        for query_id, row in enumerate(distances)
        for position, point_id in enumerate(row.argsort(kind="stable")[:5], 1)
    ]


def test_neighbours_are_exact_with_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(4)
    collinear_points = np.column_stack([np.full(60, 3.0), rng.random(60) / 100])
    gaussian_points = rng.normal(size=(200, 2)).round(1)
    points = np.vstack([gaussian_points, np.ones((130, 2)), collinear_points, [[9, 9]]])
    queries = np.vstack(
        [rng.normal(size=(60, 2)).round(1), [[1, 1], [3, 0], [9, 8], [-70, 50]]]
    )
    actual_df = find_neighbours(spark, queries, points, points_per_tile=20)
    assert_same_rows(actual_df, brute_force_neighbours(queries, points))


def test_neighbours_include_all_points_when_fewer_than_k(spark):
    queries = np.zeros((1, 2))
    points = np.array([[3.0, 4.0], [0.0, 1.0]])
    assert_same_rows(
        find_neighbours(spark, queries, points), [(0, 1, 1, 1.0), (0, 2, 0, 5.0)]
    )
