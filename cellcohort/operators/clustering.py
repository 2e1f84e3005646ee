"""Deterministic k-means: the result depends only on the data and the seed, not on partitioning.

Poor initialisation is the usual cause of a poor clustering, so several k-means++ starts (Arthur and
Vassilvitskii, 2007) run together. Each pass over the points is one aggregation shared by all
starts, and the start with the lowest total cost is selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row

from cellcohort.functions.arithmetic import (
    array_from_template,
    double_array,
    squared_distance,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.runtime import create_small_dataframe

NUM_STARTS = 10
MAX_PASSES = 100
CONVERGENCE_FRACTION = 0.01
COST_TOLERANCE = 1e-9
CLUSTER_STATS_SCHEMA = (
    "start int, cluster int, n bigint, n_moved bigint, squared_gaps double,"
    " total array<double>, low array<double>, high array<double>"
)


class _KMeansRun(NamedTuple):
    """The current centres of one start and the statistics of the clusters assigned to them."""

    centres: np.ndarray
    clusters: list[Row]

    @property
    def cost(self) -> float:
        """The within-cluster sum of squares, derived from the squared distances to the centres."""
        return sum(
            max(
                c.squared_gaps
                - c.size * math.dist(c.mean, self.centres[c.cluster]) ** 2,
                0,
            )
            for c in self.clusters
        )


def k_means(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster the points and return the assignments and each cluster's size and mean.

    The assignments are the points with their ``cluster`` and the ``distance`` to its mean. There
    are fewer than ``k`` clusters only if there are fewer distinct points. A start converges when at
    most 1% of the points are nearer to another cluster's mean. ``points`` is read once per pass.
    """
    runs = _run_lloyd(
        points, features, k, _init_centres(points, key, features, k, seed)
    )
    # Starts that found the same clusters differ only by rounding error, so take the first one.
    cost_threshold = min((run.cost for run in runs), default=0) * (1 + COST_TOLERANCE)
    empty_run = _KMeansRun(np.zeros((1, len(features))), [])
    centres, clusters = next(
        (run for run in runs if run.cost <= cost_threshold), empty_run
    )
    means = np.array([cluster.mean for cluster in clusters]) if clusters else centres

    assigned = _replicate_per_start(
        points, k, centres={0: centres}, means={0: means}
    ).selectExpr(
        *points.columns,
        f"{_nearest(features, 'centres', k)} AS cluster",
        f"sqrt({_squared_distances(features, 'means', k)}[cluster]) AS distance",
    )
    schema = "cluster int, size bigint, " + ", ".join(
        f"{feature} double" for feature in features
    )
    summary = [(c.cluster, c.size, *c.mean) for c in clusters]
    return assigned, create_small_dataframe(points.sparkSession, summary, schema)


def _init_centres(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int
) -> dict[int, np.ndarray]:
    """Sample each start's centres, weighted by squared distance to its nearest existing centre.

    Each point draws an exponential variate whose rate is its weight, and the smallest is selected.
    """
    uniform = f"(shiftrightunsigned(xxhash64({seed:d}L, start, step, {key}), 11) + 1) / pow(2, 53)"
    starts = {start: np.zeros((1, len(features))) for start in range(NUM_STARTS)}
    for step in range(k):
        weight = (
            f"array_min({_squared_distances(features, 'centres', k)})" if step else "1"
        )
        weighted = _replicate_per_start(points, k, centres=starts).selectExpr(
            "*", f"{weight} AS weight", f"{step} AS step"
        )
        sample_expr = f"min_by({array_from_template('{}', features)}, try_divide(-ln({uniform}), weight)) AS centre"
        sampled = aggregate(weighted, ["start"], sample_expr).dropna().collect()
        if not sampled:
            return starts if step else {}
        starts |= {
            start: np.vstack([starts[start][:step], centre])
            for start, centre in sampled
        }
    return starts


def _run_lloyd(
    points: DataFrame, features: Sequence[str], k: int, starts: Mapping[int, np.ndarray]
) -> list[_KMeansRun]:
    """Run Lloyd's algorithm for all starts together, skipping those that have converged."""
    active = _compute_cluster_stats(points, features, starts, starts) if starts else {}
    converged = {}
    for _ in range(MAX_PASSES):
        if not active:
            return [converged[start] for start in sorted(converged)]
        means = {
            start: _update_centres(run.clusters, k) for start, run in active.items()
        }
        previous = {start: run.centres for start, run in active.items()}
        for start, updated in _compute_cluster_stats(
            points, features, means, previous
        ).items():
            run = active.pop(start)
            reassigned_fraction = sum(c.n_moved for c in updated.clusters) / sum(
                c.size for c in run.clusters
            )
            is_comparable = (
                len(run.centres) == len(run.clusters) == len(updated.centres)
            )
            if is_comparable and reassigned_fraction <= CONVERGENCE_FRACTION:
                converged[start] = run
            else:
                active[start] = updated
    raise RuntimeError(f"k-means did not settle in {MAX_PASSES} passes.")


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    centres: Mapping[int, np.ndarray],
    previous: Mapping[int, np.ndarray],
) -> dict[int, _KMeansRun]:
    """Summarise each start's non-empty clusters, counting points reassigned since ``previous``."""
    aggregate_fn = partial(_aggregate_batches, centres=centres, previous=previous)
    coordinates = points.selectExpr(*(f"double({feature})" for feature in features))
    indices = [str(i) for i in range(len(features))]
    clusters = aggregate(
        coordinates.mapInPandas(aggregate_fn, CLUSTER_STATS_SCHEMA),
        ["start", "cluster"],
        "sum(n) AS size",
        array_from_template("sum(total[{}]) / sum(n)", indices) + " AS mean",
        array_from_template("min(low[{}])", indices) + " AS lows",
        array_from_template("max(high[{}])", indices) + " AS highs",
        "sum(squared_gaps) AS squared_gaps",
        "sum(n_moved) AS n_moved",
    )
    rows = sorted(clusters.collect())
    return {
        s: _KMeansRun(centres[s], [row for row in rows if row.start == s])
        for s in centres
    }


def _aggregate_batches(
    batches: Iterator[pd.DataFrame],
    centres: Mapping[int, np.ndarray],
    previous: Mapping[int, np.ndarray],
) -> Iterator[pd.DataFrame]:
    """Reduce each batch of points to one row per start and cluster."""

    def pairwise_sq_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return sum(
            (x - target[:, None]) ** 2
            for x, target in zip(points, targets.T, strict=True)
        )

    for batch in batches:
        points, rows = batch.to_numpy().T, []
        for start in centres:
            sq_distances = pairwise_sq_distances(points, centres[start])
            labels = sq_distances.argmin(axis=0)
            is_reassigned = labels != pairwise_sq_distances(
                points, previous[start]
            ).argmin(axis=0)
            for cluster in np.unique(labels):
                mask = labels == cluster
                members = points.compress(mask, axis=1)
                feature_stats = (
                    members.sum(axis=1),
                    members.min(axis=1),
                    members.max(axis=1),
                )
                sums = (
                    mask.sum(),
                    is_reassigned[mask].sum(),
                    sq_distances[cluster, mask].sum(),
                )
                rows.append((start, cluster, *sums, *feature_stats))
        yield pd.DataFrame(rows)


def _update_centres(clusters: list[Row], k: int) -> np.ndarray:
    """Return the cluster means, splitting the widest cluster if there are fewer than ``k``."""
    # Round off the last digits, which depend on the order in which task results were summed.
    centres = np.array([c.mean for c in clusters]).round(11)
    extents = np.array([np.subtract(c.highs, c.lows) for c in clusters])
    if len(clusters) < k and extents.any():
        widest, axis = np.unravel_index(extents.argmax(), extents.shape)
        centres = np.vstack([centres, centres[widest]])
        centres[[widest, -1], axis] = (
            clusters[widest].lows[axis],
            clusters[widest].highs[axis],
        )
    return centres


def _replicate_per_start(
    points: DataFrame, k: int, **centre_sets: Mapping[int, np.ndarray]
) -> DataFrame:
    """Replicate each point per ``start``, adding that start's sets of ``k`` centres as flat arrays.

    Shorter sets are padded by repetition, which is safe because ties resolve to the first centre.
    """

    def build_struct(start: int) -> str:
        padded = (
            np.resize(centres[start], k * centres[start].shape[1])
            for centres in centre_sets.values()
        )
        return f"struct({start}, {', '.join(map(double_array, padded))})"

    structs = array_from_template("{}", map(build_struct, centre_sets["centres"]))
    return points.selectExpr(
        "*", f"inline({structs}) AS (start, {', '.join(centre_sets)})"
    )


def _squared_distances(features: Sequence[str], centres: str, k: int) -> str:
    coordinates = np.array([f"{centres}[{i}]" for i in range(k * len(features))])
    return array_from_template(
        "{}",
        (squared_distance(features, centre) for centre in coordinates.reshape(k, -1)),
    )


def _nearest(features: Sequence[str], centres: str, k: int) -> str:
    distances = _squared_distances(features, centres, k)
    return f"int(array_position({distances}, array_min({distances}))) - 1"
