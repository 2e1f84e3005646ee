"""Exact nearest neighbours in a few dimensions, without comparing everything with everything.

The points are split at quantiles, level by level, until each tile holds a bounded number. A query
first measures its own tile, which gives a radius sure to contain its neighbours, and then visits
only the tiles within that radius. Each level is a table, so there is no limit to the number of
tiles, and dense regions simply get smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellcohort.functions.arithmetic import (
    array_from_template,
    dot_product,
    squared_distance,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, join_skewed
from cellcohort.operators.ordering import over_clause
from cellcohort.runtime import checkpoint

POINTS_PER_TILE = 512
CUT_QUANTILES = tuple(eighths / 8 for eighths in range(1, 8))
ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Each query's ``k`` nearest points: its ``key``, ``position``, ``neighbour`` and ``distance``.

    ``neighbour`` is a struct of the point's columns. Distance is Euclidean, and ties go to the
    smaller key.
    """
    # Of the points at one spot only the first k can be chosen, and no cut could separate them.
    eligible = points.selectExpr(
        "*", f"row_number() {over_clause(axes, [key])} AS copy"
    )
    eligible = eligible.filter(f"copy <= {k}").drop("copy")
    levels, tiled = _build_tiles(eligible, axes, max(points_per_tile, k))
    tiled = tiled.selectExpr(
        "tile", f"struct({', '.join(points.columns)}) AS neighbour"
    )
    distance = f"sqrt({squared_distance(axes, [f'neighbour.{axis}' for axis in axes])})"

    def nearest(visits: DataFrame) -> DataFrame:
        ranking = over_clause([key], ["distance", f"neighbour.{key}"])
        return (
            join_skewed(visits, tiled, ["tile"])
            .selectExpr("*", f"{distance} AS distance")
            .filter("distance <= radius")
            .selectExpr("*", f"row_number() {ranking} AS position")
            .filter(f"position <= {k}")
        )

    homes = queries.selectExpr(key, *axes, "'' AS tile", "double('inf') AS radius")
    for tiles in levels[:-1]:
        # A tile that was split holds more than k points, so its far corner bounds the search.
        bounded = join_skewed(homes, tiles, ["tile"]).selectExpr(
            "* EXCEPT (radius)",
            f"nvl2(cuts, {_max_distance_expr(axes)}, radius) AS radius",
        )
        homes = _assign_child_tiles(bounded, axes, reach="0")
    visits = aggregate(
        nearest(homes),
        [key, *axes],
        f"min(if(position = {k}, distance, radius)) AS radius",
    ).selectExpr("*", "'' AS tile")

    reach = f"(radius + {ROUNDING_TOLERANCE} * (1 + radius))"
    for tiles in levels:
        near = join_skewed(visits, tiles, ["tile"]).filter(
            f"{_min_distance_expr(axes)} <= {reach}"
        )
        visits = _assign_child_tiles(near, axes, reach)
    return nearest(visits).selectExpr(key, "position", "neighbour", "distance")


def _build_tiles(
    points: DataFrame, axes: Sequence[str], capacity: int
) -> tuple[list[DataFrame], DataFrame]:
    """The table of tiles at each level, and the points with their final ``tile``."""
    levels = []
    points = points.selectExpr("*", "'' AS tile")
    while True:
        points = checkpoint(points)
        tiles = checkpoint(_compute_tile_stats(points, axes, capacity))
        levels.append(broadcast_if_small(tiles))
        if tiles.filter("cuts IS NOT NULL").isEmpty():
            return levels, points
        points = _assign_child_tiles(
            join_skewed(points, levels[-1], ["tile"]), axes, reach="0"
        )


def _compute_tile_stats(
    points: DataFrame, axes: Sequence[str], capacity: int
) -> DataFrame:
    """Each tile's bounds and, if it is too full, ``cuts`` along the ``axis`` that varies most."""
    # Cuts are values of points and below the greatest, so no part is empty. When nearly all points
    # share the greatest value, the mean separates them from the rest.
    inner = "filter(array_distinct(quantiles[axis]), cut -> cut < highs[axis])"
    mean = (
        "if(means[axis] < highs[axis], greatest(means[axis], lows[axis]), lows[axis])"
    )
    return aggregate(
        points,
        ["tile"],
        "count(*) AS n",
        array_from_template("min({})", axes) + " AS lows",
        array_from_template("max({})", axes) + " AS highs",
        array_from_template("avg({})", axes) + " AS means",
        array_from_template("if(min({0}) < max({0}), var_pop({0}), -1)", axes)
        + " AS spreads",
        array_from_template(f"percentile_approx({{}}, array{CUT_QUANTILES}, 100)", axes)
        + " AS quantiles",
    ).selectExpr(
        "tile",
        "lows",
        "highs",
        "int(array_position(spreads, array_max(spreads))) - 1 AS axis",
        f"if(n <= {capacity}, NULL, if(size({inner}) > 0, {inner}, array({mean}))) AS cuts",
    )


def _assign_child_tiles(rows: DataFrame, axes: Sequence[str], reach: str) -> DataFrame:
    """Move rows that were joined to their tile into each of its parts within ``reach``."""
    coordinate = f"array({', '.join(axes)})[axis]"
    first, last = (
        f"size(filter(cuts, cut -> cut < {coordinate} {sign} {reach}))" for sign in "-+"
    )
    parts = f"nvl2(cuts, sequence({first}, {last}), NULL)"
    return rows.selectExpr("*", f"explode_outer({parts}) AS part").selectExpr(
        "* EXCEPT (tile, part, lows, highs, axis, cuts)",
        "concat_ws('', tile, part) AS tile",
    )


def _min_distance_expr(axes: Sequence[str]) -> str:
    """No point of the tile can be nearer than this."""
    gaps = [
        f"greatest(lows[{i}] - {x}, {x} - highs[{i}], 0)" for i, x in enumerate(axes)
    ]
    return f"sqrt({dot_product(gaps, gaps)})"


def _max_distance_expr(axes: Sequence[str]) -> str:
    """No point of the tile can be further than this."""
    gaps = [f"greatest({x} - lows[{i}], highs[{i}] - {x})" for i, x in enumerate(axes)]
    return f"sqrt({dot_product(gaps, gaps)})"
