"""Cluster bootstrap confidence interval for a difference of medians, resampling whole units.

Each arm's rows are numbered in sorted order, and each resample assigns a weight to every row. The
two middle rows are located by a multi-way search: each pass computes the cumulative weight at 128
cutpoints in the remaining range and keeps the interval that contains the median. Six passes locate
the exact row among a trillion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cellcohort.operators.blocks import (
    UNITS_PER_BLOCK,
    Block,
    assign_blocks,
    with_replacement,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.operators.ordering import add_row_numbers, over_clause
from cellcohort.runtime import checkpoint

CUTS = 128
ROWS_PER_PART = 500_000
PARTS_PER_SUM = 32
GROUP_KEYS = ["grp", "arm"]
COUNTS_SCHEMA = (
    "grp string, arm boolean, lot bigint, passed array<bigint>, counts array<bigint>"
)
MEDIAN_DIFFERENCE_EXPR = "sum(if(arm, median, -median)) AS gap"


def bootstrap_median_gap(
    df: DataFrame,
    by: str,
    value: str,
    in_first_arm: str,
    unit: str,
    row_key: str,
    resamples: int = 1000,
    seed: int = 0,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Return ``n_units``, the exact difference of medians (``gap``) and its 95% interval per group.

    ``gap`` is the first arm's median minus the second's. ``row_key`` must be unique within a group.
    Groups that are missing an arm are omitted.
    """
    labelled = df.selectExpr(
        f"{by} AS grp",
        f"{in_first_arm} AS arm",
        f"{unit} AS unit",
        f"{value} AS value",
        row_key,
    )
    numbered = add_row_numbers(labelled, GROUP_KEYS, ["value", row_key])
    medians = compute_resampled_medians(numbered, resamples, seed, units_per_block)
    intervals = aggregate(
        aggregate(medians, ["grp", "resample"], MEDIAN_DIFFERENCE_EXPR),
        ["grp"],
        "percentile(gap, 0.025) AS ci_low",
        "percentile(gap, 0.975) AS ci_high",
    )
    is_middle = "position IN ((group_size + 1) div 2, group_size div 2 + 1)"
    arm_stats = aggregate(
        numbered,
        GROUP_KEYS,
        "count(DISTINCT unit) AS n_units",
        f"avg(if({is_middle}, value, NULL)) AS median",
    )
    estimates = aggregate(
        arm_stats,
        ["grp"],
        "sum(n_units) AS n_units",
        MEDIAN_DIFFERENCE_EXPR,
        "count(*) AS n_arms",
    )
    return (
        estimates.where("n_arms = 2")
        .join(intervals, "grp")
        .selectExpr(f"grp AS {by}", "n_units", "gap", "ci_low", "ci_high")
    )


def compute_resampled_medians(
    numbered: DataFrame, resamples: int, seed: int, units_per_block: int
) -> DataFrame:
    """Compute the exact ``median`` per ``resample``; ``position`` must rank rows by ``value``."""
    parts = checkpoint(_collect_block_parts(numbered, units_per_block))
    sizes = aggregate(
        parts, GROUP_KEYS, "count(*) AS n_parts", "sum(size(position)) AS n_rows"
    )
    n_parts, n_rows = sizes.selectExpr(
        "nvl(max(n_parts), 0)", "nvl(max(n_rows), 0)"
    ).first()
    step = 1
    while step * CUTS < n_rows:
        step *= CUTS

    # Track how many rows are known to precede the lower and upper median of each resample.
    search_state = sizes.selectExpr(
        *GROUP_KEYS, f"array_repeat(0L, {2 * resamples}) AS passed"
    )
    while step:
        count_fn = partial(
            _count_below_cutpoints,
            step=step,
            seed=seed,
            units_per_block=units_per_block,
        )
        counts_df = join_skewed(parts, search_state, GROUP_KEYS).mapInPandas(
            count_fn, COUNTS_SCHEMA
        )
        search_state = checkpoint(
            _narrow_search_ranges(_merge_parts(counts_df, n_parts), step)
        )
        step //= CUTS

    median_positions = search_state.selectExpr(
        *GROUP_KEYS, "posexplode(passed) AS (place, passed)"
    ).selectExpr(*GROUP_KEYS, "place div 2 AS resample", "passed + 1 AS position")
    median_rows = median_positions.join(numbered, [*GROUP_KEYS, "position"])
    return aggregate(median_rows, [*GROUP_KEYS, "resample"], "avg(value) AS median")


def _collect_block_parts(numbered: DataFrame, units_per_block: int) -> DataFrame:
    """Collect each block's ``position`` and ``member`` into arrays, in parts of bounded size."""
    units = aggregate(numbered, [*GROUP_KEYS, "unit"], "count(*) AS n")
    block_assignments = assign_blocks(units, GROUP_KEYS, units_per_block).selectExpr(
        "*",
        f"ceil(sum(n) {over_clause([*GROUP_KEYS, 'block'])} / {ROWS_PER_PART}) AS n_parts",
    )
    return aggregate(
        join_skewed(numbered, block_assignments, [*GROUP_KEYS, "unit"]),
        [*GROUP_KEYS, "n_units", "block", "pmod(hash(position), n_parts) AS part"],
        "sort_array(collect_list(struct(position, member))) AS held",
    ).selectExpr(
        "* EXCEPT (held)",
        "xxhash64(block, part) AS lot",
        "held.position",
        "held.member",
    )


def _count_below_cutpoints(
    batches: Iterator[pd.DataFrame], step: int, seed: int, units_per_block: int
) -> Iterator[pd.DataFrame]:
    """Yield each part's cumulative weight at every cutpoint, per resample and middle row.

    The last cutpoint holds the part's total weight.
    """
    for part in (row for batch in batches for row in batch.itertuples()):
        block = Block(
            seed, (part.grp, part.arm), part.block, part.n_units, units_per_block
        )
        cutpoints = part.passed.reshape(-1, 2, 1) + step * np.arange(1, CUTS + 1)
        rows_below = part.position.searchsorted(cutpoints, "right")
        rows_below[..., -1] = len(part.position)
        rng, counts = block.generator(), []
        draws_per_resample = block.share(
            np.full(len(cutpoints), part.n_units), with_replacement
        )
        for n_draws, cut_indices in zip(draws_per_resample, rows_below, strict=True):
            unit_weights = np.bincount(
                rng.integers(block.size, size=n_draws), minlength=block.size
            )
            counts.append(np.append(0, unit_weights[part.member].cumsum())[cut_indices])
        yield pd.DataFrame(
            [(part.grp, part.arm, part.lot, part.passed, np.ravel(counts))]
        )


def _merge_parts(counts_df: DataFrame, n_parts: int) -> DataFrame:
    """Tree-aggregate the partial counts until each arm's remaining parts fit in one task."""

    def sum_counts(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, parts["passed"][0], sum(parts["counts"]))])

    while n_parts > PARTS_PER_SUM:
        n_parts = -(-n_parts // PARTS_PER_SUM)
        bucketed = counts_df.selectExpr(
            "* EXCEPT (lot)", f"pmod(lot, {n_parts}) AS lot"
        )
        counts_df = bucketed.groupBy(*GROUP_KEYS, "lot").applyInPandas(
            sum_counts, COUNTS_SCHEMA
        )
    return counts_df


def _narrow_search_ranges(counts_df: DataFrame, step: int) -> DataFrame:
    """Advance each search past the cutpoints whose cumulative weight is below the median rank."""

    def advance_offsets(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(parts["counts"]).reshape(-1, 2, CUTS)
        median_ranks = (counts[..., -1:] + [[1], [2]]) // 2
        increments = step * (counts < median_ranks).sum(axis=2).ravel()
        return pd.DataFrame([(*key, parts["passed"][0] + increments)])

    schema = "grp string, arm boolean, passed array<bigint>"
    return counts_df.groupBy(*GROUP_KEYS).applyInPandas(advance_offsets, schema)
