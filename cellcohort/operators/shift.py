"""The Hodges-Lehmann shift between two arms: the median of all their pairwise differences."""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cellcohort.functions.tails import Z_95
from cellcohort.operators.grouping import aggregate

GRID_STEPS_PER_POINT = 2000


def hodges_lehmann(
    df: DataFrame, group_col: str, percentage_col: str, first_arm_condition: str
) -> DataFrame:
    """Return ``n1``, ``n2``, the first arm's ``shift`` and its 95% confidence interval per group.

    Groups missing an arm are omitted. Percentages are binned on a grid of 0.0005 percentage points,
    which is also the maximum error. A task therefore processes at most 200,001 bins per group,
    regardless of the row count.
    """
    grid_df = aggregate(
        df.where(f"{percentage_col} IS NOT NULL"),
        [group_col, f"bigint(rint({percentage_col} * {GRID_STEPS_PER_POINT})) AS step"],
        f"count_if({first_arm_condition}) AS n1",
        f"count_if(NOT ({first_arm_condition})) AS n2",
    )
    schema = f"{group_col} string, n1 bigint, n2 bigint, shift double, ci_low double, ci_high double"
    return grid_df.groupBy(group_col).applyInPandas(_estimate_shift, schema)


def _estimate_shift(key: tuple, grid: pd.DataFrame) -> pd.DataFrame:
    """Find one group's shift and interval by binary search, counting pairs with cumulative sums."""
    n1 = int(grid["n1"].sum())
    n2 = int(grid["n2"].sum())
    n_pairs = n1 * n2
    if not n_pairs:
        return pd.DataFrame()
    grid = grid.sort_values("step")
    steps = grid["step"].to_numpy()
    count_dtype = np.int64 if n_pairs < 2**63 else object
    first_arm_counts = grid["n1"].to_numpy().astype(count_dtype)
    second_arm_suffix_sums = (n2 - np.append(0, grid["n2"].cumsum())).astype(
        count_dtype
    )
    candidates = range(steps[0] - steps[-1], steps[-1] - steps[0] + 1)

    def count_pairs_at_most(difference: int) -> int:
        return (
            first_arm_counts
            @ second_arm_suffix_sums[np.searchsorted(steps, steps - difference)]
        )

    def find_kth_difference(k: int) -> float:
        return (
            candidates[bisect_left(candidates, k, key=count_pairs_at_most)]
            / GRID_STEPS_PER_POINT
        )

    ci_rank = max(
        1, math.floor(n_pairs / 2 - Z_95 * math.sqrt(n_pairs * (n1 + n2 + 1) / 12))
    )
    shift = (
        find_kth_difference((n_pairs + 1) // 2) + find_kth_difference(n_pairs // 2 + 1)
    ) / 2
    return pd.DataFrame(
        [
            (
                *key,
                n1,
                n2,
                shift,
                find_kth_difference(ci_rank),
                find_kth_difference(n_pairs + 1 - ci_rank),
            )
        ]
    )
