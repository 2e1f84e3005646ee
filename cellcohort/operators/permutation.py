"""A rank-based permutation test that permutes arm labels at the unit (cluster) level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cellcohort.operators.blocks import (
    UNITS_PER_BLOCK,
    Block,
    assign_blocks,
    without_replacement,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, join_skewed
from cellcohort.operators.quantiles import with_centred_ranks
from cellcohort.runtime import checkpoint

TIE_TOLERANCE = 1e-12


def run_permutation_test(
    df: DataFrame,
    group_col: str,
    value_col: str,
    first_arm_condition: str,
    unit_col: str,
    n_permutations: int = 999,
    seed: int = 0,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Return ``n_units``, the first arm's ``auc`` and a two-sided ``p_value`` for each group.

    Groups missing an arm are omitted. Ranks do not depend on the arm labels, so each permutation
    only has to add up precomputed per-unit rank sums.
    """
    labelled_df = df.selectExpr(
        group_col, value_col, f"{unit_col} AS unit", f"{first_arm_condition} AS arm"
    )
    ranked_df = with_centred_ranks(labelled_df, [group_col], value_col)
    units_df = checkpoint(
        aggregate(
            ranked_df, [group_col, "unit", "arm"], "count(*) AS n", "sum(rank) AS ranks"
        )
    )
    group_stats_df = aggregate(
        units_df,
        [group_col],
        "count(*) AS n_units",
        "count_if(arm) AS in_first",
        "sum(n) AS n_rows",
        "try_divide(sum(if(arm, ranks, 0)), sum(if(arm, n, 0D)) * sum(if(arm, 0, n))) AS effect",
    )
    observed_df = checkpoint(group_stats_df.where("effect IS NOT NULL"))

    def permute_block(key: tuple, units_pdf: pd.DataFrame) -> pd.DataFrame:
        group, block_id, n_units, n_first_arm = key
        block = Block(seed, (group,), block_id, n_units, units_per_block)
        sample_sizes = block.share(
            np.full(n_permutations, n_first_arm), without_replacement
        )
        rng = block.generator()
        unit_totals = (
            units_pdf.sort_values("member")[["n", "ranks"]].to_numpy(float).T.copy()
        )
        permutation_sums = np.empty((n_permutations, 2))
        for first_arm_sums, sample_size in zip(
            permutation_sums, sample_sizes, strict=True
        ):
            sampled_indices = rng.choice(
                block.size, sample_size, replace=False, shuffle=False
            )
            first_arm_sums[:] = unit_totals.take(sampled_indices, axis=1).sum(axis=1)
        n, rank_sums = permutation_sums.T
        return pd.DataFrame(
            {
                group_col: group,
                "shuffle": range(n_permutations),
                "n": n,
                "ranks": rank_sums,
            }
        )

    arm_sizes_df = broadcast_if_small(observed_df.select(group_col, "in_first"))
    block_units_df = join_skewed(
        assign_blocks(units_df, [group_col], units_per_block), arm_sizes_df, [group_col]
    )
    block_sums_df = block_units_df.groupBy(
        group_col, "block", "n_units", "in_first"
    ).applyInPandas(
        permute_block, f"{group_col} string, shuffle int, n double, ranks double"
    )
    permutations_df = aggregate(
        block_sums_df, [group_col, "shuffle"], "sum(n) AS n", "sum(ranks) AS ranks"
    )
    is_as_extreme = (
        f"abs(ranks) / n / (n_rows - n) >= abs(effect) * (1 - {TIE_TOLERANCE})"
    )
    return aggregate(
        permutations_df.join(observed_df, group_col),
        [group_col, "n_units", "0.5D + effect AS auc"],
        f"(1 + count_if({is_as_extreme})) / {n_permutations + 1} AS p_value",
    )
