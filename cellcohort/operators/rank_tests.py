"""Rank statistics for any number of groups, computed from their distributions.

Pairs of observations are counted from running totals and never materialised. Products use doubles,
because pair counts overflow a bigint long before the data exceeds a cluster's capacity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellcohort.functions.tails import (
    Z_95,
    chi_square_upper_p,
    exact_rank_sum_two_sided_p,
    normal_two_sided_p,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.ordering import (
    CUMULATIVE_RANGE_FRAME,
    over_clause,
    add_running_totals,
)
from cellcohort.operators.quantiles import (
    compute_distribution,
    median,
    value_at_position,
)

MAX_EXACT_ARM_SIZE = 8


def compute_two_arm_distribution(
    df: DataFrame, group_cols: Sequence[str], value_expr: str, first_arm_condition: str
) -> DataFrame:
    """Compute a distribution that counts the first arm as ``n1`` and the second as ``n2``."""
    return compute_distribution(
        df,
        group_cols,
        value_expr,
        {"n1": first_arm_condition, "n2": f"NOT ({first_arm_condition})"},
    )


def compute_rank_sums(
    distribution_df: DataFrame, group_cols: Sequence[str], *extra_agg_exprs: str
) -> DataFrame:
    """Compute arm sizes, the first arm's ``u``, its tie-corrected ``variance`` and ``has_ties``.

    Within each group, ``u`` counts the pairs in which the first arm's value is larger, with ties
    counting as half, and is null if an arm is empty. ``extra_agg_exprs`` are additional aggregates
    over the two-arm distribution.
    """
    n_pairs = "nullif(double(sum(n1)) * sum(n2), 0)"
    centred_rank = "(n1_below + n2_below + (n1 + n2 - n1_total - n2_total) / 2)"
    sum_of_squares = f"sum((n1 + n2) * {centred_rank} * {centred_rank})"
    return aggregate(
        distribution_df,
        group_cols,
        f"if({n_pairs} IS NULL, NULL, sum(n1 * (n2_below + n2 / 2))) AS u",
        f"{n_pairs} * {sum_of_squares} / nullif(sum(n1 + n2) * (sum(n1 + n2) - 1D), 0) AS variance",
        "max(n1 + n2) > 1 AS has_ties",
        *extra_agg_exprs,
        "sum(n1) AS n1",
        "sum(n2) AS n2",
    )


def mann_whitney(distribution_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on each group of a two-arm distribution.

    Returns ``n1``, ``n2``, ``median1``, ``median2``, ``u`` and ``p_value``. The p-value is exact
    when an arm has at most eight values and there are no ties. Otherwise it uses the normal
    approximation with tie and continuity corrections, and is 1 if all values are equal.
    """
    rank_sums_df = compute_rank_sums(
        distribution_df,
        group_cols,
        f"{median('n1')} AS median1",
        f"{median('n2')} AS median2",
    )
    exact_p_value = exact_rank_sum_two_sided_p("lesser_u", "small_arm", "large_arm")
    return rank_sums_df.selectExpr(
        "*",
        "least(n1, n2) AS small_arm",
        "greatest(n1, n2) AS large_arm",
        "try_cast(least(u, double(n1) * n2 - u) AS bigint) AS lesser_u",
        "greatest(abs(u - n1 / 2 * n2) - 0.5D, 0) / nullif(sqrt(variance), 0) AS z",
    ).selectExpr(
        *group_cols,
        "n1",
        "n2",
        "median1",
        "median2",
        "u",
        f"""CASE
            WHEN u IS NULL THEN NULL
            WHEN variance = 0 THEN 1D
            WHEN small_arm <= {MAX_EXACT_ARM_SIZE} AND NOT has_ties THEN {exact_p_value}
            ELSE {normal_two_sided_p("z")}
        END AS p_value""",
    )


def adjust_fdr(tests_df: DataFrame, family_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``p_value_fdr_bh``, the Benjamini-Hochberg adjustment of ``p_value`` within a family.

    Null p-values stay null and are excluded from the test count. Each family is sorted in one task,
    which is safe because it has one row per test rather than per observation.
    """
    partition_exprs = [*family_cols, "p_value IS NULL"]
    # cume_dist() is a test's rank divided by the number of tests.
    scaled_df = tests_df.selectExpr(
        "*",
        f"p_value / cume_dist() {over_clause(partition_exprs, ['p_value'], CUMULATIVE_RANGE_FRAME)} AS scaled",
    )
    return scaled_df.selectExpr(
        *tests_df.columns,
        f"min(scaled) {over_clause(partition_exprs, ['p_value DESC'])} AS p_value_fdr_bh",
    )


def van_elteren(
    distribution_df: DataFrame, group_cols: Sequence[str], stratum_col: str
) -> DataFrame:
    """Run a stratified rank-sum test, returning ``n_strata``, ``n``, ``z`` and ``p_value``.

    ``distribution_df`` is a two-arm distribution by group and stratum. Strata missing an arm are
    excluded.
    """
    strata_df = compute_rank_sums(distribution_df, [*group_cols, stratum_col]).filter(
        "u IS NOT NULL"
    )
    centred_statistic = "sum((u - n1 / 2 * n2) / (n1 + n2 + 1))"
    standard_error = "sqrt(sum(variance / pow(n1 + n2 + 1, 2)))"
    return aggregate(
        strata_df,
        group_cols,
        "count(*) AS n_strata",
        "sum(n1 + n2) AS n",
        f"coalesce({centred_statistic} / nullif({standard_error}, 0), 0D) AS z",
    ).selectExpr("*", f"{normal_two_sided_p('z')} AS p_value")


def wilcoxon_signed_rank(
    df: DataFrame, group_cols: Sequence[str], diff_col: str
) -> DataFrame:
    """Run a Wilcoxon signed-rank test, returning ``n``, ``median``, ``w_plus`` and ``p_value``.

    Zero differences are excluded. The p-value uses the tie-corrected normal approximation.
    """
    nonzero_df = df.filter(f"{diff_col} <> 0")
    magnitudes_df = compute_two_arm_distribution(
        nonzero_df, group_cols, f"abs({diff_col})", f"{diff_col} > 0"
    )

    def signed_value_at_position(position: str) -> str:
        # In signed order, negative differences come first, by descending magnitude.
        positive = value_at_position(f"{position} - n2_total", "n1")
        negative = value_at_position(f"n2_total + 1 - {position}", "n2")
        return f"coalesce({positive}, -{negative})"

    lower = signed_value_at_position("((n1_total + n2_total + 1) div 2)")
    upper = signed_value_at_position("((n1_total + n2_total) div 2 + 1)")
    rank = "(n1_below + n2_below + (n1 + n2 + 1) / 2)"
    return aggregate(
        magnitudes_df,
        group_cols,
        "sum(n1 + n2) AS n",
        f"({lower} + {upper}) / 2 AS median",
        f"sum(n1 * {rank}) AS w_plus",
        f"sum((n1 - n2) * {rank}) / sqrt(sum((n1 + n2) * {rank} * {rank})) AS z",
    ).selectExpr(
        *group_cols, "n", "median", "w_plus", f"{normal_two_sided_p('z')} AS p_value"
    )


def kruskal_wallis(
    df: DataFrame, group_cols: Sequence[str], value_col: str, arm_col: str
) -> DataFrame:
    """Run a Kruskal-Wallis test, returning ``n_arms``, ``n``, tie-corrected ``h`` and ``p_value``.

    Groups with a single arm are omitted.
    """
    counts_df = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        [*group_cols, value_col, arm_col],
        "count(*) AS n",
    )
    centred_rank = "(n_below + (n_tied - n_total) / 2)"
    arm_stats_df = aggregate(
        add_running_totals(counts_df, group_cols, value_col, ["n"], ties=True),
        [*group_cols, arm_col],
        "sum(n) AS size",
        f"pow(sum(n * {centred_rank}), 2) / sum(n) AS between_arms",
        f"sum(n * {centred_rank} * {centred_rank}) AS overall",
    )
    tests_df = aggregate(
        arm_stats_df,
        group_cols,
        "count(*) AS n_arms",
        "sum(size) AS n",
        "coalesce((sum(size) - 1) * sum(between_arms) / nullif(sum(overall), 0), 0D) AS h",
    )
    p_value = chi_square_upper_p("h", "n_arms - 1")
    return tests_df.filter("n_arms > 1").selectExpr("*", f"{p_value} AS p_value")


def compute_roc_auc(distribution_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the area under the ROC curve with DeLong's standard error and 95% confidence interval.

    Groups with fewer than two values in either arm are omitted.
    """
    # Centre the placement values on 0.5 to keep the sums of squares numerically stable.
    placements_df = distribution_df.filter("n1_total > 1 AND n2_total > 1").selectExpr(
        "*",
        "(n2_below + n2 / 2) / n2_total - 0.5D AS place1",
        "0.5D - (n1_below + n1 / 2) / n1_total AS place2",
    )

    def variance_of_mean(count_col: str, placement_col: str) -> str:
        sum_of_squares = f"sum({count_col} * {placement_col} * {placement_col}) - pow(sum({count_col} * {placement_col}), 2) / sum({count_col})"
        return (
            f"greatest({sum_of_squares}, 0) / (sum({count_col}) - 1) / sum({count_col})"
        )

    return aggregate(
        placements_df,
        group_cols,
        "sum(n1) AS n1",
        "sum(n2) AS n2",
        "sum(n1 * (n2_below + n2 / 2)) / sum(n1) / sum(n2) AS auc",
        f"sqrt({variance_of_mean('n1', 'place1')} + {variance_of_mean('n2', 'place2')}) AS se",
    ).selectExpr(
        "*",
        f"greatest(auc - {Z_95}D * se, 0) AS ci_low",
        f"least(auc + {Z_95}D * se, 1) AS ci_high",
    )


def find_best_cutoff(
    distribution_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find the observed cutoff and direction that maximise sensitivity plus specificity (Youden's J).

    Direction 'above' classifies values above the cutoff as the first arm, and 'at_most' those at or
    below it. Scores are compared exactly; ties prefer the smaller cutoff, then 'above'.
    """
    cutoffs_df = distribution_df.filter("n1_total > 0 AND n2_total > 0").selectExpr(
        *group_cols,
        "value AS cutoff",
        "n1_below + n1 AS n1_up_to",
        "n2_below + n2 AS n2_up_to",
        "n1_total",
        "n2_total",
        "cast(n2_up_to AS decimal(17)) * cast(n1_total AS decimal(17))"
        " - cast(n1_up_to AS decimal(17)) * cast(n2_total AS decimal(17)) AS gain_above",
    )
    candidate_struct = """struct(
        cutoff,
        if(gain_above >= 0, 'above', 'at_most') AS direction,
        if(gain_above >= 0, n1_total - n1_up_to, n1_up_to) / n1_total AS sensitivity,
        if(gain_above >= 0, n2_up_to, n2_total - n2_up_to) / n2_total AS specificity)"""
    best_df = aggregate(
        cutoffs_df,
        group_cols,
        f"min_by({candidate_struct}, struct(-abs(gain_above), cutoff)) AS best",
    )
    return best_df.selectExpr(*group_cols, "best.*")
