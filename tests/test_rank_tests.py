from __future__ import annotations

import numpy as np
import pytest

from cellcohort.operators.rank_tests import (
    adjust_fdr,
    find_best_cutoff,
    kruskal_wallis,
    mann_whitney,
    compute_roc_auc,
    wilcoxon_signed_rank,
    compute_two_arm_distribution,
    van_elteren,
)
from cellcohort.runtime import create_small_dataframe
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_observations_df(spark, groups: dict[str, tuple]):
    rows = [
        (name, arm, float(x))
        for name, arms in groups.items()
        for arm, values in enumerate(arms)
        for x in values
    ]
    return create_small_dataframe(spark, rows, "g string, arm int, x double")


def make_two_arm_distribution(spark, groups: dict[str, tuple]):
    return compute_two_arm_distribution(
        make_observations_df(spark, groups), ["g"], "x", "arm = 0"
    )


def test_mann_whitney_matches_reference_values(spark):
    cases = {
        "exact": ([1, 2, 3], [4, 5, 6], 0.0, 0.1),
        "swapped": ([4, 5, 6], [1, 2, 3], 9.0, 0.1),
        "capped": ([1, 4], [2, 3], 2.0, 1.0),
        "largest exact": (range(1, 9), range(9, 18), 0.0, 8.227067050596462e-05),
        "smallest normal": (range(1, 10), range(10, 19), 0.0, 0.0004122948020616911),
        "tied": ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, 0.13665824773814753),
        "all equal": ([5, 5], [5, 5], 2.0, 1.0),
        "one arm": ([1], [], None, None),
    }
    result_df = mann_whitney(
        make_two_arm_distribution(
            spark, {name: case[:2] for name, case in cases.items()}
        ),
        ["g"],
    )
    expected = [(name, *case[2:]) for name, case in cases.items()]
    assert_same_rows(result_df.select("g", "u", "p_value"), expected, tolerance=1e-14)


def test_large_sample_p_values_match_scipy_and_statsmodels(spark):
    # U, p and adjusted p from SciPy and statsmodels for arms of size 993 and 975 with no ties.
    expected = [
        (515276.0, 0.013344218813937624, 0.06672109406968811),
        (459971.0, 0.055702309738266245, 0.1392557743456656),
        (464546.0, 0.1210507982042857, 0.20175133034047618),
        (466510.0, 0.16315013268752876, 0.20393766585941095),
        (478176.0, 0.6390858847346418, 0.6390858847346418),
    ]
    groups = {
        str(u): ([(u + i) // 993 - (i + 1) / 1000 for i in range(993)], range(975))
        for u, _, _ in expected
    }
    result_df = adjust_fdr(
        mann_whitney(make_two_arm_distribution(spark, groups), ["g"])
    )
    assert_same_rows(
        result_df.select("u", "p_value", "p_value_fdr_bh"), expected, tolerance=1e-13
    )


def test_u_statistic_and_roc_auc_match_pairwise_comparison(spark):
    rng = np.random.default_rng(0)
    first_arm = rng.integers(0, 40, 150)
    second_arm = rng.integers(5, 50, 201)
    pair_scores = (first_arm[:, None] > second_arm) + (
        first_arm[:, None] == second_arm
    ) / 2
    auc_se = np.sqrt(
        pair_scores.mean(1).var(ddof=1) / 150 + pair_scores.mean(0).var(ddof=1) / 201
    )
    distribution = make_two_arm_distribution(spark, {"g": (first_arm, second_arm)})
    assert_same_rows(
        mann_whitney(distribution, ["g"]).select("u", "median1", "median2"),
        [(pair_scores.sum(), np.median(first_arm), np.median(second_arm))],
    )
    assert_same_rows(
        compute_roc_auc(distribution, ["g"]).select("auc", "se"),
        [(pair_scores.mean(), auc_se)],
    )


def test_fdr_adjustment_uses_running_minimum_and_skips_nulls(spark):
    families = {
        "minimum": [(0.01, 0.04), (0.03, 0.14 / 3), (0.035, 0.14 / 3), (0.2, 0.2)],
        "tied": [(0.2, 0.3), (0.2, 0.3), (1.0, 1.0)],
        "with null": [(0.02, 0.02), (None, None)],
        "only null": [(None, None)],
    }
    expected = [(name, *case) for name, cases in families.items() for case in cases]
    p_values_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "family string, p_value double"
    )
    assert_same_rows(adjust_fdr(p_values_df, ["family"]), expected)


def test_best_cutoff_breaks_ties_by_smallest_value_then_above_direction(spark):
    groups = {
        "high": ([2, 4], [1, 3]),
        "low": ([1, 2], [3]),
        "flat": ([7], [7]),
        "lone": ([1], []),
    }
    assert_same_rows(
        find_best_cutoff(make_two_arm_distribution(spark, groups), ["g"]),
        [
            ("high", 1.0, "above", 1.0, 0.5),
            ("low", 2.0, "at_most", 1.0, 1.0),
            ("flat", 7.0, "above", 0.0, 1.0),
        ],
    )


def test_wilcoxon_drops_zeros_and_computes_median_of_mixed_sign_values(spark):
    df = make_observations_df(spark, {"g": ([-4, -1, 0, 2, 4],), "zeros": ([0, 0],)})
    result_df = wilcoxon_signed_rank(df, ["g"], "x").select(
        "g", "n", "median", "w_plus"
    )
    assert_same_rows(result_df, [("g", 4, 0.5, 5.5)])


def test_zero_variance_input_returns_p_value_of_one(spark):
    df = make_observations_df(spark, {"g": ([3, 3], [3], [3])})
    assert_same_rows(kruskal_wallis(df, ["g"], "x", "arm"), [("g", 3, 4, 0.0, 1.0)])
    strata = make_two_arm_distribution(
        spark, {"flat": ([3, 3], [3]), "one arm": ([1, 2], [])}
    )
    assert_same_rows(van_elteren(strata, [], "g"), [(1, 3, 0.0, 1.0)])
