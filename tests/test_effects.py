"""Test effect sizes and likelihood fits against brute-force results on a simulated trial."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cellcohort.model import IS_RESPONDER
from cellcohort.operators import bootstrap
from cellcohort.operators.dirichlet import fit_dirichlet_multinomial
from cellcohort.operators.mixed_model import fit_random_intercept
from cellcohort.operators.permutation import run_permutation_test
from cellcohort.plans import effects
from cellcohort.plans.longitudinal import repeated_measures_model
from cellcohort.runtime import create_small_dataframe
from tests.support import assert_same_rows, tuples

SHARE_SCHEMA = "population string, percentage double, response string, subject string, sample string"


def collect_by_population(df) -> dict:
    return {row.population: row for row in df.collect()}


def split_arms(shares: pd.DataFrame) -> list[pd.DataFrame]:
    return [shares[shares.response == response] for response in ("yes", "no")]


def assert_is_local_maximum(objective, estimates: np.ndarray, nudge: float) -> None:
    """Assert that perturbing any one estimate, or all together, up or down lowers the objective."""
    directions = np.vstack([np.eye(len(estimates)), np.ones(len(estimates))])
    perturbed = [
        objective(estimates * (1 + eps * d))
        for d in directions
        for eps in (nudge, -nudge)
    ]
    assert objective(estimates) > max(perturbed)


def test_shift_estimate_matches_sorted_pairwise_differences(
    spark, simulated, simulated_shares
):
    actual = collect_by_population(effects.response_shift_estimate(spark, simulated))
    for population, shares in simulated_shares.groupby("population"):
        yes, no = (arm.percentage.to_numpy() for arm in split_arms(shares))
        diffs = np.sort(np.subtract.outer(yes, no), axis=None)
        k = int(diffs.size / 2 - 1.96 * math.sqrt(diffs.size * (len(shares) + 1) / 12))
        expected = (len(yes), len(no), np.median(diffs), diffs[k - 1], diffs[-k])
        assert actual[population][1:] == pytest.approx(expected, abs=0.0005)


def assert_matches_reference_bootstrap(row, shares: pd.DataFrame) -> None:
    rng = np.random.default_rng(1)
    medians = []
    for arm in split_arms(shares):
        subject_values = [
            values.tolist() for _, values in arm.groupby("subject").percentage
        ]
        draws = rng.integers(
            len(subject_values), size=(3000, len(subject_values))
        ).tolist()
        medians.append(
            [np.median([x for i in draw for x in subject_values[i]]) for draw in draws]
        )
    ci_low, ci_high = np.percentile(np.subtract(*medians), [2.5, 97.5])
    yes_median, no_median = (arm.percentage.median() for arm in split_arms(shares))
    assert row[1:3] == (
        shares.subject.nunique(),
        pytest.approx(yes_median - no_median, abs=1e-12),
    )
    assert row[3:] == pytest.approx((ci_low, ci_high), abs=0.12 * (ci_high - ci_low))


def test_bootstrap_matches_reference_regardless_of_partitioning(
    request, spark, simulated, simulated_shares
):
    actual = collect_by_population(
        effects.bootstrap_median_difference(spark, simulated)
    )
    for population, shares in simulated_shares.groupby("population"):
        assert_matches_reference_bootstrap(actual[population], shares)
    request.getfixturevalue("many_tasks")
    assert (
        collect_by_population(effects.bootstrap_median_difference(spark, simulated))
        == actual
    )


def test_bootstrap_aggregates_blocks_with_skewed_subject(
    spark, simulated_shares, monkeypatch
):
    shares = simulated_shares[simulated_shares.population == "b_cell"].reset_index()
    shares.loc[(shares.response == "yes") & (shares.index % 3 > 0), "subject"] = (
        "dominant"
    )
    input_pdf = shares[["population", "percentage", "response", "subject", "sample"]]
    df = create_small_dataframe(
        spark, [*input_pdf.to_numpy(), ("one arm", 1.0, "no", "u", "s")], SHARE_SCHEMA
    )
    monkeypatch.setattr(bootstrap, "PARTS_PER_SUM", 2)
    monkeypatch.setattr(bootstrap, "ROWS_PER_PART", 200)
    (row,) = bootstrap.bootstrap_median_gap(
        df,
        "population",
        "percentage",
        IS_RESPONDER,
        "subject",
        "sample",
        units_per_block=50,
    ).collect()
    assert_matches_reference_bootstrap(row, shares)


def compute_centred_auc(ranks: np.ndarray, in_first_arm: np.ndarray) -> float:
    n1, n2 = in_first_arm.sum(), (~in_first_arm).sum()
    return (ranks[in_first_arm].sum() - n1 * (n1 + 1) / 2) / (n1 * n2) - 0.5


def test_permutation_test_matches_reference_with_single_or_multiple_blocks(
    spark, simulated, simulated_shares
):
    input_pdf = simulated_shares[
        ["population", "percentage", "response", "subject", "sample"]
    ]
    df = create_small_dataframe(spark, input_pdf.to_numpy(), SHARE_SCHEMA)
    multi_block_df = run_permutation_test(
        df, "population", "percentage", IS_RESPONDER, "subject", units_per_block=150
    )
    single_block_df = effects.subject_permutation_test(spark, simulated)
    results = collect_by_population(single_block_df), collect_by_population(
        multi_block_df
    )
    rng = np.random.default_rng(1)
    for population, shares in simulated_shares.groupby("population"):
        subject_idx = pd.factorize(shares.subject, sort=True)[0]
        is_responder = (shares.groupby("subject").response.first() == "yes").to_numpy()
        ranks = shares.percentage.rank().to_numpy()
        observed = compute_centred_auc(ranks, is_responder[subject_idx])
        permutations = (rng.permutation(is_responder) for _ in range(5000))
        null_stats = [
            compute_centred_auc(ranks, labels[subject_idx]) for labels in permutations
        ]
        p = np.mean(np.abs(null_stats) >= abs(observed))
        for actual in results:
            assert actual[population][1:3] == (
                len(is_responder),
                pytest.approx(0.5 + observed),
            )
            assert (
                abs(actual[population].p_value - p)
                <= 4 * math.sqrt(p * (1 - p) / 999) + 0.003
            )


def test_permutation_test_counts_ties_with_observed_statistic(spark):
    values = np.array([1.0, 2, 2, 5, 6, 7, 9])
    subjects = np.array([0, 0, 1, 2, 3, 3, 3])
    rows = [
        ("p", x, "yes" if subject < 2 else "no", str(subject), str(i))
        for i, (x, subject) in enumerate(zip(values, subjects, strict=True))
    ]
    ranks = pd.Series(values).rank().to_numpy()
    stats = [
        abs(compute_centred_auc(ranks, np.isin(subjects, c)))
        for c in combinations(range(4), 2)
    ]
    (row,) = run_permutation_test(
        create_small_dataframe(spark, rows, SHARE_SCHEMA),
        "population",
        "percentage",
        IS_RESPONDER,
        "subject",
    ).collect()
    assert row.p_value == pytest.approx(np.mean(np.array(stats) >= stats[0]), abs=0.06)


def test_mixed_model_maximises_the_full_normal_likelihood(
    spark, simulated, simulated_shares
):
    actual = collect_by_population(repeated_measures_model(spark, simulated))
    for population, shares in simulated_shares.query("t >= 0").groupby("population"):
        r = (shares.response == "yes").to_numpy(float)
        t = shares.t.to_numpy()
        design = np.column_stack([np.ones(len(shares)), r, t, r * t])
        subjects = shares.groupby("subject").indices.values()

        def log_likelihood(
            estimates, design=design, shares=shares, subjects=subjects
        ) -> float:
            residuals = shares.percentage.to_numpy() - design @ estimates[:4]
            total = 0.0
            for indices in subjects:
                covariance = estimates[4] + estimates[5] * np.eye(len(indices))
                total -= residuals[indices] @ np.linalg.solve(
                    covariance, residuals[indices]
                )
                total -= np.linalg.slogdet(covariance)[1]
            return total

        assert actual[population][1:3] == (len(subjects), len(shares))
        assert_is_local_maximum(
            log_likelihood, np.array(actual[population][3:]), nudge=1e-4
        )


def test_mixed_model_handles_boundary_and_degenerate_fits(spark):
    def make_unit(unit: int, values: list[float], times=(0, 1, 2)) -> list[tuple]:
        return [
            (unit, unit % 2 == 1, t, float(y))
            for t, y in zip(times, values, strict=False)
        ]

    groups = {
        "no unit effect": [
            r for i in range(4) for r in make_unit(i, [1, 4, 1] if i < 2 else [3, 0, 3])
        ],
        "one arm": make_unit(0, [1, 5, 2]) + make_unit(2, [3, 1, 4]),
        "one time in an arm": make_unit(0, [1, 5, 2])
        + make_unit(1, [3, 1, 4], (7, 7, 7)),
        "no repeats": [r for i in range(8) for r in make_unit(i, [i * i % 5], (i,))],
        "perfect lines": [
            r for i in range(6) for r in make_unit(i, [i * i, i * i + 0.1, i * i + 0.2])
        ],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    df = create_small_dataframe(
        spark, rows, "g string, u int, a boolean, day bigint, v double"
    )
    fits_df = fit_random_intercept(df, "g", "u", "a", "day", "v")
    expected = {name: (None, None) for name in groups} | {"no unit effect": (0.0, 2.0)}
    assert_same_rows(
        fits_df.select("g", "unit_variance", "residual_variance"),
        [(name, *variances) for name, variances in expected.items()],
    )


def make_dirichlet_log_likelihood(counts: np.ndarray):
    def log_choose(a: float, x: int) -> float:
        """Return ln(gamma(a + x) / (gamma(a) * gamma(1 + x))), which stays small for large x."""
        if x < 10**8:
            return math.lgamma(a + x) - math.lgamma(1 + x) - math.lgamma(a)
        return (a - 1) * math.log(x + a / 2) - math.lgamma(a)

    return lambda alphas: math.fsum(
        sum(map(log_choose, alphas, row)) - log_choose(alphas.sum(), sum(row))
        for row in counts
    )


def test_composition_model_maximises_the_unbinned_likelihood(
    spark, simulated, simulated_shares
):
    actual_pdf = (
        effects.composition_model(spark, simulated).toPandas().sort_values("population")
    )
    complete_baseline = simulated_shares.query("t == 0 and n_populations == 5")
    for response, shares in complete_baseline.groupby("response"):
        counts = shares.pivot(index="sample", columns="population", values="count")
        fit = actual_pdf[actual_pdf.response == response]
        assert fit.population.tolist() == counts.columns.tolist()
        assert set(fit.n_samples) == {len(counts)}
        assert fit.concentration.tolist() == pytest.approx([fit.alpha.sum()] * 5)
        assert list(fit.expected_pct) == pytest.approx(
            list(100 * fit.alpha / fit.alpha.sum())
        )
        assert_is_local_maximum(
            make_dirichlet_log_likelihood(counts.to_numpy()),
            fit.alpha.to_numpy(),
            nudge=1e-5,
        )


def test_dirichlet_fit_handles_extreme_concentrations_and_undefined_mle(spark):
    rng = np.random.default_rng(8)
    groups = {
        "sparse": [
            rng.multinomial(40, rng.dirichlet([0.05, 0.1, 0.3])) for _ in range(80)
        ],
        "tight": [
            rng.multinomial(10**6, rng.dirichlet([2e3, 5e4, 1e4])) for _ in range(80)
        ],
        "single row": [(5, 9, 30)],
        "less than counting noise": [(100, 200, 300), (101, 199, 300), (50, 100, 151)],
        "absent category": [(0, 5, 90), (0, 70, 3)],
        "never mixed": [(9, 0, 0), (0, 7, 0), (0, 0, 8)],
        "one cell each": [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1)],
    }
    rows = [(name, *map(int, row)) for name, group in groups.items() for row in group]
    df = create_small_dataframe(spark, rows, "g string, a bigint, b bigint, c bigint")
    alphas = dict(
        tuples(fit_dirichlet_multinomial(df, "g", "abc").select("g", "alphas"))
    )
    assert {name for name in groups if alphas[name] is not None} == {"sparse", "tight"}
    for name in ("sparse", "tight"):
        assert_is_local_maximum(
            make_dirichlet_log_likelihood(groups[name]),
            np.array(alphas[name]),
            nudge=1e-3,
        )


@pytest.mark.parametrize(
    "job",
    [
        effects.response_shift_estimate,
        effects.bootstrap_median_difference,
        effects.subject_permutation_test,
        effects.composition_model,
        repeated_measures_model,
    ],
)
def test_empty_study_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
