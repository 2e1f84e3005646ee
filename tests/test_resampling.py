"""Test that blockwise resampling matches the standard resampling distribution at any block size."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from cellcohort.operators import bootstrap
from cellcohort.operators.blocks import Block, with_replacement, without_replacement
from cellcohort.operators.ordering import add_row_numbers
from cellcohort.operators.permutation import run_permutation_test
from cellcohort.runtime import create_small_dataframe


@pytest.mark.parametrize(
    ("split", "chance"),
    [
        (
            with_replacement,
            lambda k: math.comb(4, k) * (2 / 7) ** k * (5 / 7) ** (4 - k),
        ),
        (
            without_replacement,
            lambda k: math.comb(2, k) * math.comb(5, 4 - k) / math.comb(7, 4),
        ),
    ],
)
def test_block_draw_counts_sum_to_total_and_match_expected_distribution(split, chance):
    draws_per_block = [
        Block(0, ("g",), n, 7, 2).share(np.full(40_000, 4), split) for n in range(4)
    ]
    assert (sum(draws_per_block) == 4).all()
    for draw_counts in draws_per_block[:3]:
        observed = np.bincount(draw_counts, minlength=5) / len(draw_counts)
        assert observed == pytest.approx([chance(k) for k in range(5)], abs=0.01)


def test_sampling_without_replacement_supports_billions_of_units():
    draw_counts = without_replacement(
        np.random.default_rng(0), np.full(5000, 10**10), 10**10, 10**10
    )
    assert draw_counts.mean() == pytest.approx(5e9, abs=2000)
    assert draw_counts.var() == pytest.approx(1e10 / 8, rel=0.08)


def test_blockwise_bootstrap_medians_match_exact_distribution(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "CUTS", 3)
    units = [[1.0], [2.0, 40.0], [4.0, 7.0, 11.0], [18.0, 18.0], [29.0, 47.0]]
    rows = [("g", True, unit, x) for unit, values in enumerate(units) for x in values]
    df = create_small_dataframe(
        spark, rows, "grp string, arm boolean, unit int, value double"
    )
    numbered_df = add_row_numbers(df, bootstrap.GROUP_KEYS, ["value"])
    medians_df = bootstrap.compute_resampled_medians(
        numbered_df, 6000, seed=0, units_per_block=2
    )
    observed = Counter(row.median for row in medians_df.collect())
    expected = Counter(
        np.median(np.concatenate(resample)) for resample in product(units, repeat=5)
    )
    assert observed.keys() <= expected.keys() and observed.total() == 6000
    assert all(
        abs(observed[median] / 6000 - n / 5**5) < 0.02 for median, n in expected.items()
    )


def test_response_labels_are_permuted_across_blocks(spark):
    """Each block has a single response label, so permuting within blocks would have no effect."""
    values = [1, 2, 3, 6, 4, 5, 7, 8]
    rows = [("g", float(x), unit < 4, unit) for unit, x in enumerate(values)]
    df = create_small_dataframe(
        spark, rows, "g string, x double, responds boolean, subject int"
    )
    result_df = run_permutation_test(
        df, "g", "x", "responds", "subject", 9999, units_per_block=2
    )
    exact_p_value = np.mean(
        [abs(sum(arm) - 18) >= 6 for arm in combinations(values, 4)]
    )
    assert result_df.first().p_value == pytest.approx(exact_p_value, abs=0.012)
