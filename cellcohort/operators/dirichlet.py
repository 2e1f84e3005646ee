"""Maximum-likelihood Dirichlet-multinomial fits, from a single pass over the counts.

The log-likelihood sums one smooth function over each category's counts and over the totals. Spark
groups these into bins under 1% wide, so each count below 128 has its own bin. A two-point
quadrature matching a bin's mean, variance and skewness reproduces its sum to about twelve digits.
The full bigint range needs fewer than 5,600 bins, which bounds the input to the fitting task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cellcohort.operators.grouping import aggregate
from cellcohort.operators.maxima import find_local_maxima

BINS_PER_LOG_UNIT = 128
CONCENTRATION_GRID = np.logspace(-8, 12, 41)
MAX_NEWTON_STEPS = 100
# Stirling's series for ln(gamma(z)): coefficients of 1/z, 1/z^3, ..., and the minimum accurate z.
STIRLING_COEFFICIENTS = np.array([1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188])
STIRLING_THRESHOLD = 10


def fit_dirichlet_multinomial(
    df: DataFrame, by: str, categories: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and the fitted ``alphas`` per group, using rows with a positive total.

    ``alphas`` is null if no finite positive values maximise the likelihood, for example when a
    category never occurs or the counts are not overdispersed relative to a multinomial.
    """
    count_exprs = ", ".join([*categories, " + ".join(categories)])
    counts_df = df.selectExpr(
        by, f"posexplode(array({count_exprs})) AS (category, x)"
    ).where("x > 0")
    bins = aggregate(
        counts_df,
        [by, "category", f"floor(ln(x) * {BINS_PER_LOG_UNIT}) AS bin"],
        "count(*) AS n",
        "avg(x) AS centre",
        "stddev_pop(x) AS deviation",
        "nvl(skewness(x), 0) AS lean",
    )

    def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        *category_counts, totals = (
            _BinnedCounts(category_bins)
            for _, category_bins in group.groupby("category")
        )
        alphas = (
            _maximise_likelihood(category_counts, totals)
            if len(category_counts) == len(categories)
            else None
        )
        return pd.DataFrame([(*key, totals.n, alphas)])

    return bins.groupBy(by).applyInPandas(
        fit_group, f"{by} string, n_rows bigint, alphas array<double>"
    )


class _BinnedCounts:
    """Binned counts ``x``, for summing ``ln(gamma(a + x) / gamma(a))`` and its derivatives in a."""

    def __init__(self, bins: pd.DataFrame) -> None:
        n, mean, stddev, skewness = (
            bins[["n", "centre", "deviation", "lean"]].to_numpy().T
        )
        radius = np.hypot(1, skewness / 2)
        offsets = np.array([skewness / 2 - radius, skewness / 2 + radius])
        self.x = (mean + stddev * offsets).ravel()
        self.weights = (n * np.abs(offsets[::-1]) / (2 * radius)).ravel()
        self.n = int(bins["n"].sum())
        self.total = n @ mean

    def value(self, a: float) -> float:
        """Evaluate the sum in a form that avoids catastrophic cancellation."""
        skipped, a = self._step_up(a)
        remainder = _sum_inverse_odd_powers(
            STIRLING_COEFFICIENTS, a + self.x
        ) - _sum_inverse_odd_powers(STIRLING_COEFFICIENTS, a)
        terms = (
            (a - 0.5) * np.log1p(self.x / a)
            + self.x * (np.log(a + self.x) - 1)
            + remainder
        )
        return self.weights @ (terms - np.log1p(self.x / skipped).sum(axis=0))

    def slope(self, a: float) -> float:
        """Return the first derivative, a difference of digamma functions."""
        skipped, a = self._step_up(a)
        series = STIRLING_COEFFICIENTS * np.arange(1, 2 * len(STIRLING_COEFFICIENTS), 2)
        b = a + self.x
        remainder = (
            _sum_inverse_odd_powers(series, a) / a
            - _sum_inverse_odd_powers(series, b) / b
        )
        terms = np.log1p(self.x / a) + self.x / (2 * a * b) + remainder
        return self.weights @ (
            terms + (self.x / (skipped * (skipped + self.x))).sum(axis=0)
        )

    def bend(self, a: float) -> float:
        """Approximate the negative second derivative to about 1%, enough for Newton's method."""

        def sum_leading_terms(z: np.ndarray | float) -> np.ndarray | float:
            return 1 / z**2 + 1 / (z + 1) ** 2 + 1 / (z + 2) ** 2

        tail = self.x / ((a + 2.5) * (a + 2.5 + self.x))
        return self.weights @ (
            sum_leading_terms(a) - sum_leading_terms(a + self.x) + tail
        )

    @staticmethod
    def _step_up(a: float) -> tuple[np.ndarray, float]:
        """Increment ``a`` until Stirling's series is accurate; return skipped values and new a."""
        skipped = a + np.arange(max(0, STIRLING_THRESHOLD - int(a)))
        return skipped[:, None], a + len(skipped)


def _sum_inverse_odd_powers(
    coefficients: np.ndarray, z: np.ndarray | float
) -> np.ndarray | float:
    return np.polyval(coefficients[::-1], 1 / (z * z)) / z


def _maximise_likelihood(
    category_counts: list[_BinnedCounts], totals: _BinnedCounts
) -> np.ndarray | None:
    """Maximise the profile likelihood over the concentration (the sum of the alphas).

    For a fixed concentration, the log-likelihood is concave in the alphas.
    """
    pooled = np.array([counts.total for counts in category_counts]) / totals.total
    proportions = pooled.copy()

    def map_categories(method, alphas: np.ndarray) -> np.ndarray:
        return np.array(
            [
                method(counts, a)
                for counts, a in zip(category_counts, alphas, strict=True)
            ]
        )

    def solve_alphas(concentration: float) -> np.ndarray:
        # Equalise the gradients with log-scale Newton steps, warm-started from the last solution.
        for _ in range(MAX_NEWTON_STEPS):
            alphas = concentration * proportions
            gradients = map_categories(_BinnedCounts.slope, alphas)
            step_scale = gradients / (
                alphas * map_categories(_BinnedCounts.bend, alphas)
            )
            step = step_scale * (
                np.log(gradients)
                - np.average(np.log(gradients), weights=proportions * step_scale)
            )
            proportions[:] *= np.exp(step.clip(-1, 1))
            proportions[:] /= proportions.sum()
            if np.abs(step).max() < 1e-10:
                break
        return concentration * proportions

    def profile_derivative(concentration: float) -> float:
        """Return the derivative of the profile log-likelihood at this concentration."""
        alphas = solve_alphas(concentration)
        return alphas @ map_categories(
            _BinnedCounts.slope, alphas
        ) / concentration - totals.slope(concentration)

    def log_likelihood(alphas: np.ndarray) -> float:
        return map_categories(_BinnedCounts.value, alphas).sum() - totals.value(
            alphas.sum()
        )

    # A maximum must exceed the multinomial limit (infinite concentration) beyond rounding error.
    threshold = totals.total * (pooled @ np.log(pooled) + 1e-13)
    candidates = [
        solve_alphas(maximum)
        for maximum in find_local_maxima(profile_derivative, CONCENTRATION_GRID)
    ]
    return max(
        (alphas for alphas in candidates if log_likelihood(alphas) > threshold),
        key=log_likelihood,
        default=None,
    )
