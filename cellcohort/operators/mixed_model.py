"""A linear mixed model with a time trend for each of two arms and a random intercept per unit.

Units in the same arm with the same row count enter the likelihood in the same way, so two
aggregations reduce any amount of data to one row of sufficient statistics per arm and unit size.
``N`` rows give fewer than ``sqrt(2N)`` distinct sizes, and typically about ten.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cellcohort.operators.grouping import aggregate
from cellcohort.operators.maxima import find_local_maxima

ESTIMATE_COLUMNS = (
    "intercept",
    "arm_effect",
    "time_effect",
    "interaction",
    "unit_variance",
    "residual_variance",
)
VARIANCE_RATIO_GRID = (0.0, *np.logspace(-6, 16, 89))


def fit_random_intercept(
    df: DataFrame, by: str, unit: str, arm: str, time: str, value: str
) -> DataFrame:
    """Return ``n_units``, ``n_rows`` and the maximum-likelihood ``ESTIMATE_COLUMNS`` per group.

    The estimates are null if there is no unique maximum: when an arm has fewer than two distinct
    times, or when there is no residual variation within units.
    """

    def build_moment_exprs(t: str, y: str, prefix: str) -> list[str]:
        return [
            f"regr_sxx({y}, {t}) AS {prefix}_tt",
            f"regr_sxy({y}, {t}) AS {prefix}_ty",
            f"regr_syy({y}, {t}) AS {prefix}_yy",
            f"avg({t}) AS t",
            f"avg({y}) AS y",
        ]

    unit_moments = aggregate(
        df,
        [by, f"int({arm}) AS arm", unit],
        "count(*) AS n",
        f"min({time}) AS first_time",
        f"max({time}) AS last_time",
        *build_moment_exprs(time, value, "within"),
    )
    moments_by_size = aggregate(
        unit_moments,
        [by, "arm", "n"],
        "count(*) AS n_units",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        *(f"sum(within_{pair}) AS within_{pair}" for pair in ("tt", "ty", "yy")),
        *build_moment_exprs("t", "y", "between"),
    )
    estimates_schema = ", ".join(f"{name} double" for name in ESTIMATE_COLUMNS)
    return moments_by_size.groupBy(by).applyInPandas(
        _fit_group, f"{by} string, n_units bigint, n_rows bigint, {estimates_schema}"
    )


class _ProfileFit(NamedTuple):
    likelihood: float
    slope: float
    estimates: tuple[float, ...]


def _fit_group(key: tuple, sizes: pd.DataFrame) -> pd.DataFrame:
    """Maximise the likelihood over the variance ratio, comparing local maxima and the boundary."""
    moments = sizes.to_records()
    estimates = (None,) * len(ESTIMATE_COLUMNS)
    if _is_identifiable(sizes):
        maxima = find_local_maxima(
            lambda ratio: _fit_profile(moments, ratio).slope, VARIANCE_RATIO_GRID
        )
        estimates = max(
            _fit_profile(moments, ratio) for ratio in (0.0, *maxima)
        ).estimates
    return pd.DataFrame(
        [(*key, moments.n_units.sum(), moments.n_units @ moments.n, *estimates)]
    )


def _is_identifiable(sizes: pd.DataFrame) -> bool:
    """Return whether both arms' trends are estimable and within-unit residual variation remains."""
    arms = sizes.groupby("arm")
    tt, ty, yy = (arms[f"within_{pair}"].sum() for pair in ("tt", "ty", "yy"))
    residual_ss = yy.sum() - (ty**2 / tt.where(tt > 1e-9)).sum()
    rounding_noise = 1e-12 * yy.sum() + 1e-24 * (sizes["n_units"] @ sizes["n"])
    has_estimable_trends = (
        arms["first_time"].min() < arms["last_time"].max()
    ).sum() == 2
    return has_estimable_trends and residual_ss > rounding_noise


def _fit_profile(m: np.recarray, ratio: float) -> _ProfileFit:
    """Fit by generalised least squares for a fixed ratio of unit to residual variance."""

    def sum_by_arm(values: np.ndarray) -> np.ndarray:
        return np.bincount(m.arm, values)

    precision = m.n / (1 + m.n * ratio)
    weight = m.n_units * precision
    mean_t, mean_y = (
        sum_by_arm(weight * means) / sum_by_arm(weight) for means in (m.t, m.y)
    )
    dt, dy = m.t - mean_t[m.arm], m.y - mean_y[m.arm]
    tt = m.between_tt + m.n_units * dt * dt
    ty = m.between_ty + m.n_units * dt * dy
    yy = m.between_yy + m.n_units * dy * dy
    slopes = sum_by_arm(m.within_ty + precision * ty) / sum_by_arm(
        m.within_tt + precision * tt
    )
    intercepts = mean_y - slopes * mean_t

    b = slopes[m.arm]
    between_ss = (yy - 2 * b * ty + b * b * tt).clip(min=0)
    within_ss = (m.within_yy - 2 * b * m.within_ty + b * b * m.within_tt).sum()
    n_rows = m.n_units @ m.n
    variance = (within_ss + precision @ between_ss) / n_rows
    fixed_effects = (
        intercepts[0],
        intercepts[1] - intercepts[0],
        slopes[0],
        slopes[1] - slopes[0],
    )
    return _ProfileFit(
        likelihood=-n_rows * np.log(variance) - m.n_units @ np.log1p(m.n * ratio),
        slope=precision**2 @ between_ss / variance - weight.sum(),
        estimates=(*fixed_effects, ratio * variance, variance),
    )
