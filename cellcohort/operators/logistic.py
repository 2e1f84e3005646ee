"""Ridge logistic regression by Newton's method, for a few features and any number of rows.

Each pass is one aggregation that returns the loss, gradient and Hessian of every model, so models
are fitted together. About six passes reach full precision, where a first-order solver takes dozens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from cellcohort.functions.arithmetic import (
    array_from_template,
    dot_product,
    double_array,
)
from cellcohort.operators.grouping import aggregate

MAX_PASSES = 100
TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticFit:
    """Fitted coefficients (the intercept, then one per feature) and the number of training rows."""

    coefficients: list[float]
    n_rows: int


def log_odds(coefficients: str, features: Sequence[str]) -> str:
    """Return SQL for the model's log odds, given the name of its coefficient array column."""
    return dot_product(
        (f"{coefficients}[{i}]" for i in range(len(features) + 1)), ["1", *features]
    )


def probability(log_odds_expr: str) -> str:
    """Return SQL that converts log odds to a probability."""
    return f"1 / (1 + exp(-{log_odds_expr}))"


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model: str = "0",
    penalty: float = 1.0,
) -> dict[int, LogisticFit]:
    """Fit one regression for each value of the integer expression ``model``.

    The loss is the summed negative log-likelihood plus ``penalty`` times half the sum of squared
    coefficients, excluding the intercept. Models whose rows all have the same label are omitted.
    ``df`` is read once per pass, so it should be cheap to recompute.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    training_df = df.selectExpr(
        f"{model} AS model",
        f"int({label}) AS y",
        *(
            f"double({feature}) AS {name}"
            for feature, name in zip(features, feature_names, strict=True)
        ),
    )
    ridge = np.array([0.0] + [penalty] * len(features))
    initial_weights = np.zeros_like(ridge)
    upper_indices = np.triu_indices(len(ridge))

    fits: dict[int, LogisticFit] = {}
    candidates: dict[int, np.ndarray] = {}
    best: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(MAX_PASSES):
        current, candidates = candidates, {}
        for stats in _evaluate_models(training_df, feature_names, current):
            weights = current.get(stats.model, initial_weights)
            loss = stats.loss + ridge @ weights**2 / 2
            best_loss, best_weights = best.get(stats.model, (np.inf, initial_weights))
            if loss > best_loss * (1 + 1e-10):
                candidates[stats.model] = (weights + best_weights) / 2
                continue
            best[stats.model] = loss, weights
            hessian = np.zeros((len(ridge), len(ridge)))
            hessian[upper_indices] = hessian.T[upper_indices] = stats.curvature
            gradient = stats.gradient + ridge * weights
            step = np.linalg.solve(hessian + np.diag(ridge), gradient)
            if gradient @ step <= TOLERANCE * loss:
                fits[stats.model] = LogisticFit((weights - step).tolist(), stats.n)
            else:
                candidates[stats.model] = weights - step
        if not candidates:
            return fits
    raise RuntimeError(
        f"The logistic regression did not converge in {MAX_PASSES} passes."
    )


def _evaluate_models(
    training_df: DataFrame, feature_names: list[str], candidates: dict[int, np.ndarray]
) -> list[Row]:
    """Return one row with the loss, gradient and Hessian for each candidate model.

    If ``candidates`` is empty, every model is evaluated with zero coefficients.
    """
    if candidates:
        entries = (
            f"{model}, {double_array(weights)}" for model, weights in candidates.items()
        )
        training_df = training_df.filter(training_df["model"].isin(list(candidates)))
        coefficients = f"map({', '.join(entries)})[model]"
    else:
        coefficients = f"array_repeat(0D, {len(feature_names) + 1})"
    scored = training_df.selectExpr(
        "*",
        f"{coefficients} AS coefficients",
        f"{log_odds('coefficients', feature_names)} AS margin",
        f"{probability('margin')} AS p",
    )
    terms = ["1", *feature_names]
    products = (f"{a} * {b}" for i, a in enumerate(terms) for b in terms[i:])
    stats = aggregate(
        scored,
        ["model"],
        "count(*) AS n",
        "min(y) < max(y) AS has_both_labels",
        "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - y * margin) AS loss",
        array_from_template("sum((p - y) * {})", terms) + " AS gradient",
        array_from_template("sum(p * (1 - p) * {})", products) + " AS curvature",
    )
    return stats.filter("has_both_labels").collect()
