"""Principal components and Mahalanobis distances from moments computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cellcohort.functions.arithmetic import array_from_template, dot_product, double

# Variances below these tolerances (absolute, and relative to the largest) are rounding noise.
NOISE_VARIANCE = 1e-24
NOISE_RATIO = 1e-12


@dataclass(frozen=True)
class PrincipalAxes:
    """The mean and principal axes of ``n`` samples, one axis per row by descending variance."""

    columns: Sequence[str]
    n: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def rank(self) -> int:
        """The numerical rank of the covariance matrix."""
        return int(
            (
                self.variances > max(NOISE_VARIANCE, NOISE_RATIO * self.variances[0])
            ).sum()
        )

    def squared_mahalanobis(self) -> str:
        """Return SQL for the squared Mahalanobis distance; null if the covariance is singular."""
        if self.rank < len(self.columns):
            return "double(NULL)"
        centred = [
            f"({x} - {double(m)})" for x, m in zip(self.columns, self.mean, strict=True)
        ]
        whitening = self.axes / np.sqrt(self.variances)[:, None]
        scores = [dot_product(centred, map(double, weights)) for weights in whitening]
        return dot_product(scores, scores)


def compute_principal_axes(df: DataFrame, columns: Sequence[str]) -> PrincipalAxes:
    """Eigendecompose the sample covariance, making each axis's largest-magnitude entry positive."""
    pairs = (f"{a}, {b}" for i, a in enumerate(columns) for b in columns[i:])
    n, mean, upper_triangle = df.selectExpr(
        "count(*)",
        array_from_template("nvl(avg({}), 0)", columns),
        array_from_template("nvl(covar_samp({}), 0)", pairs),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[::-1]]
    )
    return PrincipalAxes(columns, n, np.array(mean), variances[::-1].clip(min=0), axes)
