"""Multiple imputation by Bayesian linear regression, pooled with Rubin's (1987) rules.

Only rows with missing values are replicated per imputation, and they are aggregated before any
shuffle. Random numbers are hashes of the seed and the row's keys, so retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellcohort.functions.arithmetic import double
from cellcohort.functions.tails import Z_95, normal_two_sided_p
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, join_skewed
from cellcohort.runtime import checkpoint

MIN_OBSERVED = 5


def pooled_mean_difference(
    df: DataFrame,
    by: Sequence[str],
    unit: str,
    in_first_arm: str,
    value: str,
    predictor: str,
    limits: tuple[float, float],
    imputations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Compute the first arm's mean ``value`` minus the second's, before and after imputing nulls.

    Each group and arm has its own regression of ``value`` on ``predictor``, in which a null
    predictor is treated as the mean. Imputed values are clipped to ``limits``. The pooled columns
    are null if an arm is absent, or needs imputation and has fewer than five observed values.
    """
    if imputations < 2:
        raise ValueError("Pooling needs at least two imputations.")
    group_keys = [*by, "arm"]
    df = checkpoint(
        df.selectExpr(
            *by, unit, f"{in_first_arm} AS arm", f"{value} AS y", f"{predictor} AS x"
        )
    )
    models = checkpoint(_sample_posterior_models(df, group_keys, imputations, seed))

    sample_expr = f"level + trend * nvl(x - mean_x, 0) + noise * {_normal_from_hash(f'stream, {unit}')}"
    clipped_expr = (
        f"least(greatest({sample_expr}, {double(limits[0])}), {double(limits[1])})"
    )
    valid_models = broadcast_if_small(models.filter("noise IS NOT NULL"))
    missing_rows = join_skewed(df.filter("y IS NULL"), valid_models, group_keys)
    deviations = missing_rows.selectExpr(
        *group_keys, "imputation", f"{clipped_expr} - mean_y AS gap"
    )
    observed_columns = ("n", "n_observed", "mean_y", "syy")
    completed_stats = aggregate(
        deviations.unionByName(models, allowMissingColumns=True),
        [*group_keys, "imputation"],
        "sum(gap) AS gaps",
        "sum(gap * gap) AS squared_gaps",
        *(f"max({column}) AS {column}" for column in observed_columns),
    ).selectExpr(
        "*",
        "if(n = n_observed, 0, gaps) / n AS moved",
        "try_divide(syy + nvl(squared_gaps, 0) - n * moved * moved, n * (n - 1D)) AS variance",
    )
    return _pool_estimates(completed_stats, by, imputations)


def _sample_posterior_models(
    df: DataFrame, group_keys: Sequence[str], imputations: int, seed: int
) -> DataFrame:
    """Return a posterior regression draw and the observed moments per group and imputation."""
    moments = aggregate(
        df,
        group_keys,
        "count(*) AS n",
        "count(y) AS n_observed",
        "avg(y) AS mean_y",
        "regr_avgx(y, x) AS mean_x",
        "var_pop(y) * count(y) AS syy",
        "regr_sxy(y, x) AS sxy",
        "if(regr_sxx(y, x) > 1e-12, regr_sxx(y, x), NULL) AS sxx",
        f"if(count(y) >= {MIN_OBSERVED}, count(y) - 2, NULL) AS freedom",
    )
    residual_ss = "greatest(syy - nvl(sxy * sxy / sxx, 0), 0)"
    # Wilson and Hilferty (1931): the cube root of a chi-square variable is approximately normal.
    variance = "2 / (9 * freedom)"
    cube_root = f"greatest(1 - {variance} + sqrt({variance}) * {_normal_from_hash('stream, 1')}, 0.1)"
    return moments.selectExpr(
        "*", f"explode(sequence(1, {imputations:d})) AS imputation"
    ).selectExpr(
        "*",
        f"xxhash64({seed:d}L, {', '.join(group_keys)}, imputation) AS stream",
        f"sqrt({residual_ss} / (freedom * pow({cube_root}, 3))) AS noise",
        f"mean_y + noise * {_normal_from_hash('stream, 2')} / sqrt(freedom + 2) AS level",
        f"nvl(sxy / sxx + noise * {_normal_from_hash('stream, 3')} / sqrt(sxx), 0) AS trend",
    )


def _pool_estimates(
    completed_stats: DataFrame, by: Sequence[str], imputations: int
) -> DataFrame:
    """Pool the estimates with Rubin's rules, combining within- and between-imputation variance."""

    def combine_arms(column: str, operator: str) -> str:
        return f"max(if(arm, {column}, NULL)) {operator} max(if(arm, NULL, {column}))"

    estimates = aggregate(
        completed_stats,
        [*by, "imputation"],
        "sum(n - n_observed) AS n_imputed",
        "sum(n_observed) AS n_observed",
        f"{combine_arms('mean_y', '-')} AS observed_difference",
        f"{combine_arms('mean_y + moved', '-')} AS difference",
        f"abs({combine_arms('variance', '+')}) AS variance",
    )
    pooled = aggregate(
        estimates,
        [*by, "n_observed", "n_imputed", "observed_difference"],
        "avg(difference) AS pooled_difference",
        "avg(variance) AS within",
        f"(1 + 1 / {imputations:d}) * var_samp(difference) AS across",
    )
    return pooled.selectExpr(
        "* EXCEPT (within, across)",
        "sqrt(within + across) AS se",
        f"pooled_difference - {Z_95}D * se AS ci_low",
        f"pooled_difference + {Z_95}D * se AS ci_high",
        f"{normal_two_sided_p('try_divide(pooled_difference, se)')} AS p_value",
        "try_divide(across, within + across) AS missing_information",
    )


def _normal_from_hash(keys: str) -> str:
    """Return SQL for a standard normal draw from the hash of ``keys`` (Box-Muller transform)."""
    u, v = (
        f"(shiftrightunsigned(xxhash64({keys}, {i}), 11) + 1) / {2**53}" for i in (0, 1)
    )
    return f"(sqrt(-2 * ln({u})) * cos(2 * pi() * {v}))"
