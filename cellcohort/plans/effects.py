"""Effect sizes and uncertainty estimates for responders vs. non-responders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.quoting import quoted_list
from cellcohort.functions.populations import HAS_ALL_POPULATIONS
from cellcohort.model import (
    DEFAULT_COHORT,
    IS_BASELINE,
    IS_RESPONDER,
    POPULATIONS,
    Cohort,
)
from cellcohort.operators.bootstrap import bootstrap_median_gap
from cellcohort.operators.dirichlet import fit_dirichlet_multinomial
from cellcohort.operators.permutation import run_permutation_test
from cellcohort.operators.shift import hodges_lehmann
from cellcohort.plans.cohorts import (
    get_cohort_samples,
    filter_comparable_samples,
    get_comparable_percentages,
)
from cellcohort.sources.store import Store


def response_shift_estimate(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Estimate responders' location shift in percentage points, with a 95% confidence interval.

    Uses the Hodges-Lehmann estimator, the effect size associated with the rank test.
    """
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort)
    return hodges_lehmann(
        percentages, "population", "percentage", IS_RESPONDER
    ).withColumnsRenamed(
        {"n1": "n_responders", "n2": "n_nonresponders", "shift": "shift_pct"}
    )


def bootstrap_median_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 1000,
    seed: int = 0,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Compute a subject-level bootstrap 95% CI for the arms' difference in median percentage."""
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort)
    differences = bootstrap_median_gap(
        percentages,
        "population",
        "percentage",
        IS_RESPONDER,
        "subject",
        "sample",
        resamples,
        seed,
    )
    return differences.withColumnsRenamed(
        {"n_units": "n_subjects", "gap": "median_difference"}
    )


def subject_permutation_test(
    spark: SparkSession,
    data_dir: str,
    *,
    shuffles: int = 999,
    seed: int = 0,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Compute rank-test p-values, permuting responses by subject to handle repeated measures."""
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort)
    test_results = run_permutation_test(
        percentages, "population", "percentage", IS_RESPONDER, "subject", shuffles, seed
    )
    return test_results.withColumnRenamed("n_units", "n_subjects")


def composition_model(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Fit a Dirichlet-multinomial model to each arm's baseline counts.

    ``expected_pct`` is a population's expected percentage. A lower ``concentration`` means more
    overdispersion between samples. Both are null when they cannot be estimated from the data.
    """
    samples = filter_comparable_samples(
        get_cohort_samples(Store(spark, data_dir), cohort)
    )
    complete_baselines = samples.filter(f"{IS_BASELINE} AND {HAS_ALL_POPULATIONS}")
    return (
        fit_dirichlet_multinomial(complete_baselines, "response", POPULATIONS)
        .selectExpr(
            "*", f"posexplode(array({quoted_list(POPULATIONS)})) AS (index, population)"
        )
        .selectExpr(
            "response",
            "population",
            "n_rows AS n_samples",
            "alphas[index] AS alpha",
            "aggregate(alphas, 0D, (total, a) -> total + a) AS concentration",
            "100 * alpha / concentration AS expected_pct",
        )
    )
