"""Evaluate each population's percentage as a biomarker of response or disease."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.populations import HAS_ALL_POPULATIONS, for_each_population
from cellcohort.model import DEFAULT_COHORT, IS_BASELINE, POPULATIONS, Cohort
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.operators.quantiles import compute_distribution, with_centred_ranks
from cellcohort.operators.rank_tests import find_best_cutoff, compute_roc_auc
from cellcohort.operators.reshape import unpivot_percentages
from cellcohort.plans.cohorts import (
    HAS_POSITIVE_TOTAL,
    get_cohort_samples,
    filter_comparable_samples,
    get_comparable_percentages,
)
from cellcohort.plans.comparison import (
    compute_response_distribution,
    compute_subject_medians,
)
from cellcohort.runtime import checkpoint, run_concurrently
from cellcohort.sources.store import Store

NORMAL_PERCENTILES = (2.5, 97.5)


def _compute_baseline_distribution(study: Store, cohort: Cohort) -> DataFrame:
    return compute_response_distribution(
        get_comparable_percentages(study, cohort).filter(IS_BASELINE)
    )


def marker_auc(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the ROC AUC of each population's baseline percentage as a predictor of response.

    An AUC below 0.5 means that responders have lower percentages.
    """
    aucs = compute_roc_auc(
        _compute_baseline_distribution(Store(spark, data_dir), cohort), ["population"]
    )
    return aucs.withColumnsRenamed({"n1": "n_responders", "n2": "n_nonresponders"})


def marker_best_cutoff(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Find each population's baseline percentage cutoff that best separates the response groups."""
    return find_best_cutoff(
        _compute_baseline_distribution(Store(spark, data_dir), cohort), ["population"]
    )


def population_correlations(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute Spearman's correlation per population pair and response, using complete samples."""
    samples = filter_comparable_samples(
        get_cohort_samples(Store(spark, data_dir), cohort)
    ).filter(HAS_ALL_POPULATIONS)
    percentages = unpivot_percentages(samples).selectExpr(
        "sample", "response", "population", "percentage"
    )
    ranks = aggregate(
        with_centred_ranks(percentages, ["response", "population"], "percentage"),
        ["sample", "response"],
        *for_each_population("max(if(population = '{p}', rank, NULL)) AS {p}"),
    )
    pair_exprs = (
        f"""struct('{a}' AS population_a, '{b}' AS population_b, count(*) AS n,
            try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS spearman)"""
        for a, b in combinations(sorted(POPULATIONS), 2)
    )
    correlations = aggregate(
        ranks, ["response"], f"array({', '.join(pair_exprs)}) AS pairs"
    )
    return correlations.selectExpr("response", "inline(pairs)")


def healthy_reference_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    healthy: str = "healthy",
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Rank baseline percentages against healthy subjects and flag those outside the central 95%.

    Each healthy subject contributes one median percentage, so the control donor does not dominate.
    """
    study = Store(spark, data_dir)
    patient_samples = get_cohort_samples(study, cohort).filter(
        f"{IS_BASELINE} AND {HAS_POSITIVE_TOTAL}"
    )
    healthy_samples = get_cohort_samples(
        study, Cohort(healthy, None, cohort.sample_type)
    ).filter(HAS_POSITIVE_TOTAL)
    columns = ["sample", "population", "subject", "percentage"]
    patient_percentages, healthy_medians = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                unpivot_percentages(patient_samples).selectExpr(*columns)
            ),
            lambda: compute_subject_medians(healthy_samples),
        ],
    )

    # Patient values are ranked against the healthy distribution but excluded from its counts.
    combined = healthy_medians.unionByName(
        patient_percentages, allowMissingColumns=True
    )
    percentiles = compute_distribution(
        combined, ["population"], "percentage", {"n": "sample IS NULL"}
    ).selectExpr(
        "population",
        "value AS percentage",
        "try_divide(100 * (n_below + n / 2), n_total) AS healthy_percentile",
    )
    low, high = NORMAL_PERCENTILES
    return join_skewed(
        patient_percentages, percentiles, ["population", "percentage"]
    ).selectExpr(
        *columns,
        "healthy_percentile",
        f"""CASE
            WHEN healthy_percentile < {low} THEN 'low'
            WHEN healthy_percentile > {high} THEN 'high'
            WHEN healthy_percentile IS NOT NULL THEN 'normal'
        END AS flag""",
    )
