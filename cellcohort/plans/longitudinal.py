"""Longitudinal analysis of population percentages over the course of treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.populations import for_each_population, explode_populations
from cellcohort.model import (
    DEFAULT_COHORT,
    IS_BASELINE,
    IS_RESPONDER,
    POPULATIONS,
    TIME_FIELD,
    Cohort,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.operators.mixed_model import fit_random_intercept
from cellcohort.operators.quantiles import compute_group_medians
from cellcohort.operators.rank_tests import wilcoxon_signed_rank
from cellcohort.operators.reshape import unpivot_percentages
from cellcohort.plans.cohorts import (
    counts_to_percentages,
    get_cohort_samples,
    filter_comparable_samples,
    get_comparable_percentages,
    get_samples_with_counts,
)
from cellcohort.plans.comparison import (
    MEDIAN_COLUMNS,
    compare_arms,
    compute_response_distribution,
)
from cellcohort.sources.store import Store


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each on-treatment percentage with its baseline, change and log2 fold change.

    The baseline is the mean of the subject's day-0 percentages for the same sample type.
    """
    group_keys = ["subject", "sample_type"]
    percentages = counts_to_percentages(
        get_samples_with_counts(Store(spark, data_dir)),
        "sample",
        TIME_FIELD,
        *group_keys,
    )
    baselines = aggregate(
        percentages.filter(IS_BASELINE),
        group_keys,
        *for_each_population("avg({p}) AS baseline_{p}"),
    )
    return (
        join_skewed(
            percentages.filter(f"{TIME_FIELD} > 0"), baselines, group_keys, "left"
        )
        .selectExpr(
            "*", explode_populations(percentage="{p}", baseline_pct="baseline_{p}")
        )
        .filter("percentage IS NOT NULL")
        .selectExpr(
            "sample",
            "population",
            "subject",
            TIME_FIELD,
            "percentage",
            "baseline_pct",
            "percentage - baseline_pct AS change_pct",
            "log2(nullif(percentage, 0) / nullif(baseline_pct, 0)) AS log2_fold",
        )
    )


def subject_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each subject's percentages against days since treatment start."""
    percentages = unpivot_percentages(
        get_samples_with_counts(Store(spark, data_dir)).filter(f"{TIME_FIELD} >= 0")
    )
    group_keys = ["subject", "sample_type", "population"]
    regression_stats = aggregate(
        percentages,
        group_keys,
        "count(*) AS n",
        f"regr_slope(percentage, {TIME_FIELD}) AS slope",
        "sum(percentage) AS all_shares",
        f"sum(double({TIME_FIELD})) AS all_days",
        f"min({TIME_FIELD}) AS first_time",
        f"max({TIME_FIELD}) AS last_time",
    )
    return regression_stats.filter("first_time < last_time").selectExpr(
        *group_keys,
        "n",
        "slope",
        "(all_shares - slope * all_days) / n AS intercept",
        "last_time",
    )


def compute_subject_changes(store: Store, cohort: Cohort) -> DataFrame:
    """Compute on-treatment minus day-0 median percentage per assessed subject and population."""
    group_keys = ["subject", "response"]
    samples = filter_comparable_samples(get_cohort_samples(store, cohort)).filter(
        f"{TIME_FIELD} >= 0"
    )
    percentages = counts_to_percentages(
        samples, *group_keys, f"{IS_BASELINE} AS is_before"
    )
    medians = compute_group_medians(
        percentages, [*group_keys, "is_before"], POPULATIONS
    )
    change_template = (
        "max(if(is_before, NULL, {p})) - max(if(is_before, {p}, NULL)) AS {p}"
    )
    changes = aggregate(medians, group_keys, *for_each_population(change_template))
    return changes.selectExpr(*group_keys, explode_populations(change="{p}")).filter(
        "change IS NOT NULL"
    )


def change_significance(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Test whether the change from baseline differs between responders and non-responders."""
    distribution = compute_response_distribution(
        compute_subject_changes(Store(spark, data_dir), cohort), value="change"
    )
    return (
        compare_arms(distribution)
        .filter("mannwhitney_u IS NOT NULL")
        .drop(*MEDIAN_COLUMNS)
    )


def paired_change_test(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Run a Wilcoxon signed-rank test on the change from baseline within each arm."""
    changes = compute_subject_changes(Store(spark, data_dir), cohort)
    test_results = wilcoxon_signed_rank(changes, ["population", "response"], "change")
    return test_results.withColumnRenamed("median", "median_change")


def repeated_measures_model(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Estimate response and time effects on each percentage, accounting for repeated measures.

    The model has a linear time trend per arm, from day 0 on, and a random intercept per subject.
    """
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort).filter(
        f"{TIME_FIELD} >= 0"
    )
    estimates = fit_random_intercept(
        percentages,
        "population",
        unit="subject",
        arm=IS_RESPONDER,
        time=TIME_FIELD,
        value="percentage",
    )
    return estimates.withColumnsRenamed(
        {
            "n_units": "n_subjects",
            "n_rows": "n_samples",
            "arm_effect": "response_effect",
            "unit_variance": "subject_variance",
        }
    )
