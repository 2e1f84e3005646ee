"""Rank tests comparing population percentages between responders and non-responders.

Unless noted otherwise, each of a subject's samples is treated as a separate observation. If an arm
is empty, its median, the U statistic and the p-values are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import double
from cellcohort.functions.populations import explode_populations
from cellcohort.model import (
    BLOOD_SAMPLE_TYPE,
    DEFAULT_COHORT,
    UNFILTERED_COHORT,
    FALSE_DISCOVERY_RATE,
    HAS_PLAUSIBLE_AGE,
    IS_RESPONDER,
    POPULATIONS,
    TIME_FIELD,
    Cohort,
)
from cellcohort.operators.quantiles import compute_group_medians
from cellcohort.operators.rank_tests import (
    adjust_fdr,
    kruskal_wallis,
    mann_whitney,
    compute_two_arm_distribution,
    van_elteren,
)
from cellcohort.operators.reshape import unpivot_percentages
from cellcohort.plans.cohorts import (
    HAS_POSITIVE_TOTAL,
    counts_to_percentages,
    get_cohort_samples,
    filter_comparable_samples,
    get_comparable_percentages,
)
from cellcohort.sources.reports import csv_writer, read_saved_csv
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder, Writer

SIGNIFICANCE_FILE = "population_significance.csv"
SIGNIFICANCE_SCHEMA = (
    "population string, n_responders bigint, n_nonresponders bigint, responders_median_pct double,"
    " nonresponders_median_pct double, mannwhitney_u double, p_value double,"
    " p_value_fdr_bh double, {flag} boolean"
)
ARM_SIZE_COLUMNS = ("n1 AS n_responders", "n2 AS n_nonresponders")
MEDIAN_COLUMNS = ("responders_median_pct", "nonresponders_median_pct")


def compute_response_distribution(
    percentages: DataFrame, by: Sequence[str] = (), value: str = "percentage"
) -> DataFrame:
    """Compute the distribution of ``value`` per group and population, with responders as arm 1."""
    return compute_two_arm_distribution(
        percentages, [*by, "population"], value, IS_RESPONDER
    )


def compare_arms(
    distribution: DataFrame, by: Sequence[str] = (), family: Sequence[str] = ()
) -> DataFrame:
    """Run a Mann-Whitney test per group and population, with FDR correction within ``family``."""
    results = adjust_fdr(mann_whitney(distribution, [*by, "population"]), family)
    return results.selectExpr(
        *by,
        "population",
        *ARM_SIZE_COLUMNS,
        "median1 AS responders_median_pct",
        "median2 AS nonresponders_median_pct",
        "u AS mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
    )


def compute_subject_medians(samples: DataFrame, *by: str) -> DataFrame:
    """Compute the median ``percentage`` grouped by subject, population and the ``by`` columns."""
    keys = ["subject", *by]
    medians = compute_group_medians(
        counts_to_percentages(samples, *keys), keys, POPULATIONS
    )
    return medians.selectExpr(*keys, explode_populations(percentage="{p}")).filter(
        "percentage IS NOT NULL"
    )


def get_significance_column(alpha: float = FALSE_DISCOVERY_RATE) -> str:
    """Return the name of the significance flag column, which includes ``alpha``."""
    return f"significant_at_{Decimal(str(alpha)):f}_fdr".replace(".", "_")


def build_significance_writers(
    distribution: DataFrame, alpha: float = FALSE_DISCOVERY_RATE
) -> dict[str, Writer]:
    """Build the significance CSV writer, with p-values ascending and medians to four decimals."""
    results = compare_arms(distribution).selectExpr(
        "population",
        "n_responders",
        "n_nonresponders",
        *(f"bround({column}, 4) AS {column}" for column in MEDIAN_COLUMNS),
        "mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
        f"nvl(p_value_fdr_bh <= {double(alpha)}, false) AS {get_significance_column(alpha)}",
    )
    sort_keys = (results["p_value"].asc_nulls_last(), "population")
    return {
        SIGNIFICANCE_FILE: csv_writer(
            results.coalesce(1).sortWithinPartitions(*sort_keys)
        )
    }


def read_significance(
    output_folder: VersionedFolder, alpha: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Read the significance table, or return an empty DataFrame if none is saved."""
    schema = SIGNIFICANCE_SCHEMA.format(flag=get_significance_column(alpha))
    return read_saved_csv(output_folder, SIGNIFICANCE_FILE, schema)


def population_significance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Test each population's percentages for a difference by response, and save the table as CSV.

    The test is a two-sided Mann-Whitney over all time points, and a population is significant when
    its Benjamini-Hochberg adjusted p-value is at most ``alpha``.
    """
    output_folder = VersionedFolder(spark, output_dir)
    distribution = compute_response_distribution(
        get_comparable_percentages(Store(spark, data_dir), cohort)
    )
    output_folder.commit(build_significance_writers(distribution, alpha))
    return read_significance(output_folder, alpha)


def significance_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms per condition, treatment and sample type, with FDR correction per cohort."""
    by = ["condition", "treatment", "sample_type"]
    percentages = get_comparable_percentages(Store(spark, data_dir), UNFILTERED_COHORT)
    return compare_arms(compute_response_distribution(percentages, by), by, family=by)


def significance_by_project(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare the arms within each project to check whether findings replicate."""
    by = ["project"]
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort)
    return compare_arms(compute_response_distribution(percentages, by), by, family=by)


def significance_by_time(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare the arms on each study day to distinguish predictive markers from treatment effects.

    FDR correction treats all tests as one family, with five tests per distinct day.
    """
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort)
    return compare_arms(
        compute_response_distribution(percentages, [TIME_FIELD]), [TIME_FIELD]
    )


def significance_by_subgroup(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare the arms by sex and age band, with FDR correction across all subgroups."""
    by = ["sex", "age_band"]
    percentages = get_comparable_percentages(Store(spark, data_dir), cohort).selectExpr(
        "*",
        f"if({HAS_PLAUSIBLE_AGE}, if(age < 65, 'under_65', '65_plus'), 'unknown') AS age_band",
    )
    return compare_arms(compute_response_distribution(percentages, by), by).drop(
        *MEDIAN_COLUMNS
    )


def significance_per_subject(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare per-subject median percentages to avoid treating repeated samples as independent."""
    samples = filter_comparable_samples(
        get_cohort_samples(Store(spark, data_dir), cohort)
    )
    return compare_arms(
        compute_response_distribution(compute_subject_medians(samples, "response"))
    )


def project_stratified_test(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare the arms with the van Elteren test, stratified by project.

    Ranking within each project prevents confounding: a project with uniformly high percentages and
    many responders cannot produce a spurious difference.
    """
    distribution = compute_response_distribution(
        get_comparable_percentages(Store(spark, data_dir), cohort), ["project"]
    )
    return van_elteren(distribution, ["population"], "project").selectExpr(
        "population", "n_strata AS n_projects", "n AS n_samples", "z", "p_value"
    )


def treatment_rank_test(
    spark: SparkSession, data_dir: str, *, sample_type: str = BLOOD_SAMPLE_TYPE
) -> DataFrame:
    """Test whether on-treatment percentages differ by treatment, per condition and population."""
    samples = get_cohort_samples(
        Store(spark, data_dir), Cohort(None, None, sample_type)
    )
    percentages = unpivot_percentages(
        samples.filter(f"{TIME_FIELD} > 0 AND {HAS_POSITIVE_TOTAL}")
    )
    by = ["condition", "population"]
    return kruskal_wallis(percentages, by, "percentage", "treatment").selectExpr(
        *by, "n_arms AS n_treatments", "n AS n_samples", "h", "p_value"
    )
