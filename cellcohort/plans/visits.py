"""Match samples to each project's visit schedule to analyse attended and missed visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.populations import for_each_population, explode_populations
from cellcohort.model import (
    BLOOD_SAMPLE_TYPE,
    DEFAULT_COHORT,
    IS_ASSESSED,
    IS_RESPONDER,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
    TIME_FIELD,
    VISIT_WINDOWS,
    Cohort,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.imputation import pooled_mean_difference
from cellcohort.operators.quantiles import compute_distribution, compute_quartiles
from cellcohort.plans.cohorts import (
    counts_to_percentages,
    get_cohort_samples,
    filter_comparable_samples,
    get_enrolled_subjects,
    filter_by_labels,
    read_with_sheet_names,
)
from cellcohort.runtime import checkpoint
from cellcohort.sources.store import Store

IN_WINDOW = f"{TIME_FIELD} BETWEEN first_day AND last_day"


def _get_sample_percentages(study: Store, cohort: Cohort) -> DataFrame:
    samples = filter_comparable_samples(get_cohort_samples(study, cohort))
    return counts_to_percentages(
        samples, "project", "subject", "response", "sample", TIME_FIELD
    )


def select_visit_percentages(percentages: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the percentages of one representative sample per subject and planned visit.

    Selects the sample in the visit window closest to the target day, breaking ties by earliest day
    and then by smallest ID. A sample may be selected for several visits if their windows overlap.
    """
    sort_key = f"struct(abs({TIME_FIELD} - target_day), {TIME_FIELD}, sample)"
    group_keys = ["subject", "response", "visit_name"]
    closest_samples = aggregate(
        percentages.join(windows, "project").filter(IN_WINDOW),
        group_keys,
        f"min_by(struct({', '.join(POPULATIONS)}), {sort_key}) AS chosen",
    )
    return closest_samples.selectExpr(*group_keys, "chosen.*")


def visit_time_course(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute percentage quartiles per planned visit, population and response, across projects."""
    study = Store(spark, data_dir)
    visits = select_visit_percentages(
        _get_sample_percentages(study, cohort),
        read_with_sheet_names(study, VISIT_WINDOWS),
    )
    percentages = visits.selectExpr(
        "visit_name", "response", explode_populations(percentage="{p}")
    )
    group_keys = ["visit_name", "population", "response"]
    return compute_quartiles(
        compute_distribution(percentages, group_keys, "percentage"), group_keys
    )


def missed_visits(
    spark: SparkSession, data_dir: str, *, sample_type: str = BLOOD_SAMPLE_TYPE
) -> DataFrame:
    """List the planned visits for which a subject has no blood sample.

    ``kind`` is 'gap' if the subject was sampled later, 'never_sampled' if not at all, and otherwise
    'dropout'. Samples are deduplicated by subject and day before the join to limit skew, so even
    the control donor contributes at most one row per study day.
    """
    study = Store(spark, data_dir)
    samples = filter_by_labels(
        read_with_sheet_names(study, SAMPLES), sample_type=sample_type
    )
    sample_days = samples.selectExpr("subject", TIME_FIELD).distinct()
    expected = read_with_sheet_names(study, SUBJECTS).join(
        read_with_sheet_names(study, VISIT_WINDOWS), "project"
    )
    visits = aggregate(
        expected.join(sample_days, "subject", "left"),
        ["subject", "visit_name", "project", "target_day"],
        f"count_if({IN_WINDOW}) AS days_in_window",
        f"""CASE
            WHEN count({TIME_FIELD}) = 0 THEN 'never_sampled'
            WHEN any({TIME_FIELD} > last_day) THEN 'gap'
            ELSE 'dropout'
        END AS kind""",
    )
    return visits.filter("days_in_window = 0").drop("days_in_window")


def impute_missed_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    imputations: int = 20,
    seed: int = 0,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Check whether dropout biases the responder comparison at each on-treatment visit.

    Every assessed subject is expected at their project's visits. Missing percentages are filled by
    multiple imputation from the subject's baseline and the observed values in their arm. Returns
    responders' mean percentage minus non-responders', as observed and pooled over the imputations.
    ``dropout_bias`` is the observed minus the pooled difference. Assumes that visits are missing at
    random (MAR) given the baseline percentage and the response.
    """
    study = Store(spark, data_dir)
    percentages = checkpoint(_get_sample_percentages(study, cohort))
    windows = read_with_sheet_names(study, VISIT_WINDOWS).filter("target_day > 0")
    baseline = aggregate(
        percentages.filter(f"{TIME_FIELD} <= 0"),
        ["subject"],
        *for_each_population("avg({p}) AS before_{p}"),
    )
    attended = select_visit_percentages(
        percentages.filter(f"{TIME_FIELD} > 0"), windows
    ).drop("response")
    expected = (
        get_enrolled_subjects(study, cohort)
        .filter(IS_ASSESSED)
        .join(baseline, "subject", "left")
        .join(windows, "project")
        .join(attended, ["subject", "visit_name"], "left")
        .selectExpr("*", explode_populations(percentage="{p}", before="before_{p}"))
    )
    pooled = pooled_mean_difference(
        expected,
        by=["visit_name", "population"],
        unit="subject",
        in_first_arm=IS_RESPONDER,
        value="percentage",
        predictor="before",
        limits=(0, 100),
        imputations=imputations,
        seed=seed,
    )
    return pooled.selectExpr(
        "*", "observed_difference - pooled_difference AS dropout_bias"
    )
