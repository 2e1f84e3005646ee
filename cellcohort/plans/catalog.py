"""Descriptive statistics for a study's cohorts, demographics and enrolment."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellcohort.functions.fields import all_present
from cellcohort.functions.tails import Z_95
from cellcohort.model import (
    BLOOD_SAMPLE_TYPE,
    CELL_COUNTS,
    DEFAULT_COHORT,
    HAS_PLAUSIBLE_AGE,
    IS_ASSESSED,
    IS_BASELINE,
    IS_RESPONDER,
    SAMPLES,
    SHEET_ROWS,
    STUDY_TABLES,
    Cohort,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.ordering import over_clause
from cellcohort.plans.cohorts import (
    get_enrolled_subjects,
    filter_by_labels,
    read_with_sheet_names,
)
from cellcohort.sources.store import Store

# 2^14 registers take 8 KiB and give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

COHORT_CATALOG_QUERY = """
WITH totals AS (
    SELECT sample_id, sum(count) AS total_count FROM cell_counts GROUP BY sample_id
),
per_subject AS (
    SELECT condition, treatment, sample_type, project_id, subject_id, response,
        count(*) AS n_samples,
        sum(CAST(total_count AS DOUBLE)) AS cells,
        min(time_from_treatment_start) AS first_time,
        max(time_from_treatment_start) AS last_time
    FROM samples
    JOIN subjects USING (subject_id)
    JOIN totals USING (sample_id)
    WHERE project_id IN (SELECT project_id FROM projects)
    GROUP BY ALL
)
SELECT condition, treatment, sample_type,
    count(DISTINCT project_id) AS n_projects,
    count(*) AS n_subjects,
    sum(n_samples) AS n_samples,
    count_if(response = 'yes') AS n_responders,
    sum(cells) / sum(n_samples) AS mean_total_count,
    min(first_time) AS first_time,
    max(last_time) AS last_time
FROM per_subject
GROUP BY ALL
"""


def sql_cohort_catalog(
    spark: SparkSession, data_dir: str, *, query: str = COHORT_CATALOG_QUERY
) -> DataFrame:
    """Run a SQL query on the views ``projects``, ``subjects``, ``samples`` and ``cell_counts``.

    The default query lists the cohorts that are available for analysis.
    """
    store = Store(spark, data_dir)
    for table in STUDY_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    return spark.sql(query)


def cohort_attrition(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count the samples and subjects remaining after each inclusion criterion, for a flow diagram.

    Each sample is scored by the number of consecutive criteria met, so one pass computes all steps.
    """
    store = Store(spark, data_dir)
    ids_with_counts = store.read(CELL_COUNTS).selectExpr(
        "sample_id AS sample", "true AS counted"
    )
    label_matches = {
        f"{column}_matches": lit(True) if label is None else col(column) == label
        for column, label in asdict(cohort).items()
    }
    samples = (
        read_with_sheet_names(store, SAMPLES)
        .join(get_enrolled_subjects(store), "subject", "left")
        .join(ids_with_counts.distinct(), "sample", "left")
        .withColumns(label_matches)
    )
    criteria = {
        "all": "true",
        "linked": "project IS NOT NULL",
        "counted": "counted",
        **{column: f"{column}_matches" for column in asdict(cohort)},
        "response": IS_ASSESSED,
        "baseline": IS_BASELINE,
    }
    when_clauses = (
        f"WHEN ({predicate}) IS NOT TRUE THEN {i}"
        for i, predicate in enumerate(criteria.values())
    )
    n_criteria_met = f"CASE {' '.join(when_clauses)} ELSE {len(criteria)} END"
    scored = samples.selectExpr("subject", f"{n_criteria_met} AS met")

    steps = dict(enumerate(criteria, 1))
    counts_by_subject = aggregate(
        scored, ["subject"], *(f"count_if(met >= {i}) AS n{i}" for i in steps)
    )
    step_structs = (
        f"""struct({i} AS step, '{name}' AS criterion,
            nvl(sum(n{i}), 0) AS n_samples, count_if(n{i} > 0) AS n_subjects)"""
        for i, name in steps.items()
    )
    return counts_by_subject.selectExpr(
        f"array({', '.join(step_structs)}) AS steps"
    ).selectExpr("inline(steps)")


def baseline_characteristics(
    spark: SparkSession, data_dir: str, *, sample_type: str = BLOOD_SAMPLE_TYPE
) -> DataFrame:
    """Summarise age and sex by response for subjects sampled at baseline, to compare the arms.

    Age statistics include only ages 1 to 120, so the exact median needs at most 120 counters.
    """
    store = Store(spark, data_dir)
    baseline = filter_by_labels(
        read_with_sheet_names(store, SAMPLES), sample_type=sample_type
    ).filter(IS_BASELINE)
    baseline_subjects = get_enrolled_subjects(store).join(
        baseline.select("subject").distinct(), "subject"
    )
    valid_age = f"if({HAS_PLAUSIBLE_AGE}, age, NULL)"
    return aggregate(
        baseline_subjects,
        ["condition", "treatment", "nvl(response, 'unknown') AS response"],
        "count(*) AS n_subjects",
        "count(DISTINCT project) AS n_projects",
        "count_if(sex = 'M') AS n_male",
        f"count({valid_age}) AS n_with_age",
        f"avg({valid_age}) AS age_mean",
        f"stddev_samp({valid_age}) AS age_sd",
        f"median({valid_age}) AS age_median",
    )


def response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rates with Wilson 95% intervals per condition and treatment, and by sex."""
    subjects = get_enrolled_subjects(Store(spark, data_dir)).selectExpr(
        "condition", "treatment", "explode(array(sex, 'all')) AS sex", "response"
    )
    rates = aggregate(
        subjects,
        ["condition", "treatment", "sex"],
        "count(*) AS n_subjects",
        f"count_if({IS_ASSESSED}) AS n_assessed",
        f"count_if({IS_RESPONDER}) AS n_responders",
    ).selectExpr("*", "n_responders / nullif(n_assessed, 0) AS rate")

    z2 = f"pow({Z_95}, 2)"
    centre = f"(n_responders + {z2} / 2) / (n_assessed + {z2})"
    half_width = (
        f"{Z_95}D * sqrt(n_responders * (1 - rate) + {z2} / 4) / (n_assessed + {z2})"
    )
    return rates.selectExpr(
        "*",
        f"if(rate = 0, 0D, {centre} - {half_width}) AS ci_low",
        f"if(rate = 1, 1D, {centre} + {half_width}) AS ci_high",
    )


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate enrolment curves: cumulative distinct subjects and samples per project and day.

    IDs are aggregated into one HyperLogLog sketch per project and day before the shuffle, so the
    cumulative window has one row per calendar day regardless of input size. Estimates are
    typically within 1%, and the daily row count is exact.
    """
    sheet = Store(spark, data_dir).read(SHEET_ROWS)
    daily_sketches = aggregate(
        sheet.filter(all_present("project", "subject", "sample")),
        ["project", "date(received_at) AS day"],
        "count(*) AS n_rows",
        f"hll_sketch_agg(subject, {HLL_PRECISION_BITS}) AS subjects",
        f"hll_sketch_agg(sample, {HLL_PRECISION_BITS}) AS samples",
    )
    cumulative_window = over_clause(["project"], ["day"])
    return daily_sketches.selectExpr(
        "project",
        "day",
        "n_rows",
        f"hll_sketch_estimate(hll_union_agg(subjects) {cumulative_window}) AS subjects_so_far",
        f"hll_sketch_estimate(hll_union_agg(samples) {cumulative_window}) AS samples_so_far",
    )
