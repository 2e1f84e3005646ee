"""End-to-end analysis jobs that run from a stored study or from the raw sheet."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import double
from cellcohort.functions.fields import sheet_fields
from cellcohort.functions.quoting import literal
from cellcohort.model import (
    BASELINE_DAY,
    CELL_COUNTS,
    DEFAULT_COHORT,
    FALSE_DISCOVERY_RATE,
    MALE_RESPONDERS,
    POPULATIONS,
    PRIMARY_PLAN,
    STUDY_TABLES,
    TIME_FIELD,
    AnalysisPlan,
    Cohort,
    Subgroup,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.reshape import unpivot_counts, unpivot_percentages
from cellcohort.plans.baseline import (
    FORMATTED_MEAN,
    build_baseline_writers,
    select_baseline_samples,
    read_summary,
    summarise_baseline,
    build_summary_writers,
)
from cellcohort.plans.boxes import build_box_writers
from cellcohort.plans.cohorts import get_cohort_samples, filter_comparable_samples
from cellcohort.plans.comparison import (
    compare_arms,
    read_significance,
    compute_response_distribution,
    build_significance_writers,
)
from cellcohort.plans.dashboard import HEADLINE_EXPR, read_saved_tests
from cellcohort.plans.frequencies import (
    build_cohort_frequency_writers,
    build_sample_frequency_writers,
    build_sorted_frequencies,
)
from cellcohort.plans.loading import load_sheet
from cellcohort.runtime import (
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    staged,
)
from cellcohort.sources.reports import csv_writer, read_saved_csv
from cellcohort.sources.sheets import read_sheet, compute_sheet_fingerprint
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder, Writer

STANDARD_PLANS = (
    PRIMARY_PLAN,
    AnalysisPlan("secondary", Cohort("renal cancer"), 0.001, 7, Subgroup("F", "no")),
)
FINDINGS_FILE = "plan_findings.csv"
FINDINGS_SCHEMA = (
    "plan string, population string, p_value_fdr_bh double, significant boolean,"
    " n_subgroup bigint, mean_count double"
)


def write_report(
    study: Store, outputs: VersionedFolder, plan: AnalysisPlan = PRIMARY_PLAN
) -> None:
    """Commit all nine outputs atomically, joining the cohort and sorting its percentages only once.

    The two tables with one row per count are gzipped unless the study is small: uncompressed, they
    are ten times the size of the study itself.
    """
    with staged(get_cohort_samples(study, plan.cohort)) as samples:
        _, writers = _build_cohort_outputs(study, samples, plan)
        is_large = not study.is_small(CELL_COUNTS)
        frequency_writers = build_sample_frequency_writers(
            build_sorted_frequencies(study), gzipped=is_large
        )
        outputs.commit(frequency_writers | writers, tag="report")


def _build_cohort_outputs(
    study: Store, samples: DataFrame, plan: AnalysisPlan
) -> tuple[DataFrame, dict[str, Writer]]:
    """Return the percentage distribution by response and the writers for plan-specific outputs."""
    baseline = select_baseline_samples(samples, plan.baseline_day)
    distribution, summary = run_concurrently(
        samples.sparkSession,
        [
            lambda: compute_response_distribution(
                unpivot_percentages(filter_comparable_samples(samples))
            ),
            lambda: checkpoint(summarise_baseline(baseline, plan.subgroup)),
        ],
    )
    is_large = not study.is_small(CELL_COUNTS)
    return distribution, (
        build_cohort_frequency_writers(samples, study.populations(), gzipped=is_large)
        | build_significance_writers(distribution, plan.alpha)
        | build_box_writers(distribution)
        | build_baseline_writers(baseline)
        | build_summary_writers(summary, plan)
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = FALSE_DISCOVERY_RATE,
    baseline_day: int = BASELINE_DAY,
    subgroup: Subgroup = MALE_RESPONDERS,
) -> DataFrame:
    """Write the full analysis report from the stored study and return its two key findings.

    These are the populations that differ significantly by response, and the subgroup's mean B-cell
    count at baseline.
    """
    outputs = VersionedFolder(spark, output_dir)
    plan = AnalysisPlan(
        cohort=cohort, alpha=alpha, baseline_day=baseline_day, subgroup=subgroup
    )
    write_report(Store(spark, data_dir), outputs, plan)
    significant_populations = read_saved_tests(outputs, alpha).selectExpr(
        f"{HEADLINE_EXPR} AS significant_populations"
    )
    mean_b_cell = read_summary(outputs).selectExpr(FORMATTED_MEAN)
    return significant_populations.withColumn("avg_b_cell", mean_b_cell.scalar())


def run_analysis_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    plans: Sequence[AnalysisPlan] = STANDARD_PLANS,
) -> DataFrame:
    """Write a cohort report for each analysis plan to a subdirectory named after the plan.

    Each report includes its settings as ``plan.json``. Returns, per plan and population, the
    adjusted p-value, its significance at the plan's alpha, and the subgroup's mean baseline count.
    """
    names = [plan.name for plan in plans]
    if len(set(names)) < len(names) or not all(
        re.fullmatch(r"\w[\w .-]*", n) for n in names
    ):
        raise ValueError(
            f"Plans need distinct names that can name folders, not {names}."
        )
    study = Store(spark, data_dir)
    root = VersionedFolder(spark, output_dir).root
    findings = create_small_dataframe(spark, [], FINDINGS_SCHEMA)
    for plan in plans:
        outputs = VersionedFolder(spark, f"{root}/{plan.name}")
        settings = create_small_dataframe(
            spark, [(json.dumps(asdict(plan)),)], "value string"
        )
        with staged(get_cohort_samples(study, plan.cohort)) as samples:
            distribution, writers = _build_cohort_outputs(study, samples, plan)
            writers[FINDINGS_FILE] = csv_writer(
                _build_findings(samples, distribution, plan)
            )
            outputs.commit(
                writers | {"plan.json": settings.coalesce(1).write.text}, tag="report"
            )
        findings = findings.union(
            read_saved_csv(outputs, FINDINGS_FILE, FINDINGS_SCHEMA)
        )
    return findings


def _build_findings(
    samples: DataFrame, distribution: DataFrame, plan: AnalysisPlan
) -> DataFrame:
    filters = asdict(plan.subgroup) | {TIME_FIELD: plan.baseline_day}
    in_subgroup = " AND ".join(
        f"{column} = {literal(value)}" for column, value in filters.items()
    )
    means = aggregate(
        unpivot_counts(samples),
        ["population"],
        f"count_if({in_subgroup}) AS n_subgroup",
        f"avg(count) FILTER (WHERE {in_subgroup}) AS mean_count",
    )
    return means.join(compare_arms(distribution), "population", "left").selectExpr(
        f"{literal(plan.name)} AS plan",
        "population",
        "p_value_fdr_bh",
        f"nvl(p_value_fdr_bh <= {double(plan.alpha)}, false) AS significant",
        "n_subgroup",
        "mean_count",
    )


def load_and_analyse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    populations: Sequence[str] = POPULATIONS,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = FALSE_DISCOVERY_RATE,
    baseline_day: int = BASELINE_DAY,
    subgroup: Subgroup = MALE_RESPONDERS,
) -> DataFrame:
    """Load the raw sheet, then write the full report from the loaded tables.

    The tables and report share the output directory. The load is skipped if the existing tables
    came from the same input files, so a run interrupted after loading resumes at the analysis.
    Returns the test results from the written significance table.
    """
    study = Store(spark, output_dir)
    tag = f"load_{compute_sheet_fingerprint(spark, data_dir)}"
    if any(study.last_tag(t) != tag for t in STUDY_TABLES) or study.panel_change(
        populations
    ):
        load_sheet(
            read_sheet(spark, data_dir, sheet_fields(populations)),
            study,
            tag,
            populations,
        )
    plan = AnalysisPlan(
        cohort=cohort, alpha=alpha, baseline_day=baseline_day, subgroup=subgroup
    )
    write_report(study, study.folder, plan)
    return read_significance(study.folder, alpha).selectExpr(
        "population", "n_responders", "n_nonresponders", "mannwhitney_u", "p_value"
    )
