"""Cohort baseline statistics. Baseline is a fixed day (default 0), not a subject's first visit."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from cellcohort.functions.arithmetic import rounded_mean
from cellcohort.functions.quoting import literal
from cellcohort.model import (
    BASELINE_DAY,
    DEFAULT_COHORT,
    UNFILTERED_COHORT,
    MALE_RESPONDERS,
    TIME_FIELD,
    AnalysisPlan,
    Cohort,
    Subgroup,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.plans.cohorts import get_cohort_samples, filter_by_labels
from cellcohort.runtime import checkpoint
from cellcohort.sources.reports import csv_writer, json_writer, read_saved_json
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder, Writer

# Summary JSON layout: the label and count field names of each breakdown, and the key for the mean.
BREAKDOWNS = {
    "samples_per_project": ("project", "n_samples"),
    "subjects_by_response": ("response", "n_subjects"),
    "subjects_by_sex": ("sex", "n_subjects"),
}
PRIMARY_MEAN_KEY = "melanoma_male_responder_avg_b_cell_time0"
# Key for the mean with a non-default cohort, day or subgroup. The JSON then records all three.
SUBGROUP_MEAN_KEY = "subgroup_avg_b_cell"
SUMMARY_FILE = "baseline_summary.json"
SUMMARY_SCHEMA = ", ".join(
    [
        "subset_filter struct<condition: string, treatment: string, sample_type: string,"
        f" {TIME_FIELD}: bigint>",
        *(
            f"{section} array<struct<{label_col}: string, {count_col}: bigint>>"
            for section, (label_col, count_col) in BREAKDOWNS.items()
        ),
        *(f"{key} decimal(21, 2)" for key in (PRIMARY_MEAN_KEY, SUBGROUP_MEAN_KEY)),
    ]
)
FORMATTED_MEAN = (
    f"coalesce(string({PRIMARY_MEAN_KEY}), string({SUBGROUP_MEAN_KEY}), 'N/A')"
)

BASELINE_CUBE = Table(
    "baseline_cube",
    "condition string, treatment string, sample_type string, rolled_up int, project string,"
    " sex string, response string, n_samples bigint, n_subjects bigint, mean_b_cell double",
)


def select_baseline_samples(samples: DataFrame, day: int = BASELINE_DAY) -> DataFrame:
    """Filter samples to the baseline day and select the baseline table's columns."""
    return filter_by_labels(samples, **{TIME_FIELD: day}).selectExpr(
        "project",
        "subject",
        "response",
        "sex",
        "sample",
        TIME_FIELD,
        "sample_type",
        "condition",
        "treatment",
        "b_cell",
    )


def summarise_baseline(
    baseline: DataFrame, subgroup: Subgroup = MALE_RESPONDERS
) -> DataFrame:
    """Compute the three breakdowns and the subgroup's mean B-cell count.

    The output columns are ``section``, ``label``, ``n`` and ``mean_b_cell``. Each (project, sex,
    response) aggregate contributes to every section, so a single pass computes them all.
    """
    section = "male_responders" if subgroup == MALE_RESPONDERS else "subgroup"
    in_subgroup = (
        f"sex = {literal(subgroup.sex)} AND response = {literal(subgroup.response)}"
    )
    section_rows = _aggregate_by_attributes(
        baseline, ["project", "sex", "response"]
    ).selectExpr(
        f"""stack(4,
            '{section}', if({in_subgroup}, 'b_cell', NULL), n_b_cell, b_cells,
            'samples_per_project', project, n_samples, NULL,
            'subjects_by_response', response, n_subjects, NULL,
            'subjects_by_sex', sex, n_subjects, NULL) AS (section, label, n, b_cells)"""
    )
    default_mean_row = baseline.sparkSession.sql(
        f"SELECT '{section}', 'b_cell', 0, NULL"
    )
    return aggregate(
        section_rows.filter("label IS NOT NULL").union(default_mean_row),
        ["section", "label"],
        f"{rounded_mean('sum(b_cells)', 'sum(n)')} AS mean_b_cell",
        "sum(n) AS n",
    )


def _aggregate_by_attributes(baseline: DataFrame, by: list[str]) -> DataFrame:
    """Aggregate by subject attributes. Each subject is in one group, so totals are additive."""
    subject_totals = aggregate(
        baseline,
        [*by, "subject"],
        "count(*) AS n_samples",
        "count(b_cell) AS n_b_cell",
        "sum(cast(b_cell AS decimal(19))) AS b_cells",
    )
    sum_exprs = (
        f"sum({column}) AS {column}" for column in ("n_samples", "n_b_cell", "b_cells")
    )
    return aggregate(subject_totals, by, "count(*) AS n_subjects", *sum_exprs)


def build_baseline_writers(baseline: DataFrame) -> dict[str, Writer]:
    """Build the CSV writer for the baseline table, sorted by project, subject and sample."""
    return {
        "baseline_samples.csv": csv_writer(
            baseline.orderBy("project", "subject", "sample")
        )
    }


def build_summary_writers(summary: DataFrame, plan: AnalysisPlan) -> dict[str, Writer]:
    """Build a CSV writer for each breakdown and a JSON writer for the full summary.

    The summary grows by only one row per project, so it fits in a single partition.
    """
    summary = summary.coalesce(1)
    writers, breakdown_exprs = {}, []
    for section, (label_col, count_col) in BREAKDOWNS.items():
        columns = (f"label AS {label_col}", f"n AS {count_col}")
        breakdown = summary.filter(f"section = '{section}'").selectExpr(*columns)
        writers[f"{section}.csv"] = csv_writer(
            breakdown.sortWithinPartitions(label_col)
        )
        record_expr = f"if(section = '{section}', struct({', '.join(columns)}), NULL)"
        breakdown_exprs.append(
            expr(f"sort_array(collect_list({record_expr})) AS {section}")
        )

    filters = {"subset_filter": asdict(plan.cohort) | {TIME_FIELD: plan.baseline_day}}
    mean_key = PRIMARY_MEAN_KEY
    if plan != AnalysisPlan(plan.name, alpha=plan.alpha):
        filters["subgroup"], mean_key = asdict(plan.subgroup), SUBGROUP_MEAN_KEY
    filter_structs = (
        struct(*(lit(label).alias(field) for field, label in labels.items())).alias(
            name
        )
        for name, labels in filters.items()
    )
    document = summary.agg(
        *filter_structs, *breakdown_exprs, expr(f"max(mean_b_cell) AS {mean_key}")
    )
    return writers | {SUMMARY_FILE: json_writer(document)}


def read_summary(output_folder: VersionedFolder) -> DataFrame:
    """Read the summary JSON as one nested row, or return an empty DataFrame if none is saved."""
    return read_saved_json(output_folder, SUMMARY_FILE, SUMMARY_SCHEMA)


def save_summary(
    store: Store, plan: AnalysisPlan, output_folder: VersionedFolder
) -> DataFrame:
    """Summarise the cohort's baseline, commit the output files and return the summary."""
    baseline = get_cohort_samples(store, plan.cohort, plan.baseline_day)
    summary = checkpoint(summarise_baseline(baseline, plan.subgroup))
    output_folder.commit(build_summary_writers(summary, plan))
    return summary


def baseline_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
    baseline_day: int = BASELINE_DAY,
) -> DataFrame:
    """List the cohort's baseline samples with their B-cell count, and save them as sorted CSV.

    Subjects who have not been assessed yet are included.
    """
    samples = get_cohort_samples(Store(spark, data_dir), cohort, baseline_day)
    baseline = checkpoint(select_baseline_samples(samples, baseline_day))
    VersionedFolder(spark, output_dir).commit(build_baseline_writers(baseline))
    return baseline


def baseline_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
    baseline_day: int = BASELINE_DAY,
    subgroup: Subgroup = MALE_RESPONDERS,
) -> DataFrame:
    """Count baseline samples per project and subjects by response and sex, and save the summary.

    An additional row holds the mean B-cell count of the subgroup's samples. Subjects with a null
    response are counted by sex only. Each breakdown is saved as CSV and the full summary as JSON.
    """
    plan = AnalysisPlan(cohort=cohort, baseline_day=baseline_day, subgroup=subgroup)
    summary = save_summary(
        Store(spark, data_dir), plan, VersionedFolder(spark, output_dir)
    )
    return summary.selectExpr(
        "section", "label", "n", "double(mean_b_cell) AS mean_b_cell"
    )


def baseline_summary_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute and save a cube of baseline summaries for every cohort, for use by dashboards.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (project = 4, sex = 2, response = 1). It
    distinguishes a subtotal null ("any response") from a missing value ("not assessed").
    """
    group_totals = _aggregate_by_attributes(
        select_baseline_samples(
            get_cohort_samples(Store(spark, data_dir), UNFILTERED_COHORT)
        ),
        ["condition", "treatment", "sample_type", "project", "sex", "response"],
    )
    cube = spark.sql(
        """SELECT condition, treatment, sample_type, project, sex, response,
            int(4 * grouping(project) + 2 * grouping(sex) + grouping(response)) AS rolled_up,
            sum(n_samples) AS n_samples,
            sum(n_subjects) AS n_subjects,
            double(sum(b_cells)) / nullif(sum(n_b_cell), 0) AS mean_b_cell
        FROM {cells}
        GROUP BY condition, treatment, sample_type, CUBE(project, sex, response)""",
        cells=group_totals,
    )
    output_store = Store(spark, output_dir)
    output_store.commit(replace={BASELINE_CUBE: cube})
    return output_store.read(BASELINE_CUBE)
