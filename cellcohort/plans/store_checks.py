"""Constraint validation and data quality checks for a stored study."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.quoting import quoted_list
from cellcohort.functions.populations import for_each_population, explode_populations
from cellcohort.model import (
    CELL_COUNTS,
    ALLOWED_VALUES,
    OPTIONAL_FIELDS,
    POPULATIONS,
    PROJECTS,
    SAMPLES,
    STUDY_TABLES,
    SUBJECTS,
    TIME_FIELD,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.plans.cohorts import (
    HAS_FULL_PROFILE,
    counts_to_percentages,
    get_samples_with_counts,
    read_with_sheet_names,
    get_sample_counts,
)
from cellcohort.runtime import checkpoint
from cellcohort.sources.store import Store

PARENT_TABLES = {SUBJECTS: PROJECTS, SAMPLES: SUBJECTS, CELL_COUNTS: SAMPLES}
PADDING_CHARS = " \N{NO-BREAK SPACE}"


def _find_orphans(study: Store, child: Table) -> DataFrame:
    parent = PARENT_TABLES[child]
    return study.read(child).join(study.read(parent), list(parent.key), "left_anti")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects, samples and counts whose foreign key has no matching parent row."""
    study = Store(spark, data_dir)
    orphan_dfs = (
        _find_orphans(study, child).selectExpr(
            f"'{child.name}' AS table_name",
            f"concat_ws(':', {', '.join(child.key)}) AS row_key",
            f"{parent.key[0]} AS parent_id",
        )
        for child, parent in PARENT_TABLES.items()
    )
    return reduce(DataFrame.union, orphan_dfs)


def stored_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint on the four stored tables, including zero counts.

    Parquet enforces no key or value constraints, so run this on tables written by another tool
    before analysing them. A duplicate key counts once for each row beyond the first.
    """
    study = Store(spark, data_dir)
    domains = ALLOWED_VALUES | {"population": study.populations()}
    reports = [
        _check_table_constraints(study.read(table), table, domains)
        for table in STUDY_TABLES
    ]
    reports += [
        _find_orphans(study, child).selectExpr(
            f"'{child.name}'", "'foreign_key'", f"'{parent.key[0]}'", "count(*)"
        )
        for child, parent in PARENT_TABLES.items()
    ]
    return reduce(DataFrame.union, reports)


def _check_table_constraints(df: DataFrame, table: Table, domains: dict) -> DataFrame:
    """Count violations of all single-table constraints in one pass, grouped by primary key."""
    violation_predicates = {}
    for column in table.columns:
        if column not in OPTIONAL_FIELDS:
            violation_predicates["not_null", column] = f"{column} IS NULL"
        if allowed := domains.get(column):
            violation_predicates["domain", column] = (
                f"{column} NOT IN ({quoted_list(allowed)})"
            )
        if column == "count":
            violation_predicates["non_negative", column] = "count < 0"
    count_exprs = {
        check: f"count_if({predicate})"
        for check, predicate in violation_predicates.items()
    }
    count_exprs["primary_key", ",".join(table.key)] = "count(*) - 1"

    per_key = aggregate(
        df,
        table.key,
        *(f"{expr} AS n{i}" for i, expr in enumerate(count_exprs.values())),
    )
    checks = (
        f"struct('{rule}' AS rule, '{column}' AS column_name, nvl(sum(n{i}), 0) AS n_violations)"
        for i, (rule, column) in enumerate(count_exprs)
    )
    totals = per_key.selectExpr(f"array({', '.join(checks)}) AS checks")
    return totals.selectExpr(f"'{table.name}' AS table_name", "inline(checks)")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or padding, which an exact cohort filter would miss.

    Each spelling is listed with the most frequent one among its variants.
    """
    study = Store(spark, data_dir)
    labels = (
        study.read(SUBJECTS)
        .unpivot([], ["condition", "treatment"], "column_name", "spelling")
        .union(study.read(SAMPLES).selectExpr("'sample_type'", "sample_type"))
    )
    spellings = aggregate(
        labels, ["column_name", "spelling"], "count(*) AS n_rows"
    ).selectExpr("*", f"lower(btrim(spelling, '{PADDING_CHARS}')) AS plain")
    keys = ["column_name", "plain"]
    variant_groups = aggregate(
        spellings,
        keys,
        "min_by(spelling, struct(-n_rows, spelling)) AS usual_spelling",
        "count(*) AS n_spellings",
    )
    return join_skewed(
        spellings, variant_groups.filter("n_spellings > 1"), keys
    ).selectExpr("column_name", "spelling", "n_rows", "usual_spelling")


def sample_quality_flags(
    spark: SparkSession, data_dir: str, *, min_cells: int = 1000
) -> DataFrame:
    """Flag samples with unreliable percentages: no counts, missing populations or too few cells."""
    study = Store(spark, data_dir)
    totals = aggregate(
        read_with_sheet_names(study, CELL_COUNTS),
        ["sample"],
        "count(*) AS n",
        "sum(count) AS total_count",
    )
    return (
        read_with_sheet_names(study, SAMPLES)
        .join(totals, "sample", "left")
        .selectExpr(
            "sample",
            "subject",
            "nvl(n, 0) AS n_populations",
            "total_count",
            f"""CASE
                WHEN n IS NULL THEN 'no_counts'
                WHEN n < {len(POPULATIONS)} THEN 'incomplete'
                WHEN total_count = 0 THEN 'zero_total'
                WHEN total_count < {min_cells:d} THEN 'low_total'
                ELSE 'ok'
            END AS status""",
        )
    )


def copied_count_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different samples with identical counts in every population, a sign of copy-pasted data.

    Returns one row per sample with the first sample of its duplicate group, not one row per pair.
    """
    study = Store(spark, data_dir)
    profiles = get_sample_counts(study).filter(HAS_FULL_PROFILE)
    duplicate_profiles = aggregate(
        profiles, POPULATIONS, "count(*) AS n_samples"
    ).filter("n_samples > 1")
    duplicate_samples = checkpoint(
        join_skewed(profiles, duplicate_profiles, POPULATIONS)
    )
    groups = aggregate(
        duplicate_samples.join(read_with_sheet_names(study, SAMPLES), "sample", "left"),
        POPULATIONS,
        "min(sample) AS first_sample",
        "count(DISTINCT subject) AS n_subjects",
    )
    return join_skewed(duplicate_samples, groups, POPULATIONS).selectExpr(
        "sample", "first_sample", "n_samples", "n_subjects", "total_count"
    )


def replicate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, SD and CV of replicate percentages per subject, sample type and day."""
    group_keys = ["subject", "sample_type", TIME_FIELD]
    replicates = aggregate(
        counts_to_percentages(
            get_samples_with_counts(Store(spark, data_dir)), *group_keys
        ),
        group_keys,
        "count(*) AS n_samples",
        *for_each_population(
            "count({p}) AS n_{p}", "avg({p}) AS mean_{p}", "stddev({p}) AS sd_{p}"
        ),
    )
    return (
        replicates.filter("n_samples > 1")
        .selectExpr(
            *group_keys,
            explode_populations(n="n_{p}", mean_pct="mean_{p}", sd_pct="sd_{p}"),
        )
        .filter("n > 1")
        .selectExpr("*", "100 * sd_pct / nullif(mean_pct, 0) AS cv_pct")
    )
