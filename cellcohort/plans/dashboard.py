"""Datasets for the interactive dashboard: filter options, plot data and saved results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cellcohort.functions.populations import for_each_population
from cellcohort.model import (
    ARMS,
    CELL_COUNTS,
    DEFAULT_COHORT,
    FALSE_DISCOVERY_RATE,
    IS_ASSESSED,
    POPULATIONS,
    AnalysisPlan,
    Cohort,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.ordering import add_row_numbers
from cellcohort.operators.quantiles import (
    QUARTILES,
    compute_box_stats,
    compute_distribution,
)
from cellcohort.operators.reshape import unpivot_percentages
from cellcohort.plans.baseline import (
    BREAKDOWNS,
    FORMATTED_MEAN,
    read_summary,
    save_summary,
)
from cellcohort.plans.boxes import BOX_KEYS
from cellcohort.plans.cohorts import (
    get_cohort_samples,
    filter_comparable_samples,
    get_comparable_percentages,
    filter_by_labels,
)
from cellcohort.plans.comparison import (
    read_significance,
    compute_response_distribution,
    get_significance_column,
    build_significance_writers,
)
from cellcohort.plans.frequencies import build_frequency_table
from cellcohort.runtime import checkpoint
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder

ALL_SAMPLES = "All"
FEATURED_POPULATIONS = ("b_cell", "cd8_t_cell", "monocyte")

# Aggregate expressions over the saved test results, which have one row per population.
SORTED_TESTS_EXPR = """sort_array(collect_list(
    struct(p_value IS NULL, p_value, population, significant)))"""
HEADLINE_EXPR = f"""coalesce(
    nullif(array_join(filter({SORTED_TESTS_EXPR}, test -> test.significant).population, ', '), ''),
    'None')"""


def dashboard_filter_options(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the sorted, numbered options for the sample and population filters."""
    store = Store(spark, data_dir)
    sample_ids = store.read(CELL_COUNTS).selectExpr("sample_id AS choice").distinct()
    sample_options = add_row_numbers(sample_ids, [], ["choice"])

    name_exprs = ", ".join(for_each_population("if(count({p}) > 0, '{p}', NULL)"))
    population_options = (
        get_cohort_samples(store, cohort)
        .filter(IS_ASSESSED)
        .selectExpr(f"sort_array(array_compact(array({name_exprs}))) AS names")
        .selectExpr("posexplode(names)")
    )
    return (
        sample_options.selectExpr("'sample' AS picker", "position", "choice")
        .union(spark.sql(f"SELECT 'sample', 0, '{ALL_SAMPLES}'"))
        .union(population_options.selectExpr("'population'", "pos + 1", "col"))
    )


def dashboard_sample_view(
    spark: SparkSession, data_dir: str, *, sample: str | None = None
) -> DataFrame:
    """Return unrounded percentages for one sample, or for every sample if ``sample`` is 'All'.

    Defaults to the first sample in the filter options. The ID predicate is pushed down to the scan.
    """
    counts = Store(spark, data_dir).read(CELL_COUNTS)
    if sample is None:
        sample = counts.selectExpr("min(sample_id)").first()[0]
    if sample != ALL_SAMPLES:
        counts = filter_by_labels(counts, sample_id=sample)
    return build_frequency_table(counts, rounded=False)


def build_box_points(percentages: DataFrame, populations: Sequence[str]) -> DataFrame:
    """Join the selected populations' percentages to their box plot statistics.

    Quartiles use the Hazen method to match interactive charts. Percentages are computed before
    filtering, so the selection does not affect their values.
    """
    selected = percentages.filter(percentages["population"].isin(list(populations)))
    box_stats = compute_box_stats(
        compute_distribution(selected, BOX_KEYS, "percentage"), BOX_KEYS, method="hazen"
    )
    return selected.join(broadcast(box_stats), BOX_KEYS).selectExpr(
        "project",
        "subject",
        "sample",
        "population",
        "count",
        "percentage",
        "response",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
    )


def dashboard_box_points(
    spark: SparkSession,
    data_dir: str,
    *,
    populations: Sequence[str] | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return box plot points and statistics for the given populations (all by default)."""
    store = Store(spark, data_dir)
    percentages = unpivot_percentages(
        checkpoint(filter_comparable_samples(get_cohort_samples(store, cohort)))
    )
    return build_box_points(
        percentages, store.populations() if populations is None else populations
    )


def featured_box_points(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return box plot points and statistics for B cells, CD8 T cells and monocytes."""
    return dashboard_box_points(
        spark, data_dir, populations=FEATURED_POPULATIONS, cohort=cohort
    )


def plot_point_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    samples_per_arm: int = 500,
    seed: int = 0,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Downsample each arm to at most ``samples_per_arm`` samples for plotting in a browser.

    Selects the samples with the lowest seeded hash of their ID, so the result is deterministic
    and each task emits only its local top N.
    """
    samples = filter_comparable_samples(
        get_cohort_samples(Store(spark, data_dir), cohort)
    ).selectExpr("sample", "subject", "response", "total_count", *POPULATIONS)
    sample_hash = F.expr(f"xxhash64({seed:d}L, sample)")
    arm_samples = (
        filter_by_labels(samples, response=arm)
        .orderBy(sample_hash, "sample")
        .limit(samples_per_arm)
        for arm in ARMS
    )
    return unpivot_percentages(reduce(DataFrame.union, arm_samples)).selectExpr(
        "sample", "population", "subject", "response", "percentage"
    )


def read_saved_tests(outputs: VersionedFolder, alpha: float) -> DataFrame:
    """Read the test results saved for ``alpha``, renaming the flag column to ``significant``."""
    test_results = read_significance(outputs, alpha)
    return test_results.withColumnRenamed(get_significance_column(alpha), "significant")


def build_significance_panel(
    outputs: VersionedFolder, alpha: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Rank saved test results by p-value and add the headline; empty if none were saved."""
    aggregated = aggregate(
        read_saved_tests(outputs, alpha),
        [],
        f"{SORTED_TESTS_EXPR} AS tests",
        f"{HEADLINE_EXPR} AS headline",
    )
    return aggregated.selectExpr(
        "posexplode(tests) AS (index, test)", "headline"
    ).selectExpr(
        "test.population",
        "index + 1 AS position",
        "test.p_value",
        "test.significant",
        "headline",
    )


def build_summary_panel(outputs: VersionedFolder) -> DataFrame:
    """Return the summary's three breakdowns and its metric as strings; empty if none was saved."""
    section_exprs = [
        f"transform(nvl({section}, array()), r -> ('{section}', r.{label_field}, string(r.{count_field})))"
        for section, (label_field, count_field) in BREAKDOWNS.items()
    ]
    section_exprs.append(f"array(('metric', 'avg_b_cell', {FORMATTED_MEAN}))")
    section_type = "array<struct<section: string, label: string, value: string>>"
    cast_exprs = ", ".join(f"cast({expr} AS {section_type})" for expr in section_exprs)
    return read_summary(outputs).selectExpr(f"inline(concat({cast_exprs}))")


def dashboard_saved_significance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Save the significance table and read it back as a dashboard panel."""
    outputs = VersionedFolder(spark, output_dir)
    distribution = compute_response_distribution(
        get_comparable_percentages(Store(spark, data_dir), cohort)
    )
    outputs.commit(build_significance_writers(distribution))
    return build_significance_panel(outputs)


def dashboard_saved_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Save the baseline summary and read it back as a dashboard panel."""
    outputs = VersionedFolder(spark, output_dir)
    save_summary(Store(spark, data_dir), AnalysisPlan(cohort=cohort), outputs)
    return build_summary_panel(outputs)
