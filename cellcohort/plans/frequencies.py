"""Relative frequency of each cell population within its sample."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import array_from_template, rounded_share, share
from cellcohort.functions.quoting import literal
from cellcohort.model import (
    CELL_COUNTS,
    DEFAULT_COHORT,
    IS_ASSESSED,
    POPULATIONS,
    TIME_FIELD,
    Cohort,
    Table,
)
from cellcohort.operators.ordering import over_clause
from cellcohort.operators.reshape import OTHER_COUNTS_COLUMN, unpivot_percentages
from cellcohort.plans.cohorts import get_cohort_samples
from cellcohort.runtime import checkpoint
from cellcohort.sources.reports import csv_writer
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder, Writer

FREQUENCIES = Table(
    "frequencies",
    "sample string, total_count bigint, population string, count bigint, percentage double",
    ("sample", "population"),
)
COHORT_COLUMNS = (
    "project",
    "subject",
    "sample",
    TIME_FIELD,
    "population",
    "count",
    "total_count",
    "percentage",
    "response",
)


def build_frequency_rows(counts: DataFrame) -> DataFrame:
    """Build the frequency table from wide-format counts (one row per sample)."""
    return unpivot_percentages(counts, rounded=True).selectExpr(*FREQUENCIES.columns)


def build_frequency_table(cell_counts: DataFrame, *, rounded: bool = True) -> DataFrame:
    """Build the frequency table from long-format counts of any populations, windowed by sample."""
    percentage_expr = rounded_share("count") if rounded else share("count")
    total_expr = f"sum(count) {over_clause(['sample_id'])} AS total_count"
    with_totals = cell_counts.selectExpr(
        "sample_id AS sample", total_expr, "population", "count"
    )
    return with_totals.selectExpr("*", f"{percentage_expr} AS percentage")


def build_cohort_frequency_rows(samples: DataFrame) -> DataFrame:
    """Return percentages for samples with a known response; null when the sample total is zero."""
    return unpivot_percentages(samples.filter(IS_ASSESSED)).selectExpr(*COHORT_COLUMNS)


def build_sorted_cohort_frequencies(
    samples: DataFrame, populations: Sequence[str]
) -> DataFrame:
    """Return the rows of ``build_cohort_frequency_rows`` sorted by population, response and sample.

    The sample order is the same for every population, so they all reuse one shuffle with a row
    per sample. Counts are packed into one array to avoid a separate shuffle per population.
    """
    extra_populations = [name for name in populations if name not in POPULATIONS]
    count_exprs = {name: name for name in POPULATIONS}
    count_exprs |= {
        name: f"{OTHER_COUNTS_COLUMN}[{i}].count"
        for i, name in enumerate(extra_populations)
    }
    population_names = sorted(count_exprs)
    sort_keys = ["response", "sample"]
    packed = samples.filter(IS_ASSESSED).selectExpr(
        *(column for column in COHORT_COLUMNS if column in samples.columns),
        f"{array_from_template('{}', map(count_exprs.get, population_names))} AS counts",
    )
    sorted_samples = packed.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    population_dfs = (
        sorted_samples.selectExpr(
            "*",
            f"{literal(name)} AS population",
            f"explode(if(counts[{i}] IS NULL, NULL, array(counts[{i}]))) AS count",
        )
        for i, name in enumerate(population_names)
    )
    frequencies = reduce(DataFrame.union, population_dfs).selectExpr(
        "*", f"{share('count')} AS percentage"
    )
    return frequencies.selectExpr(*COHORT_COLUMNS)


def build_sorted_frequencies(store: Store) -> DataFrame:
    """Return frequencies sorted by sample and population. The totals and sort share one shuffle."""
    partitioned_counts = store.read(CELL_COUNTS).repartitionByRange("sample_id")
    return build_frequency_table(
        partitioned_counts.sortWithinPartitions(*CELL_COUNTS.key)
    )


def build_sample_frequency_writers(
    frequencies: DataFrame, *, gzipped: bool = False
) -> dict[str, Writer]:
    """Build the CSV writer for the sorted frequency table."""
    return {"sample_frequencies.csv": csv_writer(frequencies, gzipped=gzipped)}


def build_cohort_frequency_writers(
    samples: DataFrame, populations: Sequence[str], *, gzipped: bool = False
) -> dict[str, Writer]:
    """Build the CSV writer for cohort frequencies, sorted by population, response and sample."""
    frequencies = build_sorted_cohort_frequencies(samples, populations)
    return {"cohort_frequencies.csv": csv_writer(frequencies, gzipped=gzipped)}


def sample_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stored count as a percentage of its sample total, and write a sorted CSV.

    Percentages are rounded half up to four decimal places and are null when the total is zero.
    """
    frequencies = checkpoint(build_sorted_frequencies(Store(spark, data_dir)))
    VersionedFolder(spark, output_dir).commit(
        build_sample_frequency_writers(frequencies)
    )
    return frequencies


def cohort_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return unrounded percentages for a cohort's assessed subjects, and write a sorted CSV."""
    store = Store(spark, data_dir)
    samples = checkpoint(get_cohort_samples(store, cohort))
    VersionedFolder(spark, output_dir).commit(
        build_cohort_frequency_writers(samples, store.populations())
    )
    return build_cohort_frequency_rows(samples)
