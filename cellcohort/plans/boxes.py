"""Box plot statistics for cell percentages by population and response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cellcohort.functions.populations import for_each_population, explode_populations
from cellcohort.model import DEFAULT_COHORT, UNFILTERED_COHORT, Cohort
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.quantiles import (
    HIGH_FENCE,
    LOW_FENCE,
    QUARTILES,
    compute_box_stats,
    compute_distribution,
    compute_quartiles,
)
from cellcohort.operators.reshape import unpivot_percentages
from cellcohort.plans.cohorts import (
    counts_to_percentages,
    get_cohort_samples,
    filter_comparable_samples,
    get_comparable_percentages,
)
from cellcohort.plans.comparison import compute_response_distribution
from cellcohort.runtime import checkpoint
from cellcohort.sources.reports import csv_writer, read_saved_csv
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder, Writer

# There are only two boxes per population, so a table at this grain is safe to broadcast.
BOX_KEYS = ["population", "response"]
BOX_FILE = "response_boxes.csv"
BOX_SCHEMA = (
    "population string, response string, n bigint, q1 double, median double, q3 double,"
    " whisker_low double, whisker_high double, n_outliers bigint"
)


def build_box_writers(distribution: DataFrame) -> dict[str, Writer]:
    """Build the box plot CSV writer from the two-arm distribution used by the significance test."""
    by_response = distribution.selectExpr(
        "population",
        "value",
        """stack(2, 'yes', n1, n1_below, n1_total, 'no', n2, n2_below, n2_total)
            AS (response, n, n_below, n_total)""",
    )
    box_stats = compute_box_stats(by_response.filter("n > 0"), BOX_KEYS)
    return {BOX_FILE: csv_writer(box_stats.coalesce(1).sortWithinPartitions(*BOX_KEYS))}


def response_box_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per box, and save them as CSV."""
    output_folder = VersionedFolder(spark, output_dir)
    output_folder.commit(
        build_box_writers(
            compute_response_distribution(
                get_comparable_percentages(Store(spark, data_dir), cohort)
            )
        )
    )
    return read_saved_csv(output_folder, BOX_FILE, BOX_SCHEMA)


def response_box_outliers(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the outlier percentages for each box, with the Tukey fence each one crossed."""
    percentages = unpivot_percentages(
        checkpoint(
            filter_comparable_samples(
                get_cohort_samples(Store(spark, data_dir), cohort)
            )
        )
    )
    quartiles = compute_quartiles(
        compute_distribution(percentages, BOX_KEYS, "percentage"), BOX_KEYS
    )
    return (
        percentages.join(broadcast(quartiles), BOX_KEYS)
        .filter(f"percentage NOT BETWEEN {LOW_FENCE} AND {HIGH_FENCE}")
        .selectExpr(
            "sample",
            "population",
            "subject",
            "response",
            "percentage",
            "if(percentage < q1, 'low', 'high') AS side",
            f"if(percentage < q1, {LOW_FENCE}, {HIGH_FENCE}) AS fence",
        )
    )


def approx_box_summary(
    spark: SparkSession, data_dir: str, *, accuracy: int = 4000
) -> DataFrame:
    """Estimate the quartiles of every cohort, population and response in one pass, with no sort.

    The rank error is at most about ``n / accuracy``. The count, minimum and maximum are exact.
    """
    by = ["condition", "treatment", "sample_type"]
    samples = filter_comparable_samples(
        get_cohort_samples(Store(spark, data_dir), UNFILTERED_COHORT)
    )
    percentile_expr = (
        f"percentile_approx({{p}}, array{tuple(QUARTILES.values())}, {accuracy:d})"
    )
    stats_expr = f"struct(count({{p}}) AS n, min({{p}}) AS low, {percentile_expr} AS cuts, max({{p}}) AS high)"
    box_stats = aggregate(
        counts_to_percentages(samples, *by, "response"),
        [*by, "response"],
        *for_each_population(stats_expr + " AS {p}"),
    )
    quartile_exprs = (
        f"box.cuts[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return (
        box_stats.selectExpr(*by, "response", explode_populations(box="{p}"))
        .filter("box.n > 0")
        .selectExpr(
            *by,
            *BOX_KEYS,
            "box.n",
            "box.low AS min_pct",
            *quartile_exprs,
            "box.high AS max_pct",
        )
    )
