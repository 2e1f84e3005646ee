"""Detect and correct batch effects using control donor samples, which should be constant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import double
from cellcohort.functions.populations import (
    SHARE,
    for_each_population,
    explode_populations,
)
from cellcohort.model import ASSAY_BATCHES, CONTROL_DONOR, SAMPLE_BATCHES
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.operators.ordering import add_trailing_aggregates
from cellcohort.plans.cohorts import (
    counts_to_percentages,
    get_samples_with_counts,
    filter_by_labels,
    read_with_sheet_names,
)
from cellcohort.sources.store import Store

MIN_HISTORY = 5
MIN_DEVIATION = 1e-9


def control_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    history: int = 20,
    z_limit: float = 3.0,
    control_donor: str = CONTROL_DONOR,
) -> DataFrame:
    """Compute a control chart per site and flag batches whose absolute z-score exceeds the limit.

    ``z`` compares a batch's control percentage with the site's previous ``history`` batches. It is
    null when there are fewer than five previous batches or their variance is negligible.
    """
    store = Store(spark, data_dir)
    control_samples = filter_by_labels(
        get_samples_with_counts(store), subject=control_donor
    )
    percentages = counts_to_percentages(
        control_samples.join(read_with_sheet_names(store, SAMPLE_BATCHES), "sample"),
        "batch_id",
    )
    batch_means = (
        aggregate(percentages, ["batch_id"], *for_each_population("avg({p}) AS {p}"))
        .join(store.read(ASSAY_BATCHES).dropna(), "batch_id")
        .selectExpr(*ASSAY_BATCHES.columns, explode_populations(control_pct="{p}"))
    )
    rolling_stats = add_trailing_aggregates(
        batch_means.filter("control_pct IS NOT NULL"),
        ["site", "population"],
        ["run_at", "batch_id"],
        history,
        {
            "n_history": "count(*)",
            "usual": "avg(control_pct)",
            "spread": "stddev(control_pct)",
        },
    )
    can_compute_z = f"n_history >= {MIN_HISTORY} AND spread >= {MIN_DEVIATION}"
    return rolling_stats.selectExpr(
        "batch_id",
        "population",
        "site",
        "control_pct",
        "n_history",
        f"if({can_compute_z}, (control_pct - usual) / spread, NULL) AS z",
        f"nvl(abs(z) > {double(z_limit)}, false) AS out_of_control",
    )


def batch_adjusted_frequencies(
    spark: SparkSession, data_dir: str, *, control_donor: str = CONTROL_DONOR
) -> DataFrame:
    """Correct each sample's population percentages for assay batch effects.

    ``factor`` is the overall mean control percentage divided by the batch's mean control
    percentage, or 1 if undefined. The weighted counts are renormalised to sum to 100.
    """
    store = Store(spark, data_dir)
    samples = get_samples_with_counts(store).join(
        read_with_sheet_names(store, SAMPLE_BATCHES), "sample", "left"
    )
    control_totals = aggregate(
        counts_to_percentages(
            filter_by_labels(samples, subject=control_donor), "batch_id"
        ),
        ["batch_id"],
        *for_each_population("sum({p}) AS sum_{p}", "count({p}) AS n_{p}"),
    )
    mean_exprs = ", ".join(
        for_each_population("try_divide(sum(sum_{p}), sum(n_{p})) AS {p}")
    )
    overall_means = control_totals.selectExpr(f"struct({mean_exprs})").scalar()
    batch_factors = control_totals.withColumn("overall", overall_means).selectExpr(
        "batch_id",
        *for_each_population("try_divide(overall.{p} * n_{p}, sum_{p}) AS factor_{p}"),
    )

    factor_expr = "nvl(factor_{p}, 1D)"
    weighted_total = " + ".join(for_each_population("nvl({p}, 0) * " + factor_expr))
    return (
        join_skewed(samples, batch_factors, ["batch_id"], "left")
        .selectExpr("*", f"{weighted_total} AS weighted_total")
        .selectExpr(
            "*", explode_populations(count="{p}", percentage=SHARE, factor=factor_expr)
        )
        .filter("count IS NOT NULL")
        .selectExpr(
            "sample",
            "population",
            "percentage",
            "factor",
            "100D * count * factor / weighted_total AS adjusted_pct",
        )
    )
