"""Multivariate analysis of blood sample profiles: clustering, PCA and outlier detection.

All three jobs read the complete blood samples of every subject except the control donor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import double
from cellcohort.functions.populations import for_each_population
from cellcohort.model import POPULATIONS, Table
from cellcohort.operators.clustering import k_means
from cellcohort.operators.covariance import compute_principal_axes
from cellcohort.plans.cohorts import counts_to_percentages, get_patient_blood_samples
from cellcohort.runtime import checkpoint, create_small_dataframe
from cellcohort.sources.store import Store

PROFILE_CLUSTERS = Table(
    "profile_clusters",
    "cluster int, n_samples bigint, " + ", ".join(for_each_population("{p} double")),
    ("cluster",),
)
# Add a pseudocount of 0.5 so that the logarithm is defined for zero counts.
LOG_COUNT = "ln({p} + 0.5D)"
# The 99.9th percentile of the chi-square distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.467


def immune_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on blood sample percentages and save each cluster's size and centroid."""
    samples = get_patient_blood_samples(Store(spark, data_dir))
    features = checkpoint(counts_to_percentages(samples, "sample", "subject"))
    assignments, centroids = k_means(features, "sample", POPULATIONS, clusters, seed)
    Store(spark, output_dir).commit(
        replace={PROFILE_CLUSTERS: centroids.withColumnRenamed("size", "n_samples")}
    )
    return assignments.selectExpr("sample", "subject", "cluster", "distance")


def profile_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of sample composition.

    The centred log-ratio (CLR) transform normalises for total count and leaves one fewer component
    than there are populations. Returns no rows if the samples are too few or all identical.
    """
    mean_log = f"({' + '.join(POPULATIONS)}) / {len(POPULATIONS)}"
    log_ratios = (
        get_patient_blood_samples(Store(spark, data_dir))
        .selectExpr(*for_each_population(LOG_COUNT + " AS {p}"))
        .selectExpr(*for_each_population("{p} - " + mean_log + " AS {p}"))
    )
    pca = compute_principal_axes(log_ratios, POPULATIONS)
    n_components = len(POPULATIONS) - 1 if pca.n >= len(POPULATIONS) and pca.rank else 0
    rows = [
        (
            index + 1,
            population,
            loading,
            variance,
            variance / pca.variances.sum(),
            pca.n,
        )
        for index, variance in enumerate(pca.variances[:n_components])
        for population, loading in zip(POPULATIONS, pca.axes[index], strict=True)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "component int, population string, loading double, variance double,"
        " variance_share double, n_samples bigint",
    )


def profile_outliers(
    spark: SparkSession, data_dir: str, *, max_score: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score samples and flag multivariate outliers, even if no single percentage is extreme.

    The score is the squared Mahalanobis distance of a sample's log ratios to its monocyte count.
    It is null when the covariance matrix is singular.
    """
    *numerators, reference = POPULATIONS
    log_ratios = checkpoint(
        get_patient_blood_samples(Store(spark, data_dir)).selectExpr(
            "sample",
            "subject",
            *(
                f"{LOG_COUNT.format(p=p)} - {LOG_COUNT.format(p=reference)} AS {p}"
                for p in numerators
            ),
        )
    )
    return log_ratios.selectExpr(
        "sample",
        "subject",
        f"{compute_principal_axes(log_ratios, numerators).squared_mahalanobis()} AS score",
        f"score > {double(max_score)} AS is_outlier",
    )
