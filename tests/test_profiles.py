"""Test immune profile models on a simulated trial using NumPy references and held-out accuracy."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest

from cellcohort import Store
from cellcohort.model import POPULATIONS, SUBJECTS
from cellcohort.operators import clustering
from cellcohort.operators.covariance import compute_principal_axes
from cellcohort.operators.logistic import fit_logistic
from cellcohort.plans import prediction, profiles
from cellcohort.plans.cohorts_sql import IN_COHORT, STUDY_CTES
from cellcohort.runtime import run_concurrently, create_small_dataframe
from tests.studies import make_simulated_study
from tests.support import assert_same_rows, query, tuples, write_tables

POPULATION_COLUMNS = list(POPULATIONS)


def build_pivot_sql(value_col: str) -> str:
    return ", ".join(
        f"max({value_col}) FILTER (population = '{p}') AS {p}" for p in POPULATIONS
    )


@pytest.fixture(scope="module")
def blood_counts(simulated) -> pd.DataFrame:
    sql = f"""WITH {STUDY_CTES} SELECT m.sample, subject, {build_pivot_sql("count")} FROM measured m
        WHERE sample_type = 'PBMC' AND n_populations = 5 AND total_count > 0
            AND subject <> 'PT-CONTROL'
        GROUP BY ALL ORDER BY ALL"""
    return query(sql, simulated).to_pandas().set_index(["sample", "subject"])


@pytest.fixture(scope="module")
def subjects(simulated) -> pd.DataFrame:
    sql = f"""WITH {STUDY_CTES}
        SELECT subject, l.sample, project, response, age, sex, {build_pivot_sql("percentage")} FROM linked l
        WHERE {IN_COHORT} AND t = 0 AND n_populations = 5 AND total_count > 0
        GROUP BY ALL ORDER BY ALL"""
    return (
        query(sql, simulated)
        .to_pandas()
        .drop_duplicates("subject")
        .set_index("subject")
    )


def compute_auc(scores: pd.Series, responses: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        *(scores[responses == arm].to_numpy() for arm in ("yes", "no"))
    )
    return (1 + np.sign(score_diffs).mean()) / 2


def reference_kmeans_cost(points: np.ndarray, seed: int, k: int = 4) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    for _ in range(100):
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [points[sq_dists.argmin(axis=1) == c].mean(axis=0) for c in range(k)]
        )
    return sq_dists.min(axis=1).sum()


def test_clustering_converges_to_low_cost_saves_centroids_and_is_deterministic(
    request, spark, simulated, blood_counts, tmp_path
):
    result_df = profiles.immune_profile_clusters(spark, simulated, tmp_path)
    actual = result_df.toPandas().set_index(["sample", "subject"]).sort_index()
    assert actual.index.equals(blood_counts.index)
    points = blood_counts.mul(100).div(blood_counts.sum(axis=1), axis=0)
    centroids = points.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert actual.distance.tolist() == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.99
    best_cost = min(
        reference_kmeans_cost(points.to_numpy(), seed) for seed in range(10)
    )
    assert (actual.distance**2).sum() <= 1.03 * best_cost
    saved_df = Store(spark, tmp_path).read(profiles.PROFILE_CLUSTERS)
    cluster_sizes = actual.cluster.value_counts()
    assert_same_rows(
        saved_df, [(c, int(cluster_sizes[c]), *centroids.loc[c]) for c in range(4)]
    )
    request.getfixturevalue("many_tasks")
    assert_same_rows(profiles.immune_profile_clusters(spark, simulated), result_df)


@pytest.mark.parametrize(
    ("spots", "n_clusters"), [([7.1], 2), ([1.0, 2.0, 3.0, 50.0], 4)]
)
def test_kmeans_assigns_rare_points_to_separate_clusters(spark, spots, n_clusters):
    points_df = create_small_dataframe(
        spark, list(enumerate([0.1] * 300 + spots)), "id bigint, x double"
    )
    assignments_df, _ = clustering.k_means(points_df, "id", ["x"], 4)
    assert {row.cluster for row in assignments_df.collect()} == set(range(n_clusters))


def test_kmeans_finds_small_outlier_cluster_in_large_dataset_across_seeds(
    spark, tmp_path
):
    points = np.random.default_rng(0).normal(20, 0.2, (60_020, 5))
    points[:20] = [100, 0, 0, 0, 0]
    pd.DataFrame(points, columns=POPULATION_COLUMNS).reset_index().to_parquet(
        tmp_path / "points.parquet"
    )
    # The outliers need one cluster, leaving three for the remaining points.
    best_cost = min(reference_kmeans_cost(points[20:], seed, k=3) for seed in range(2))
    codegen_spark = spark.newSession()
    codegen_spark.conf.set("spark.sql.codegen.wholeStage", True)
    codegen_spark.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    points_df = codegen_spark.read.parquet(str(tmp_path / "points.parquet"))

    def compute_cost(seed: int) -> float:
        assignments_df, _ = clustering.k_means(
            points_df, "index", POPULATION_COLUMNS, 4, seed
        )
        return assignments_df.selectExpr("sum(distance * distance)").first()[0]

    assert (
        max(
            run_concurrently(
                codegen_spark, [partial(compute_cost, seed) for seed in range(10)]
            )
        )
        <= 1.05 * best_cost
    )


def test_principal_components_match_numpy_svd(spark, simulated, blood_counts):
    log_counts = np.log(blood_counts.to_numpy() + 0.5)
    clr = log_counts - log_counts.mean(axis=1, keepdims=True)
    _, singular_values, axes = np.linalg.svd(
        clr - clr.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(log_counts) - 1)
    expected = [
        (
            c + 1,
            p,
            loading,
            variances[c],
            variances[c] / variances.sum(),
            len(log_counts),
        )
        for c in range(4)
        for p, loading in zip(
            POPULATIONS, axes[c] * np.sign(max(axes[c], key=abs)), strict=True
        )
    ]
    assert_same_rows(profiles.profile_components(spark, simulated), expected)


def test_outlier_scores_match_squared_mahalanobis_distance(
    spark, simulated, blood_counts
):
    counts = blood_counts.to_numpy() + 0.5
    log_ratios = np.log(counts[:, :4] / counts[:, 4:])
    centred = log_ratios - log_ratios.mean(axis=0)
    scores = (
        (centred @ np.linalg.inv(np.cov(log_ratios.T)) * centred).sum(axis=1).tolist()
    )
    expected = [
        (*ids, s, s > 18.467) for ids, s in zip(blood_counts.index, scores, strict=True)
    ]
    assert_same_rows(profiles.profile_outliers(spark, simulated), expected)


def test_mahalanobis_distance_is_null_for_collinear_points(spark):
    df = create_small_dataframe(
        spark, [(x / 7, x / 3 + 1) for x in range(9)], "a double, b double"
    )
    principal_axes = compute_principal_axes(df, ["a", "b"])
    assert principal_axes.rank == 1
    assert set(tuples(df.selectExpr(principal_axes.squared_mahalanobis()))) == {(None,)}


def test_similar_subjects_match_brute_force_nearest_neighbours(
    spark, simulated, subjects
):
    labelled = subjects.dropna(subset="response")
    expected = []
    for subject, profile in subjects[subjects.response.isna()][
        POPULATION_COLUMNS
    ].iterrows():
        distances = np.sqrt(((labelled[POPULATION_COLUMNS] - profile) ** 2).sum(axis=1))
        for rank, (neighbour, distance) in enumerate(distances.nsmallest(5).items(), 1):
            expected.append(
                (subject, rank, neighbour, labelled.response[neighbour], distance)
            )
    assert_same_rows(prediction.similar_subjects(spark, simulated), expected)


def compute_penalised_gradient(
    design: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    return design.T @ ((1 + np.tanh(design @ coefs / 2)) / 2 - labels) + np.append(
        0, coefs[1:]
    )


def test_logistic_fit_converges_to_zero_penalised_gradient(spark, simulated, subjects):
    fit = prediction.response_logistic_fit(spark, simulated).toPandas()
    train = subjects.dropna(subset="response").query("1 <= age <= 120")
    design = train.assign(intercept=1, male=train.sex == "M")[fit.term].to_numpy(float)
    labels = (train.response == "yes").to_numpy()
    gradient = compute_penalised_gradient(design, labels, fit.coefficient.to_numpy())
    assert fit.term.tolist() == ["intercept", *POPULATION_COLUMNS[:4], "age", "male"]
    assert gradient == pytest.approx(np.zeros(7), abs=1e-6)
    assert fit.odds_ratio.tolist() == pytest.approx(np.exp(fit.coefficient).tolist())
    assert set(fit.n_subjects) == {len(train)}


def test_logistic_fit_handles_perfect_separation_and_skips_single_class_model(spark):
    x = np.array([-900.0, -2, -1, 1, 3, 50])
    y = np.array([0, 0, 0, 1, 1, 1])
    rows = [(0, *row) for row in zip(x.tolist(), y.tolist(), strict=True)]
    rows += [(1, 1.0, 1), (1, 2.0, 1)]
    fits = fit_logistic(
        create_small_dataframe(spark, rows, "m int, x double, y int"),
        ["x"],
        "y = 1",
        "m",
    )
    assert list(fits) == [0]
    design = np.column_stack([np.ones(6), x])
    gradient = compute_penalised_gradient(design, y, np.array(fits[0].coefficients))
    assert gradient == pytest.approx([0, 0], abs=1e-8)


def test_out_of_fold_predictions_are_accurate_and_models_reusable(
    spark, simulated, subjects, tmp_path
):
    actual = prediction.predict_response(spark, simulated, tmp_path).toPandas()
    actual = actual.set_index("subject").sort_index()
    assert actual[["project", "response"]].equals(subjects[["project", "response"]])
    assert set(actual.fold) == set(range(5))
    assert actual.groupby("project").fold.nunique().max() == 1
    best_univariate_auc = max(
        abs(compute_auc(subjects[p], subjects.response) - 0.5) + 0.5
        for p in POPULATIONS
    )
    assert (
        compute_auc(actual.probability, actual.response) >= best_univariate_auc - 0.03
    )

    store = Store(spark, tmp_path)
    labelled = actual.dropna(subset="response")
    assert_same_rows(
        store.read(prediction.RESPONSE_MODELS).select("fold", "n_subjects"),
        [(fold, int((labelled.fold != fold).sum())) for fold in range(5)],
    )
    sq_errors = (labelled.probability - labelled.response.eq("yes")) ** 2
    expected_scores = [
        (
            int(fold),
            len(holdout),
            compute_auc(holdout.probability, holdout.response),
            sq_errors[holdout.index].mean(),
        )
        for fold, holdout in labelled.groupby("fold")
    ]
    assert_same_rows(store.read(prediction.FOLD_SCORES), expected_scores)

    new_scores = prediction.score_new_subjects(
        spark, simulated, model_dir=tmp_path
    ).toPandas()
    assert set(new_scores.subject) == set(actual.index) - set(labelled.index)
    assert (
        np.corrcoef(new_scores.probability, actual.probability[new_scores.subject])[
            0, 1
        ]
        > 0.95
    )


def test_scores_are_null_without_responders(spark, tmp_path):
    tables = make_simulated_study()
    tables[SUBJECTS] = [(*row[:-1], row[-1] and "no") for row in tables[SUBJECTS]]
    scores_df = prediction.score_new_subjects(spark, write_tables(tmp_path, tables))
    assert {row.probability for row in scores_df.collect()} == {None}


@pytest.mark.parametrize(
    "job",
    [
        profiles.immune_profile_clusters,
        profiles.profile_components,
        profiles.profile_outliers,
        prediction.similar_subjects,
        prediction.response_logistic_fit,
        prediction.predict_response,
        prediction.score_new_subjects,
    ],
)
def test_empty_study_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
