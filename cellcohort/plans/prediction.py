"""Model response from subjects' baseline profiles and predict it for unassessed subjects.

A profile is the five population percentages of a subject's first complete baseline sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import double_array
from cellcohort.model import (
    DEFAULT_COHORT,
    HAS_PLAUSIBLE_AGE,
    IS_ASSESSED,
    IS_RESPONDER,
    POPULATIONS,
    Cohort,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, join_skewed
from cellcohort.operators.logistic import fit_logistic, log_odds, probability
from cellcohort.operators.neighbours import find_nearest_neighbours
from cellcohort.operators.ordering import add_row_numbers
from cellcohort.operators.rank_tests import (
    compute_rank_sums,
    compute_two_arm_distribution,
)
from cellcohort.plans.cohorts import get_baseline_profiles
from cellcohort.runtime import checkpoint, make_temp_path, create_small_dataframe
from cellcohort.sources.store import Store

# Percentages sum to 100, so the last population is omitted and serves as the reference.
ODDS_TERMS = {p: p for p in POPULATIONS[:-1]} | {"age": "age", "male": "int(sex = 'M')"}
# Every subject needs a prediction, so implausible ages are imputed with a typical age of 60.
PREDICTORS = {f"{p}_pct": p for p in POPULATIONS} | {
    "decades_over_60": f"if({HAS_PLAUSIBLE_AGE}, (age - 60) / 10, 0)",
    "male": "int(sex = 'M')",
}

RESPONSE_MODELS = Table(
    "response_models",
    "fold int, n_subjects bigint, terms array<string>, coefficients array<double>",
    ("fold",),
)
FOLD_SCORES = Table(
    "response_fold_scores",
    "fold int, n_subjects bigint, auc double, brier double",
    ("fold",),
)


def similar_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 5,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Find each unassessed subject's nearest assessed neighbours by baseline profile."""
    subjects = get_baseline_profiles(Store(spark, data_dir), cohort)
    profiles = checkpoint(subjects.selectExpr("subject", "response", *POPULATIONS))
    unassessed = profiles.filter("response IS NULL")
    assessed = profiles.filter(IS_ASSESSED)
    return find_nearest_neighbours(
        unassessed, assessed, "subject", POPULATIONS, neighbours
    ).selectExpr(
        "subject",
        "position",
        "neighbour.subject AS neighbour",
        "neighbour.response AS neighbour_response",
        "distance",
    )


def response_logistic_fit(
    spark: SparkSession, data_dir: str, *, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Fit a logistic regression of response on baseline percentages, adjusted for age and sex.

    Population odds ratios are per percentage point gained at the expense of monocytes. Subjects
    with an implausible age are excluded. The result is empty unless both response classes occur.
    """
    profiles = get_baseline_profiles(Store(spark, data_dir), cohort)
    eligible = profiles.filter(f"{IS_ASSESSED} AND {HAS_PLAUSIBLE_AGE}")
    training = checkpoint(eligible.selectExpr("response", "age", "sex", *POPULATIONS))
    rows = [
        (term, coefficient, math.exp(coefficient), fit.n_rows)
        for fit in fit_logistic(
            training, list(ODDS_TERMS.values()), IS_RESPONDER
        ).values()
        for term, coefficient in zip(
            ["intercept", *ODDS_TERMS], fit.coefficients, strict=True
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "term string, coefficient double, odds_ratio double, n_subjects bigint",
    )


def predict_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Predict each subject's response probability using cross-validation grouped by project.

    Projects are assigned to folds round-robin, largest first, and each fold is scored by a logistic
    regression trained on the other folds. The models are saved for ``score_new_subjects``, along
    with each fold's held-out ROC AUC and Brier score.
    """
    profiles = checkpoint(get_baseline_profiles(Store(spark, data_dir), cohort))
    project_sizes = aggregate(
        profiles, ["project"], f"-count_if({IS_ASSESSED}) AS largest_first"
    )
    ranked_projects = add_row_numbers(project_sizes, [], ["largest_first", "project"])
    project_folds = ranked_projects.selectExpr(
        "project", f"int((position - 1) % {folds:d}) AS fold"
    )
    subjects = checkpoint(
        join_skewed(
            profiles, broadcast_if_small(project_folds), ["project"]
        ).selectExpr("subject", "project", "response", "fold", *_predictor_exprs())
    )

    training = subjects.filter(IS_ASSESSED).selectExpr(
        "*", f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS held_out"
    )
    fits = fit_logistic(training, list(PREDICTORS), IS_RESPONDER, model="held_out")
    terms = ["intercept", *PREDICTORS]
    models = create_small_dataframe(
        spark,
        [(fold, fit.n_rows, terms, fit.coefficients) for fold, fit in fits.items()],
        RESPONSE_MODELS.schema,
    )
    predictions = subjects.join(models, "fold", "left").selectExpr(
        "subject",
        "project",
        "response",
        "fold",
        f"{probability(log_odds('coefficients', list(PREDICTORS)))} AS probability",
    )
    Store(spark, output_dir).commit(
        replace={
            RESPONSE_MODELS: models,
            FOLD_SCORES: _compute_fold_scores(predictions),
        }
    )
    return predictions


def _predictor_exprs() -> list[str]:
    return [f"{expression} AS {name}" for name, expression in PREDICTORS.items()]


def _compute_fold_scores(predictions: DataFrame) -> DataFrame:
    """Compute each fold's ROC AUC and Brier score over its assessed subjects."""
    distribution = compute_two_arm_distribution(
        predictions.filter(IS_ASSESSED), ["fold"], "probability", IS_RESPONDER
    )
    squared_error_expr = "sum(n1 * pow(1 - value, 2) + n2 * pow(value, 2)) AS errors"
    return compute_rank_sums(distribution, ["fold"], squared_error_expr).selectExpr(
        "fold",
        "n1 + n2 AS n_subjects",
        "try_divide(u, double(n1) * n2) AS auc",
        "errors / (n1 + n2) AS brier",
    )


def score_new_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Score unassessed subjects with the models saved by ``predict_response``.

    Without ``model_dir``, models are first trained and saved in the shared temp directory. The
    probability is averaged over the fold models, so it also applies to projects added later. It is
    null if no model could be trained because one response class was absent.
    """
    if model_dir is None:
        model_dir = make_temp_path(spark, "models")
        predict_response(spark, data_dir, model_dir, cohort=cohort)
    models = sorted(Store(spark, model_dir).read(RESPONSE_MODELS).collect())
    probability_exprs = (
        probability(log_odds(double_array(m.coefficients), m.terms[1:])) for m in models
    )
    mean_expr = (
        f"({' + '.join(probability_exprs)}) / {len(models)}"
        if models
        else "double(NULL)"
    )
    return (
        get_baseline_profiles(Store(spark, data_dir), cohort)
        .filter("response IS NULL")
        .selectExpr("subject", "project", *_predictor_exprs())
        .selectExpr("subject", "project", f"{mean_expr} AS probability")
    )
