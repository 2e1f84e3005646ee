"""Compare non-randomised treatments using matched pairs of subjects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import double, squared_distance
from cellcohort.functions.populations import for_each_population
from cellcohort.functions.tails import Z_95, sign_test_two_sided_p
from cellcohort.model import (
    BLOOD_SAMPLE_TYPE,
    DEFAULT_COHORT,
    HAS_PLAUSIBLE_AGE,
    IS_ASSESSED,
    Cohort,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.matching import match_pairs
from cellcohort.plans.cohorts import get_baseline_profiles
from cellcohort.runtime import checkpoint
from cellcohort.sources.store import Store

# Bin widths for matching, as (years, percentage points), strictest first.
BAND_WIDTHS = ((10.0, 5.0), (20.0, 10.0))


def matched_treatment_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    treatment: str = DEFAULT_COHORT.treatment,
    sample_type: str = BLOOD_SAMPLE_TYPE,
    band_widths: Sequence[tuple[float, float]] = BAND_WIDTHS,
    seed: int = 0,
) -> DataFrame:
    """Compare a treatment's response rate with each other treatment's, among matched subjects.

    Assessed subjects with the same condition and sex are matched 1:1, across projects, when their
    ages and all their baseline percentages fall in the same bins. Per condition and comparator,
    returns both response rates among the pairs, their difference with an Agresti-Min 95% confidence
    interval, McNemar's exact p-value, the number of pairs and their covariate balance.
    """
    profiles = get_baseline_profiles(
        Store(spark, data_dir), Cohort(None, None, sample_type)
    )
    subjects = checkpoint(
        profiles.filter(f"{IS_ASSESSED} AND {HAS_PLAUSIBLE_AGE}")
        .withColumn("is_treated", profiles["treatment"] == treatment)
        .drop("sample", "project")
    )
    strata = [
        [
            "condition",
            "sex",
            f"floor(age / {double(age_width)})",
            *for_each_population(f"floor({{p}} / {double(pct_width)})"),
        ]
        for age_width, pct_width in band_widths
    ]
    pairs = match_pairs(subjects, "subject", "treatment", "is_treated", strata, seed)
    comparator_counts = aggregate(
        subjects.filter("NOT is_treated"),
        ["condition", "treatment AS comparator"],
        "count(*) AS n_comparator_subjects",
    )
    return comparator_counts.join(
        compare_pairs(pairs), ["condition", "comparator"], "left"
    ).fillna({"n_pairs": 0})


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute covariate balance, response rates and McNemar's test per condition and comparator."""
    distance_sq = squared_distance(
        for_each_population("treated.{p}"), for_each_population("other.{p}")
    )
    pair_stats = aggregate(
        pairs,
        ["other.condition AS condition", "other.treatment AS comparator"],
        "count(*) AS n_pairs",
        "avg(abs(treated.age - other.age)) AS mean_age_gap",
        f"avg(sqrt({distance_sq})) AS mean_profile_distance",
        "avg(int(treated.response = 'yes')) AS treatment_rate",
        "avg(int(other.response = 'yes')) AS comparator_rate",
        "count_if(treated.response = 'yes' AND other.response = 'no') AS wins",
        "count_if(treated.response = 'no' AND other.response = 'yes') AS losses",
    )
    ci_centre = "(wins - losses) / (n_pairs + 2)"
    ci_margin = f"{Z_95}D * sqrt(wins + losses + 1 - {ci_centre} * (wins - losses)) / (n_pairs + 2)"
    return pair_stats.selectExpr(
        "* EXCEPT (wins, losses)",
        "(wins - losses) / n_pairs AS rate_difference",
        f"greatest({ci_centre} - {ci_margin}, -1) AS ci_low",
        f"least({ci_centre} + {ci_margin}, 1) AS ci_high",
        f"{sign_test_two_sided_p('wins', 'losses')} AS p_value",
    )
