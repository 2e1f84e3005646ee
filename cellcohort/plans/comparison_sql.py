"""DuckDB SQL queries for the responder vs. non-responder comparisons."""

from __future__ import annotations

from cellcohort.operators.rank_tests_sql import (
    erfc,
    mann_whitney,
    mid_rank,
    zero_if_tiny,
)
from cellcohort.plans.cohorts_sql import STUDY_CTES, median_expr

COLUMNS_WITHOUT_MEDIANS = "* EXCLUDE (responders_median_pct, nonresponders_median_pct)"
COHORT_KEYS = "condition, treatment, sample_type"
POOLED_TEST_CTES = mann_whitney("compared", "population")

POPULATION_SIGNIFICANCE_SQL = f"""WITH {STUDY_CTES}, {POOLED_TEST_CTES}
SELECT * REPLACE (
        round_even(responders_median_pct, 4) AS responders_median_pct,
        round_even(nonresponders_median_pct, 4) AS nonresponders_median_pct),
    coalesce(p_value_fdr_bh <= 0.05, false) AS significant_at_0_05_fdr
FROM tests"""

SIGNIFICANCE_ALL_COHORTS_SQL = f"""WITH {STUDY_CTES},
{mann_whitney("assessed", f"{COHORT_KEYS}, population", family=COHORT_KEYS)}
FROM tests"""

SIGNIFICANCE_BY_PROJECT_SQL = f"""WITH {STUDY_CTES},
{mann_whitney("compared", "project, population", family="project")}
FROM tests"""

SIGNIFICANCE_BY_TIME_SQL = f"""WITH {STUDY_CTES},
{mann_whitney("compared", "time_from_treatment_start, population")}
FROM tests"""

SIGNIFICANCE_BY_SUBGROUP_SQL = f"""WITH {STUDY_CTES},
banded AS (
    SELECT *, CASE WHEN age BETWEEN 1 AND 64 THEN 'under_65'
        WHEN age BETWEEN 65 AND 120 THEN '65_plus' ELSE 'unknown' END AS age_band
    FROM compared
),
{mann_whitney("banded", "sex, age_band, population")}
SELECT {COLUMNS_WITHOUT_MEDIANS} FROM tests"""

SIGNIFICANCE_PER_SUBJECT_SQL = f"""WITH {STUDY_CTES},
typical AS (
    SELECT subject, response, population, {median_expr("percentage")} AS percentage
    FROM compared GROUP BY ALL
),
{mann_whitney("typical", "population")}
FROM tests"""

PROJECT_STRATIFIED_TEST_SQL = f"""WITH {STUDY_CTES},
{mann_whitney("compared", "project, population")},
pooled AS (
    SELECT population, count(*) AS n_projects, sum(n)::BIGINT AS n_samples,
        if(bool_and(all_equal), 0, sum((u - n1 * n2 / 2) / (n + 1))
            / sqrt(sum(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))) / pow(n + 1, 2)))) AS z
    FROM statistics WHERE few > 0 GROUP BY ALL
)
SELECT *, {zero_if_tiny(erfc("(abs(z) / sqrt(2))"))} AS p_value FROM pooled"""

TREATMENT_RANK_TEST_SQL = f"""WITH {STUDY_CTES},
ranked AS (
    SELECT condition, population, treatment, {mid_rank("condition, population", "percentage")} AS r,
        count(*) OVER (PARTITION BY condition, population, percentage)::DOUBLE AS tied
    FROM linked WHERE sample_type = 'PBMC' AND t > 0 AND total_count > 0
),
arms AS (
    SELECT condition, population, treatment, count(*) AS size, avg(r) AS mean_rank,
        sum(tied * tied - 1) AS ties, sum(count(*)) OVER (PARTITION BY condition, population) AS n
    FROM ranked GROUP BY condition, population, treatment
),
tests AS (
    SELECT condition, population, count(*) AS n_treatments, n::BIGINT AS n_samples,
        coalesce(12 / (n * (n + 1)) * sum(size * pow(mean_rank - (n + 1) / 2, 2))
            / nullif(1 - sum(ties) / (pow(n, 3) - n), 0), 0) AS h
    FROM arms GROUP BY condition, population, n HAVING count(*) > 1
),
tails AS (
    SELECT *, if(h = 0, 1, if(n_treatments % 2 = 0, {erfc("sqrt(h / 2)")}, 0)
        + coalesce(list_sum(list_transform(range(n_treatments - 3, -1, -2),
            lambda j: exp(j / 2 * ln(h / 2) - h / 2 - lgamma(j / 2 + 1)))), 0)) AS p_value
    FROM tests
)
SELECT * REPLACE ({zero_if_tiny("p_value")} AS p_value) FROM tails"""
