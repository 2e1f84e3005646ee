"""DuckDB SQL reference queries for the longitudinal analyses."""

from __future__ import annotations

from cellcohort.operators.rank_tests_sql import (
    erfc,
    mann_whitney,
    mid_rank,
    zero_if_tiny,
)
from cellcohort.plans.cohorts_sql import STUDY_CTES, median_expr
from cellcohort.plans.comparison_sql import COLUMNS_WITHOUT_MEDIANS

CHANGE_CTES = f"""
    phases AS (
        SELECT subject, response, population, sign(t) AS phase, {median_expr("percentage")} AS typical
        FROM compared GROUP BY ALL
    ),
    changes AS (
        SELECT subject, response, population, later.typical - earlier.typical AS change
        FROM phases earlier JOIN phases later USING (subject, response, population)
        WHERE earlier.phase = 0 AND later.phase = 1
    )"""

CHANGE_FROM_BASELINE_SQL = f"""WITH {STUDY_CTES},
baselines AS (
    SELECT subject, sample_type, population, avg(percentage) AS baseline_pct
    FROM measured WHERE t = 0 GROUP BY ALL
)
SELECT m.sample, population, subject, time_from_treatment_start, percentage, baseline_pct,
    percentage - baseline_pct AS change_pct,
    if(percentage > 0 AND baseline_pct > 0, log2(percentage / baseline_pct), NULL) AS log2_fold
FROM measured m LEFT JOIN baselines USING (subject, sample_type, population)
WHERE t > 0 AND total_count > 0"""

SUBJECT_TRENDS_SQL = f"""WITH {STUDY_CTES}
SELECT subject, sample_type, population, count(*) AS n, regr_slope(percentage, t) AS slope,
    regr_intercept(percentage, t) AS intercept, max(t) AS last_time
FROM measured WHERE t >= 0 AND total_count > 0 GROUP BY ALL HAVING count(DISTINCT t) > 1"""

CHANGE_SIGNIFICANCE_SQL = f"""WITH {STUDY_CTES}, {CHANGE_CTES},
{mann_whitney("changes", "population", value="change")}
SELECT {COLUMNS_WITHOUT_MEDIANS} FROM tests WHERE n_responders > 0 AND n_nonresponders > 0"""

PAIRED_CHANGE_TEST_SQL = f"""WITH {STUDY_CTES}, {CHANGE_CTES},
ranked AS (
    SELECT *, {mid_rank("population, response", "abs(change)")} AS r,
        count(*) OVER (PARTITION BY population, response, abs(change)) AS tied
    FROM changes WHERE change <> 0
),
sums AS (
    SELECT population, response, count(*) AS n, median(change) AS median_change,
        sum(if(change > 0, r, 0)) AS w_plus, sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY ALL
)
SELECT * EXCLUDE (ties, x), {zero_if_tiny(erfc("x"))} AS p_value
FROM (SELECT *, abs(w_plus - n * (n + 1) / 4)
        / sqrt(n * (n + 1) * (2 * n + 1) / 12 - ties / 24) AS x
    FROM sums)"""
