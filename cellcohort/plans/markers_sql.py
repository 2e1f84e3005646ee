"""DuckDB SQL reference queries for the biomarker analyses."""

from __future__ import annotations

from cellcohort.operators.rank_tests_sql import mid_rank
from cellcohort.plans.cohorts_sql import IN_COHORT, STUDY_CTES, median_expr

MARKER_AUC_SQL = f"""WITH {STUDY_CTES},
placed AS (
    SELECT population, response = 'yes' AS is_yes,
        ({mid_rank("population", "percentage")} - {mid_rank("population, response", "percentage")})
            / (count(*) OVER (PARTITION BY population)
                - count(*) OVER (PARTITION BY population, response)) AS others_below
    FROM compared WHERE t = 0 QUALIFY count(DISTINCT response) OVER (PARTITION BY population) = 2
),
areas AS (
    SELECT population, count(*) FILTER (is_yes) AS n_responders,
        count(*) FILTER (NOT is_yes) AS n_nonresponders, avg(others_below) FILTER (is_yes) AS auc,
        sqrt(var_samp(others_below) FILTER (is_yes) / n_responders
            + var_samp(others_below) FILTER (NOT is_yes) / n_nonresponders) AS se
    FROM placed GROUP BY population HAVING n_responders > 1 AND n_nonresponders > 1
)
SELECT *, greatest(0, auc - 1.96 * se) AS ci_low, least(1, auc + 1.96 * se) AS ci_high FROM areas"""

MARKER_BEST_CUTOFF_SQL = f"""WITH {STUDY_CTES},
cutoffs AS (
    SELECT DISTINCT population, percentage AS cutoff,
        count(*) FILTER (response = 'yes') OVER up_to AS yes_up_to,
        count(*) FILTER (response = 'no') OVER up_to AS no_up_to,
        count(*) FILTER (response = 'yes') OVER (PARTITION BY population) AS n1,
        count(*) FILTER (response = 'no') OVER (PARTITION BY population) AS n2
    FROM compared WHERE t = 0 WINDOW up_to AS (PARTITION BY population ORDER BY percentage)
),
calls AS (
    SELECT *, 'above' AS direction, n1 - yes_up_to AS hits, no_up_to AS rejections FROM cutoffs
    UNION ALL SELECT *, 'at_most', yes_up_to, n2 - no_up_to FROM cutoffs
)
SELECT population, cutoff, direction, hits / n1 AS sensitivity, rejections / n2 AS specificity
FROM calls WHERE n1 > 0 AND n2 > 0
QUALIFY row_number() OVER (
    PARTITION BY population ORDER BY hits * n2 + rejections * n1 DESC, cutoff, direction) = 1"""

POPULATION_CORRELATIONS_SQL = f"""WITH {STUDY_CTES},
ranked AS (
    SELECT c.sample, response, population, {mid_rank("response, population", "percentage")} AS r
    FROM compared c WHERE n_populations = 5
)
SELECT a.response, a.population AS population_a, b.population AS population_b, count(*) AS n,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS spearman
FROM ranked a JOIN ranked b ON a.sample = b.sample AND a.population < b.population GROUP BY ALL"""

HEALTHY_PERCENTILES_SQL = f"""WITH {STUDY_CTES},
healthy AS (
    SELECT subject, population, {median_expr("percentage")} AS typical
    FROM linked WHERE condition = 'healthy' AND sample_type = 'PBMC' AND total_count > 0
    GROUP BY ALL
),
placed AS (
    SELECT l.sample, population, subject, percentage, (
        SELECT 100 * sum((1 + sign(percentage - typical)) / 2) / count(*)
        FROM healthy h WHERE h.population = l.population) AS healthy_percentile
    FROM linked l WHERE {IN_COHORT} AND t = 0 AND total_count > 0
)
SELECT *, CASE WHEN healthy_percentile BETWEEN 2.5 AND 97.5 THEN 'normal'
    WHEN healthy_percentile < 2.5 THEN 'low' WHEN healthy_percentile > 97.5 THEN 'high' END AS flag
FROM placed"""
