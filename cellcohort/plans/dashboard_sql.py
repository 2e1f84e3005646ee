"""DuckDB SQL queries for the dashboard tables."""

from __future__ import annotations

from cellcohort.plans.baseline_sql import BASELINE_CTES
from cellcohort.plans.boxes_sql import FENCE_CTES
from cellcohort.plans.cohorts_sql import IN_COHORT, STUDY_CTES
from cellcohort.plans.comparison_sql import POOLED_TEST_CTES

HEADLINE_SUBQUERY = """(
    SELECT coalesce(string_agg(population, ', ' ORDER BY p_value, population), 'None')
    FROM tests WHERE p_value_fdr_bh <= 0.05)"""


def _hazen_quantile_expr(probability: float) -> str:
    position = (
        f"least(greatest(len(sorted) * {probability}::DOUBLE + 0.5, 1), len(sorted))"
    )
    lower = f"sorted[floor({position})::BIGINT]"
    upper = f"sorted[ceil({position})::BIGINT]"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


FILTER_OPTIONS_SQL = f"""WITH {STUDY_CTES}
SELECT 'sample' AS picker, 0::BIGINT AS position, 'All' AS choice
UNION ALL
SELECT 'sample', row_number() OVER (ORDER BY sample_id), sample_id
FROM cell_counts GROUP BY sample_id
UNION ALL
SELECT 'population', row_number() OVER (ORDER BY population), population
FROM linked WHERE {IN_COHORT} AND response IS NOT NULL GROUP BY population"""

SAMPLE_VIEW_SQL = f"""WITH {STUDY_CTES}
SELECT f.sample, total_count, population, count, percentage
FROM frequencies f WHERE f.sample = (SELECT min(sample_id) FROM cell_counts)"""

BOX_POINTS_SQL = f"""WITH {STUDY_CTES},
quartiles AS (
    SELECT population, response, {_hazen_quantile_expr(0.25)} AS q1, {_hazen_quantile_expr(0.5)} AS median, {_hazen_quantile_expr(0.75)} AS q3
    FROM (SELECT population, response, list_sort(list(percentage)) AS sorted
        FROM compared GROUP BY ALL)
),
{FENCE_CTES}
SELECT project, subject, c.sample, population, count, percentage, response,
    q1, median, q3, whisker_low, whisker_high
FROM compared c JOIN boxes USING (population, response)
WHERE population IN ('b_cell', 'cd8_t_cell', 'monocyte')"""

SAVED_SIGNIFICANCE_SQL = f"""WITH {STUDY_CTES}, {POOLED_TEST_CTES}
SELECT population, row_number() OVER (ORDER BY p_value NULLS LAST, population)::INT AS position,
    p_value, coalesce(p_value_fdr_bh <= 0.05, false) AS significant, {HEADLINE_SUBQUERY} AS headline
FROM tests"""

SAVED_SUMMARY_SQL = f"""WITH {STUDY_CTES}, {BASELINE_CTES}
SELECT section, label, n::VARCHAR AS value FROM breakdowns
UNION ALL
SELECT 'metric', 'avg_b_cell', shown FROM male_responders"""
