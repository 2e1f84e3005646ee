"""DuckDB reference queries for the box plot tables."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import STUDY_CTES

FENCE_CTES = """
    fenced AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM compared JOIN quartiles USING (population, response)
    ),
    boxes AS (
        SELECT population, response, count(*) AS n, q1, median, q3,
            least(q1, min(percentage) FILTER (percentage >= low)) AS whisker_low,
            greatest(q3, max(percentage) FILTER (percentage <= high)) AS whisker_high,
            count(*) FILTER (percentage < low OR percentage > high) AS n_outliers
        FROM fenced GROUP BY population, response, q1, median, q3
    )"""
LINEAR_QUARTILES = """quantile_cont(percentage, 0.25) AS q1,
    quantile_cont(percentage, 0.5) AS median, quantile_cont(percentage, 0.75) AS q3"""
LINEAR_BOX_CTES = f"""
    quartiles AS (SELECT population, response, {LINEAR_QUARTILES} FROM compared GROUP BY ALL),
    {FENCE_CTES}"""

BOX_SUMMARY_SQL = f"WITH {STUDY_CTES}, {LINEAR_BOX_CTES} FROM boxes"

BOX_OUTLIERS_SQL = f"""WITH {STUDY_CTES}, {LINEAR_BOX_CTES}
SELECT f.sample, population, subject, response, percentage,
    if(percentage < low, 'low', 'high') AS side, if(percentage < low, low, high) AS fence
FROM fenced f WHERE percentage < low OR percentage > high"""
