"""DuckDB reference queries for the baseline tables."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import IN_COHORT, STUDY_CTES

BASELINE_CTES = f"""
    day_zero AS (
        SELECT project, subject, response, sex, l.sample, time_from_treatment_start, sample_type,
            condition, treatment, max(count) FILTER (population = 'b_cell') AS b_cell
        FROM linked l WHERE t = 0 GROUP BY ALL
    ),
    baseline AS (FROM day_zero WHERE {IN_COHORT}),
    breakdowns AS (
        SELECT 'samples_per_project' AS section, project AS label, count(*) AS n
        FROM baseline GROUP BY ALL
        UNION ALL
        SELECT 'subjects_by_response', response, count(DISTINCT subject)
        FROM baseline WHERE response IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'subjects_by_sex', sex, count(DISTINCT subject) FROM baseline GROUP BY ALL
    ),
    male_responders AS (
        SELECT n, hundredths // n + CASE WHEN 2 * (hundredths % n) = n THEN hundredths // n % 2
            ELSE (2 * (hundredths % n) > n)::INT END AS cents,
            coalesce(printf('%d.%02d', cents::BIGINT // 100, cents::BIGINT % 100), 'N/A') AS shown
        FROM (SELECT count(b_cell) AS n, 100 * sum(b_cell) AS hundredths
            FROM baseline WHERE sex = 'M' AND response = 'yes')
    )"""

BASELINE_SAMPLES_SQL = f"WITH {STUDY_CTES}, {BASELINE_CTES} FROM baseline"

BASELINE_SUMMARY_SQL = f"""WITH {STUDY_CTES}, {BASELINE_CTES}
SELECT *, NULL::DOUBLE AS mean_b_cell FROM breakdowns
UNION ALL
SELECT 'male_responders', 'b_cell', n, cents / 100 FROM male_responders"""

BASELINE_CUBE_SQL = f"""WITH {STUDY_CTES}, {BASELINE_CTES}
SELECT condition, treatment, sample_type, grouping(project, sex, response)::INT AS rolled_up,
    project, sex, response, count(*) AS n_samples, count(DISTINCT subject) AS n_subjects,
    avg(b_cell) AS mean_b_cell
FROM day_zero GROUP BY condition, treatment, sample_type, CUBE (project, sex, response)"""
