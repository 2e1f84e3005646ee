"""DuckDB reference queries for a study's descriptive statistics."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import STUDY_CTES
from cellcohort.plans.loading_sql import SHEET_CTES

COHORT_CATALOG_SQL = f"""WITH {STUDY_CTES}
SELECT condition, treatment, sample_type, count(DISTINCT project) AS n_projects,
    count(DISTINCT subject) AS n_subjects, count(*) AS n_samples,
    count(DISTINCT subject) FILTER (response = 'yes') AS n_responders,
    avg(total_count) AS mean_total_count, min(t) AS first_time, max(t) AS last_time
FROM (SELECT DISTINCT * EXCLUDE (population, count, percentage) FROM linked) GROUP BY ALL"""

COHORT_ATTRITION_SQL = """
WITH judged AS (
    SELECT subject_id, [
        true,
        project_id IN (SELECT project_id FROM projects),
        sample_id IN (SELECT sample_id FROM cell_counts),
        condition = 'melanoma', treatment = 'miraclib', sample_type = 'PBMC',
        response IN ('yes', 'no'), time_from_treatment_start = 0] AS passes
    FROM samples LEFT JOIN subjects USING (subject_id)
),
reached AS (
    SELECT subject_id, unnest(list_filter(range(1, 9),
        lambda i: len(list_filter(passes[1:i], lambda ok: ok)) = i)) AS step
    FROM judged
),
steps AS (
    SELECT unnest(range(1, 9))::INT AS step, unnest(['all', 'linked', 'counted', 'condition',
        'treatment', 'sample_type', 'response', 'baseline']) AS criterion
)
SELECT steps.step, criterion, count(subject_id) AS n_samples,
    count(DISTINCT subject_id) AS n_subjects
FROM steps LEFT JOIN reached ON reached.step = steps.step GROUP BY ALL"""

BASELINE_CHARACTERISTICS_SQL = """
SELECT condition, treatment, coalesce(response, 'unknown') AS response, count(*) AS n_subjects,
    count(DISTINCT project_id) AS n_projects, count(*) FILTER (sex = 'M') AS n_male,
    count(known_age) AS n_with_age, avg(known_age) AS age_mean, stddev_samp(known_age) AS age_sd,
    median(known_age)::DOUBLE AS age_median
FROM (SELECT *, if(age BETWEEN 1 AND 120, age, NULL) AS known_age FROM subjects)
JOIN projects USING (project_id)
WHERE subject_id IN (
    SELECT subject_id FROM samples WHERE sample_type = 'PBMC' AND time_from_treatment_start = 0)
GROUP BY ALL"""

RESPONSE_RATES_SQL = """
WITH tallies AS (
    SELECT condition, treatment, coalesce(sex, 'all') AS sex, count(*) AS n_subjects,
        count(response) AS n_assessed, count(*) FILTER (response = 'yes') AS n_responders
    FROM subjects s JOIN projects USING (project_id) GROUP BY condition, treatment, ROLLUP (s.sex)
),
wilson AS (
    SELECT *, nullif(n_assessed, 0) AS n, n_responders / n AS rate, 1.96::DOUBLE AS z,
        (rate + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM tallies
)
SELECT * EXCLUDE (n, z, centre, reach),
    if(rate = 0, 0, centre - reach) AS ci_low, if(rate = 1, 1, centre + reach) AS ci_high
FROM wilson"""

EXACT_ENROLMENT_SQL = f"""WITH {SHEET_CTES},
delivered AS (
    SELECT project, received_at::DATE AS day,
        row_number() OVER (PARTITION BY project, subject ORDER BY received_at) = 1 AS new_subject,
        row_number() OVER (PARTITION BY project, s.sample ORDER BY received_at) = 1 AS new_sample
    FROM sheet s WHERE project IS NOT NULL AND subject IS NOT NULL AND s.sample IS NOT NULL
)
SELECT project, day, count(*) AS n_rows,
    sum(count(*) FILTER (new_subject)) OVER so_far::BIGINT AS subjects_so_far,
    sum(count(*) FILTER (new_sample)) OVER so_far::BIGINT AS samples_so_far
FROM delivered GROUP BY project, day WINDOW so_far AS (PARTITION BY project ORDER BY day)"""
