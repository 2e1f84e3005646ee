"""DuckDB SQL equivalents of the visit time course and missed visit reports."""

from __future__ import annotations

from cellcohort.plans.boxes_sql import LINEAR_QUARTILES
from cellcohort.plans.cohorts_sql import STUDY_CTES

VISIT_TIME_COURSE_SQL = f"""WITH {STUDY_CTES},
chosen AS (
    SELECT visit_name, population, response, percentage
    FROM compared c JOIN visit_windows ON project_id = project AND t BETWEEN first_day AND last_day
    QUALIFY rank() OVER (
        PARTITION BY subject, visit_name ORDER BY abs(t - target_day), t, c.sample) = 1
)
SELECT visit_name, population, response, count(*) AS n, {LINEAR_QUARTILES}
FROM chosen GROUP BY ALL"""

MISSED_VISITS_SQL = """
WITH blood AS (
    SELECT subject_id AS donor, time_from_treatment_start AS t
    FROM samples WHERE sample_type = 'PBMC'
)
SELECT subject_id AS subject, visit_name, project_id AS project, target_day,
    CASE WHEN NOT EXISTS (FROM blood WHERE donor = subject_id) THEN 'never_sampled'
        WHEN EXISTS (FROM blood WHERE donor = subject_id AND t > last_day) THEN 'gap'
        ELSE 'dropout' END AS kind
FROM subjects JOIN visit_windows USING (project_id)
WHERE NOT EXISTS (FROM blood WHERE donor = subject_id AND t BETWEEN first_day AND last_day)"""
