"""DuckDB reference queries for the sheet streams' final output after all rows arrive."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import IN_COHORT
from cellcohort.plans.loading_sql import SHEET_CTES, number

LOADED_SUBJECTS_SQL = f"""WITH {SHEET_CTES}
SELECT s.*, count(DISTINCT sample_id) AS n_samples, sum(count)::BIGINT AS total_count
FROM new_subjects s JOIN new_samples USING (subject_id) JOIN new_counts USING (sample_id)
GROUP BY ALL"""

BASELINE_COUNTS_SQL = f"""WITH {SHEET_CTES}
SELECT project, count(DISTINCT s.sample) AS n_samples, count(DISTINCT subject) AS n_subjects,
    count(DISTINCT subject) FILTER (response = 'yes') AS n_responders,
    count(DISTINCT subject) FILTER (response = 'no') AS n_nonresponders,
    count(DISTINCT subject) FILTER (sex = 'M') AS n_male,
    count(DISTINCT subject) FILTER (sex = 'F') AS n_female
FROM sheet s
WHERE {IN_COHORT} AND {number("time_from_treatment_start")} = 0
    AND project IS NOT NULL AND subject IS NOT NULL AND s.sample IS NOT NULL
GROUP BY ALL"""
