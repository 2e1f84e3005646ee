"""DuckDB SQL queries for the frequency tables."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import IN_COHORT, ROUNDED_PERCENTAGE, STUDY_CTES

SAMPLE_FREQUENCIES_SQL = f"""WITH {STUDY_CTES}
SELECT f.sample, total_count, population, count, {ROUNDED_PERCENTAGE} AS percentage FROM frequencies f"""

COHORT_FREQUENCIES_SQL = f"""WITH {STUDY_CTES}
SELECT project, subject, l.sample, time_from_treatment_start, population, count, total_count,
    percentage, response
FROM linked l WHERE {IN_COHORT} AND response IS NOT NULL"""
