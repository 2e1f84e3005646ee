"""Subqueries that the plain DuckDB statements of the jobs share.

Each ``*_sql`` module states what its neighbour computes as directly as SQL allows, with no thought
for scale. The tests compare the two.
"""

from __future__ import annotations

POPULATION_LITERALS = "'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'"
IN_COHORT = "condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'"
ROUNDED_PERCENTAGE = """if(total_count = 0, NULL,
    ((count::HUGEINT * 2000000 + total_count) // (2::HUGEINT * total_count))::DOUBLE / 10000)"""


def median_expr(value: str) -> str:
    """A median that is exactly (a + b) / 2 for even sets, so that equal medians tie."""
    return f"(quantile_disc({value}, 0.5) - quantile_disc(-{value}, 0.5)) / 2"


STUDY_CTES = f"""
    frequencies AS (
        SELECT sample_id AS sample, population, count,
            sum(count) OVER (PARTITION BY sample_id)::BIGINT AS total_count,
            count(*) OVER (PARTITION BY sample_id) AS n_populations,
            count::DOUBLE * 100 / nullif(total_count, 0) AS percentage
        FROM cell_counts
    ),
    measured AS (
        SELECT f.*, subject_id AS subject, sample_type, time_from_treatment_start,
            time_from_treatment_start AS t
        FROM frequencies f JOIN samples ON sample_id = f.sample
    ),
    linked AS (
        SELECT m.*, project_id AS project, condition, age, sex, treatment, response
        FROM measured m JOIN subjects ON subject_id = subject JOIN projects USING (project_id)
    ),
    assessed AS (FROM linked WHERE response IS NOT NULL AND total_count > 0),
    compared AS (FROM assessed WHERE {IN_COHORT})"""
