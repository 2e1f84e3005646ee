"""DuckDB SQL reference queries for the end-to-end analysis jobs."""

from __future__ import annotations

from cellcohort.operators.rank_tests_sql import mann_whitney
from cellcohort.plans.baseline_sql import BASELINE_CTES
from cellcohort.plans.cohorts_sql import STUDY_CTES
from cellcohort.plans.comparison_sql import POOLED_TEST_CTES
from cellcohort.plans.dashboard_sql import HEADLINE_SUBQUERY
from cellcohort.plans.loading_sql import SHEET_CTES

HEADLINE_FINDINGS_SQL = f"""WITH {STUDY_CTES}, {POOLED_TEST_CTES}, {BASELINE_CTES}
SELECT {HEADLINE_SUBQUERY} AS significant_populations, shown AS avg_b_cell FROM male_responders"""

SHEET_SIGNIFICANCE_SQL = f"""WITH {SHEET_CTES},
projects AS (SELECT DISTINCT project_id FROM kept),
subjects AS (FROM new_subjects),
samples AS (FROM new_samples),
cell_counts AS (FROM new_counts),
{STUDY_CTES}, {POOLED_TEST_CTES}
SELECT population, n_responders, n_nonresponders, mannwhitney_u, p_value FROM tests"""

PLAN_FINDINGS_SQL = f"""WITH {STUDY_CTES},
plans(plan, condition, treatment, sample_type, alpha, baseline_day, its_sex, its_response) AS (
    VALUES ('primary', 'melanoma', 'miraclib', 'PBMC', 0.05, 0, 'M', 'yes'),
        ('secondary', 'renal cancer', 'miraclib', 'PBMC', 0.001, 7, 'F', 'no')
),
planned AS (
    SELECT *, t = baseline_day AND sex = its_sex AND response = its_response AS in_subgroup
    FROM linked JOIN plans USING (condition, treatment, sample_type)
),
arms AS (FROM planned WHERE response IS NOT NULL AND total_count > 0),
{mann_whitney("arms", "plan, population", family="plan")}
SELECT plan, population, p_value_fdr_bh, coalesce(p_value_fdr_bh <= alpha, false) AS significant,
    count(*) FILTER (in_subgroup) AS n_subgroup, avg(count) FILTER (in_subgroup) AS mean_count
FROM planned LEFT JOIN tests USING (plan, population) GROUP BY ALL"""
