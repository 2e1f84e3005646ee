"""DuckDB reference queries for control charts and batch correction."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import STUDY_CTES

BATCHED_CTES = """
    batched AS (
        SELECT m.*, batch_id FROM measured m LEFT JOIN sample_batches ON sample_id = m.sample
        WHERE total_count > 0
    ),
    controls AS (FROM batched WHERE subject = 'PT-CONTROL'),
    per_batch AS (
        SELECT batch_id, population, avg(percentage) AS control_pct FROM controls GROUP BY ALL
    )"""

CONTROL_DRIFT_SQL = f"""WITH {STUDY_CTES}, {BATCHED_CTES}
SELECT batch_id, population, site, control_pct, count(*) OVER recent AS n_history,
    if(n_history >= 5 AND stddev_samp(control_pct) OVER recent >= 1e-9,
        (control_pct - avg(control_pct) OVER recent) / stddev_samp(control_pct) OVER recent,
        NULL) AS z,
    coalesce(abs(z) > 3, false) AS out_of_control
FROM per_batch JOIN assay_batches USING (batch_id) WHERE site IS NOT NULL AND run_at IS NOT NULL
WINDOW recent AS (
    PARTITION BY site, population ORDER BY run_at, batch_id
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""

BATCH_ADJUSTED_FREQUENCIES_SQL = f"""WITH {STUDY_CTES}, {BATCHED_CTES},
overall AS (SELECT population, avg(percentage) AS overall_pct FROM controls GROUP BY ALL),
weighted AS (
    SELECT *, if(overall_pct > 0 AND control_pct > 0, overall_pct / control_pct, 1) AS factor
    FROM batched LEFT JOIN overall USING (population)
    LEFT JOIN per_batch USING (batch_id, population)
)
SELECT w.sample, population, percentage, factor,
    100 * (count * factor) / sum(count * factor) OVER (PARTITION BY w.sample) AS adjusted_pct
FROM weighted w"""
