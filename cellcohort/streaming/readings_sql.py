"""DuckDB reference queries for the reading streams' final output after all readings arrive."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import ROUNDED_PERCENTAGE
from cellcohort.plans.updates_sql import IS_USABLE, READINGS_CTES

LIVE_FREQUENCIES_SQL = f"""WITH {READINGS_CTES},
complete AS (
    SELECT sample_id AS sample, sum(count) OVER (PARTITION BY sample_id)::BIGINT AS total_count,
        population, count
    FROM winners QUALIFY count(*) OVER (PARTITION BY sample_id) = 5
)
SELECT *, {ROUNDED_PERCENTAGE} AS percentage FROM complete"""

READING_INTAKE_SQL = f"""
SELECT coalesce(site, 'unknown') AS site, measured_at::DATE AS day, count(*) AS n_readings,
    count(*) FILTER (epoch_us(received_at) - epoch_us(measured_at) > 3600000000) AS n_late,
    count(*) FILTER (NOT {IS_USABLE}) AS n_unusable
FROM (SELECT DISTINCT * FROM count_readings WHERE measured_at IS NOT NULL)
LEFT JOIN sample_batches USING (sample_id) LEFT JOIN assay_batches USING (batch_id)
GROUP BY ALL"""

RECOUNT_ALERTS_SQL = f"""
SELECT DISTINCT reading_id, sample_id, population, r.count, c.count AS stored_count,
    (r.count - c.count)::DOUBLE * 100 / nullif(c.count, 0) AS change_pct
FROM (FROM count_readings WHERE {IS_USABLE}) r JOIN cell_counts c USING (sample_id, population)
WHERE 5::HUGEINT * abs(r.count - c.count) > c.count"""
