"""DuckDB SQL equivalents of the sheet merge and recount jobs."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import (
    POPULATION_LITERALS,
    ROUNDED_PERCENTAGE,
    STUDY_CTES,
)
from cellcohort.plans.loading_sql import SHEET_CTES

IS_USABLE = f"""coalesce(
    sample_id IS NOT NULL AND measured_at IS NOT NULL AND population IN ({POPULATION_LITERALS}) AND count >= 0,
    false)"""
READINGS_CTES = f"""
    winners AS (
        SELECT sample_id, population, count FROM count_readings WHERE {IS_USABLE}
        QUALIFY row_number() OVER (
            PARTITION BY sample_id, population ORDER BY measured_at DESC, reading_id DESC) = 1
    ),
    upserted AS (
        SELECT sample_id, population, coalesce(w.count, c.count) AS count,
            c.count AS previous_count,
            CASE WHEN c.count IS NULL THEN 'inserted' WHEN w.count <> c.count THEN 'updated'
                ELSE 'unchanged' END AS action
        FROM cell_counts c
        FULL JOIN (FROM winners SEMI JOIN samples USING (sample_id)) w USING (sample_id, population)
    )"""


def _sample_values_sql(samples_table: str, counts_table: str) -> str:
    return f"""
        SELECT sample_id, unnest(['subject', 'sample_type', 'time_from_treatment_start']) AS field,
            unnest([subject_id, sample_type, time_from_treatment_start::VARCHAR]) AS value
        FROM {samples_table}
        UNION ALL SELECT sample_id, population, count::VARCHAR FROM {counts_table}"""


RELOAD_DIFF_SQL = f"""WITH {SHEET_CTES}
SELECT sample_id AS sample, field, was.value AS stored_value, becomes.value AS sheet_value
FROM ({_sample_values_sql("new_samples", "new_counts")}) becomes
LEFT JOIN ({_sample_values_sql("samples", "cell_counts")}) was USING (sample_id, field)
WHERE sample_id IN (SELECT sample_id FROM samples) AND was.value IS DISTINCT FROM becomes.value"""

MERGED_STUDY_SQL = f"""WITH {SHEET_CTES},
all_samples AS (
    SELECT *, if(sample_id IN (SELECT sample_id FROM samples), 'replaced', 'inserted') AS action
    FROM new_samples
    UNION ALL SELECT *, 'kept' FROM samples ANTI JOIN new_samples USING (sample_id)
),
all_subjects AS (FROM subjects UNION ALL FROM new_subjects ANTI JOIN subjects USING (subject_id)),
totals AS (
    SELECT sample_id, sum(count)::BIGINT AS total_count
    FROM (FROM new_counts UNION ALL FROM cell_counts ANTI JOIN new_samples USING (sample_id))
    GROUP BY ALL
)
SELECT sample_id, subject_id, sample_type, time_from_treatment_start, project_id, response,
    total_count, action
FROM all_samples LEFT JOIN all_subjects USING (subject_id) LEFT JOIN totals USING (sample_id)"""

UPSERTED_COUNTS_SQL = f"WITH {READINGS_CTES} FROM upserted"

REFRESHED_FREQUENCIES_SQL = f"""WITH {STUDY_CTES}, {READINGS_CTES},
touched AS (
    SELECT sample_id AS sample, population, count,
        sum(count) OVER (PARTITION BY sample_id)::BIGINT AS total_count
    FROM upserted QUALIFY bool_or(action <> 'unchanged') OVER (PARTITION BY sample_id)
)
FROM (SELECT *, {ROUNDED_PERCENTAGE} AS percentage FROM touched)
LEFT JOIN (SELECT f.sample, population, {ROUNDED_PERCENTAGE} AS previous_percentage FROM frequencies f)
USING ("sample", population)"""
