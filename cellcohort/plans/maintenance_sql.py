"""DuckDB SQL reference queries for the data layout, cascade delete and panel extension jobs."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import ROUNDED_PERCENTAGE

LOOKUP_CONTENTS_SQL = """
SELECT table_name, condition, treatment, response, sex, sample_type, time_from_treatment_start,
    population, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
    sum(count)::BIGINT AS total_count
FROM (
    SELECT 'projects' AS table_name, project_id AS id FROM projects
    UNION ALL BY NAME SELECT 'subjects' AS table_name, subject_id AS id, * FROM subjects
    UNION ALL BY NAME SELECT 'samples' AS table_name, sample_id AS id, * FROM samples
    UNION ALL BY NAME SELECT 'cell_counts' AS table_name, sample_id AS id, * FROM cell_counts
)
GROUP BY ALL"""

REMOVED_ORPHANS_SQL = """
WITH lineage AS (
    SELECT 'projects' AS table_name, project_id AS row_key, project_id FROM projects
    UNION ALL BY NAME
    SELECT 'subjects' AS table_name, subject_id AS row_key, project_id FROM subjects
    UNION ALL BY NAME
    SELECT 'samples' AS table_name, sample_id AS row_key, subject_id, project_id
    FROM samples LEFT JOIN subjects USING (subject_id)
    UNION ALL BY NAME
    SELECT 'cell_counts' AS table_name, sample_id || ':' || population AS row_key, sample_id,
        subject_id, project_id
    FROM cell_counts LEFT JOIN samples USING (sample_id) LEFT JOIN subjects USING (subject_id)
),
causes AS (
    SELECT *, CASE
        WHEN sample_id IS NOT NULL AND sample_id NOT IN (SELECT sample_id FROM samples)
            THEN ['samples', sample_id]
        WHEN subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subjects)
            THEN ['subjects', subject_id]
        WHEN project_id NOT IN (SELECT project_id FROM projects) THEN ['projects', project_id]
    END AS cause
    FROM lineage
)
SELECT table_name, row_key, if(cause IS NULL, 'kept', 'removed') AS action,
    cause[1] AS cause_table, cause[2] AS cause_id
FROM causes"""

EXTENDED_FREQUENCIES_SQL = f"""
WITH extended AS (
    SELECT sample_id, population, count, false AS added FROM cell_counts
    UNION ALL
    SELECT sample_id, population, count, true
    FROM count_readings SEMI JOIN samples USING (sample_id)
    WHERE population IN ('dendritic_cell', 'treg') AND measured_at IS NOT NULL AND count >= 0
    QUALIFY row_number() OVER (
        PARTITION BY sample_id, population ORDER BY measured_at DESC, reading_id DESC) = 1
),
totals AS (SELECT *, sum(count) OVER (PARTITION BY sample_id)::BIGINT AS total_count FROM extended)
SELECT sample_id AS sample, population, count, total_count, {ROUNDED_PERCENTAGE} AS percentage, added
FROM totals"""
