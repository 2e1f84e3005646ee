"""DuckDB SQL equivalents of the constraint and data quality checks for a stored study."""

from __future__ import annotations

from cellcohort.plans.cohorts_sql import POPULATION_LITERALS, STUDY_CTES

ORPHAN_ROWS_SQL = """
SELECT 'subjects' AS table_name, subject_id AS row_key, project_id AS parent_id
FROM subjects WHERE project_id NOT IN (SELECT project_id FROM projects)
UNION ALL
SELECT 'samples', sample_id, subject_id
FROM samples WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
UNION ALL
SELECT 'cell_counts', sample_id || ':' || population, sample_id
FROM cell_counts WHERE sample_id NOT IN (SELECT sample_id FROM samples)"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, 'not_null' AS rule, column_name, n_violations
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})
    UNPIVOT (n_violations FOR column_name IN (COLUMNS(*))) WHERE column_name <> 'response'"""
    for table in ("projects", "subjects", "samples", "cell_counts")
)

STORED_CONSTRAINTS_SQL = f"""{NULL_COUNTS_SQL}
UNION ALL SELECT 'subjects', 'domain', 'sex', count(*) FROM subjects WHERE sex NOT IN ('M', 'F')
UNION ALL SELECT 'subjects', 'domain', 'response', count(*)
    FROM subjects WHERE response NOT IN ('yes', 'no')
UNION ALL SELECT 'cell_counts', 'domain', 'population', count(*)
    FROM cell_counts WHERE population NOT IN ({POPULATION_LITERALS})
UNION ALL SELECT 'cell_counts', 'non_negative', 'count', count(*) FROM cell_counts WHERE count < 0
UNION ALL SELECT 'projects', 'primary_key', 'project_id', count(*) - count(DISTINCT [project_id])
    FROM projects
UNION ALL SELECT 'subjects', 'primary_key', 'subject_id', count(*) - count(DISTINCT [subject_id])
    FROM subjects
UNION ALL SELECT 'samples', 'primary_key', 'sample_id', count(*) - count(DISTINCT [sample_id])
    FROM samples
UNION ALL SELECT 'cell_counts', 'primary_key', 'sample_id,population',
    count(*) - count(DISTINCT [sample_id, population]) FROM cell_counts
UNION ALL SELECT 'subjects', 'foreign_key', 'project_id', count(*)
    FROM subjects ANTI JOIN projects USING (project_id)
UNION ALL SELECT 'samples', 'foreign_key', 'subject_id', count(*)
    FROM samples ANTI JOIN subjects USING (subject_id)
UNION ALL SELECT 'cell_counts', 'foreign_key', 'sample_id', count(*)
    FROM cell_counts ANTI JOIN samples USING (sample_id)"""

LABEL_VARIANTS_SQL = """
WITH spellings AS (
    SELECT 'condition' AS column_name, condition AS spelling, count(*) AS n_rows
    FROM subjects GROUP BY ALL
    UNION ALL SELECT 'treatment', treatment, count(*) FROM subjects GROUP BY ALL
    UNION ALL SELECT 'sample_type', sample_type, count(*) FROM samples GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (alike ORDER BY n_rows DESC, spelling) AS usual_spelling
FROM spellings
WINDOW alike AS (PARTITION BY column_name, lower(trim(spelling, ' ' || chr(160))))
QUALIFY count(*) OVER alike > 1"""

SAMPLE_QUALITY_SQL = """
SELECT sample_id AS sample, subject_id AS subject, count(population) AS n_populations,
    sum(count)::BIGINT AS total_count,
    CASE WHEN n_populations = 0 THEN 'no_counts' WHEN n_populations < 5 THEN 'incomplete'
        WHEN total_count = 0 THEN 'zero_total' WHEN total_count < 1000 THEN 'low_total'
        ELSE 'ok' END AS status
FROM samples LEFT JOIN cell_counts USING (sample_id) GROUP BY sample_id, subject_id"""

COPIED_PROFILES_SQL = """
WITH profiles AS (
    SELECT sample_id, list(count ORDER BY population) AS counts, sum(count)::BIGINT AS total_count
    FROM cell_counts GROUP BY ALL HAVING count(*) = 5 AND total_count > 0
)
SELECT sample_id AS sample, min(sample_id) OVER alike AS first_sample,
    count(*) OVER alike AS n_samples, count(DISTINCT subject_id) OVER alike AS n_subjects,
    total_count
FROM profiles LEFT JOIN samples USING (sample_id)
WINDOW alike AS (PARTITION BY counts) QUALIFY n_samples > 1"""

REPLICATE_AGREEMENT_SQL = f"""WITH {STUDY_CTES}
SELECT subject, sample_type, time_from_treatment_start, population, count(*) AS n,
    avg(percentage) AS mean_pct, stddev_samp(percentage) AS sd_pct,
    100 * stddev_samp(percentage) / nullif(avg(percentage), 0) AS cv_pct
FROM measured WHERE total_count > 0 GROUP BY ALL HAVING n > 1"""
