"""DuckDB SQL reference queries for the sheet data quality checks."""

from __future__ import annotations

from cellcohort.plans.loading_sql import FIELDS, SHEET_CTES, number

FIELD_VIOLATIONS_SQL = f"WITH {SHEET_CTES} FROM fields WHERE rule IS NOT NULL"

REPEATED_SAMPLES_SQL = f"""WITH {SHEET_CTES}
SELECT s.sample, count(*) AS n_rows, count(DISTINCT [{FIELDS}]) AS n_versions,
    count(DISTINCT subject) AS n_subjects, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM sheet s WHERE s.sample IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

SUBJECT_CONFLICTS_SQL = f"""WITH {SHEET_CTES},
claims AS (
    SELECT subject, attribute, value,
        first_value(value) OVER (PARTITION BY subject, attribute ORDER BY row_id) AS kept_value
    FROM (SELECT * REPLACE (coalesce({number("age")}::VARCHAR, age) AS age) FROM sheet)
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (project, condition, age, sex, treatment, response))
    WHERE subject IS NOT NULL
)
SELECT subject, attribute, kept_value, count(DISTINCT [value]) AS n_values, count(*) AS n_rows,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS n_disagreeing
FROM claims GROUP BY ALL HAVING n_values > 1"""

LINKED_SUBJECTS_SQL = f"""WITH RECURSIVE {SHEET_CTES},
links AS (
    SELECT DISTINCT a.subject, b.subject AS other
    FROM sheet a JOIN sheet b ON a.sample = b.sample AND a.subject <> b.subject
),
reach AS (
    SELECT subject, subject AS member FROM links
    UNION
    SELECT reach.subject, other FROM reach JOIN links ON links.subject = member
)
SELECT subject, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
