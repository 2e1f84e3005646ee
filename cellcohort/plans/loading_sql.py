"""DuckDB SQL queries for loading and exporting a sheet."""

from __future__ import annotations

from cellcohort.model import POPULATIONS, SHEET_FIELDS
from cellcohort.plans.cohorts_sql import POPULATION_LITERALS, STUDY_CTES

FIELDS = ", ".join(f'"{field}"' for field in SHEET_FIELDS)
COUNT_FIELDS = ", ".join(POPULATIONS)
NUMERIC_FIELD_LITERALS = f"'age', 'time_from_treatment_start', {POPULATION_LITERALS}"


def present(text: str) -> str:
    return f"if({text} IN ('', 'NA', 'N/A', 'NaN', 'null', 'None'), NULL, {text})"


def number(text: str) -> str:
    pattern = r"-?[0-9]{1,12}(\.0+)?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)::BIGINT"


VIOLATED_RULE_EXPR = f"""CASE
    WHEN {present("value")} IS NULL THEN if(column_name = 'response', NULL, 'not_null')
    WHEN column_name IN ({NUMERIC_FIELD_LITERALS}) AND {number("value")} IS NULL THEN 'integer'
    WHEN column_name = 'sex' AND value NOT IN ('M', 'F') THEN 'domain'
    WHEN column_name = 'response' AND value NOT IN ('yes', 'no') THEN 'domain'
    WHEN column_name IN ({POPULATION_LITERALS}) AND {number("value")} < 0 THEN 'non_negative'
END"""

PRESENT_FIELDS = ", ".join(
    f'{present("r." + field)} AS "{field}"' for field in SHEET_FIELDS
)

SHEET_CTES = f"""
    sheet AS (SELECT row_id, received_at, {PRESENT_FIELDS} FROM sheet_rows r),
    fields AS (
        SELECT row_id, column_name, {VIOLATED_RULE_EXPR} AS rule, value
        FROM sheet_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN ({FIELDS}))
    ),
    kept AS (
        SELECT row_id, project AS project_id, subject AS subject_id, condition,
            {number("age")} AS age, sex, treatment, response, s.sample AS sample_id, sample_type,
            {number("time_from_treatment_start")} AS time_from_treatment_start,
            {", ".join(f"{number(p)} AS {p}" for p in POPULATIONS)}
        FROM sheet s
        WHERE row_id NOT IN (SELECT row_id FROM fields WHERE rule IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY s.sample ORDER BY row_id) = 1
    ),
    new_subjects AS (
        SELECT subject_id, project_id, condition, age, sex, treatment, response FROM kept
        QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id) = 1
    ),
    new_samples AS (SELECT sample_id, subject_id, sample_type, time_from_treatment_start FROM kept),
    new_counts AS (
        SELECT sample_id, population, count
        FROM kept UNPIVOT (count FOR population IN ({COUNT_FIELDS}))
    )"""

LOADED_STUDY_SQL = f"""WITH {SHEET_CTES}
FROM new_counts JOIN new_samples USING (sample_id) JOIN new_subjects USING (subject_id)"""

CONSTRAINT_VIOLATIONS_SQL = f"""WITH {SHEET_CTES},
found AS (
    SELECT 'subject' AS table_name, rule, column_name FROM fields
    WHERE row_id IN (SELECT min(row_id) FROM sheet GROUP BY subject) AND column_name
        IN ('subject', 'project', 'condition', 'age', 'sex', 'treatment', 'response')
    UNION ALL
    SELECT 'sample', rule, column_name FROM fields
    WHERE row_id IN (SELECT min(row_id) FROM sheet s GROUP BY s.sample)
        AND column_name IN ('sample', 'subject', 'sample_type', 'time_from_treatment_start')
    UNION ALL
    SELECT 'cell_count', rule, 'count' FROM fields WHERE column_name IN ({POPULATION_LITERALS})
    UNION ALL
    SELECT 'cell_count', unnest(repeat([rule], 5)), 'sample' FROM fields
    WHERE column_name = 'sample'
    UNION ALL
    SELECT 'cell_count', unnest(repeat(['primary_key'], 5)), 'sample' FROM sheet s
    WHERE s.sample IS NOT NULL AND row_id NOT IN (SELECT min(row_id) FROM sheet f GROUP BY f.sample)
)
SELECT *, count(*) AS n_violations FROM found WHERE rule IS NOT NULL GROUP BY ALL"""

WIDE_SHEET_SQL = f"""WITH {STUDY_CTES}
SELECT project, subject, condition, age, sex, treatment, response, l.sample, sample_type,
    time_from_treatment_start,
    {", ".join(f"max(count) FILTER (population = '{p}') AS {p}" for p in POPULATIONS)}
FROM linked l GROUP BY ALL"""
