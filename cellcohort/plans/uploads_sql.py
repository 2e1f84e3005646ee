"""DuckDB SQL equivalents of the jobs that validate, read and load uploaded files."""

from __future__ import annotations

from cellcohort.model import NUMERIC_FIELDS, POPULATIONS, SHEET_FIELDS
from cellcohort.plans.loading_sql import FIELDS, VIOLATED_RULE_EXPR, number, present

REQUIRED_COLUMNS_LITERAL = str(list(SHEET_FIELDS))
BOUND_FIELDS = ", ".join(
    f"cells[list_position(header, '{f}')] AS \"{f}\"" for f in SHEET_FIELDS
)
TYPED_FIELDS = ", ".join(
    f'{(number if f in NUMERIC_FIELDS else present)("r." + f)} AS "{f}"'
    for f in SHEET_FIELDS
)

FILE_CTES = rf"""
    texts AS (
        SELECT file_id,
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+')
                AS lines
        FROM sheet_files
    ),
    lines AS (
        SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
        FROM texts
    ),
    parsed AS (
        SELECT file_id, record_no, list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)) AS cells
        FROM lines
    ),
    headers AS (
        SELECT file_id, coalesce(cells, []) AS header, list_has_all(header, {REQUIRED_COLUMNS_LITERAL}) AS accepted
        FROM sheet_files LEFT JOIN (FROM parsed WHERE record_no = 0) USING (file_id)
    ),
    records AS (
        SELECT file_id, record_no, {BOUND_FIELDS}
        FROM parsed JOIN headers USING (file_id) WHERE accepted AND record_no > 0
    ),
    typed AS (SELECT file_id, record_no, {TYPED_FIELDS} FROM records r)"""

FILE_HEADERS_SQL = f"""WITH {FILE_CTES}
SELECT file_id, accepted,
    coalesce(array_to_string(list_sort(
        list_filter({REQUIRED_COLUMNS_LITERAL}, lambda name: NOT list_contains(header, name))), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(
        list_filter(header, lambda name: NOT list_contains({REQUIRED_COLUMNS_LITERAL}, name)))), ','), '')
        AS extra_columns
FROM headers"""

FILE_RECORDS_SQL = f"WITH {FILE_CTES} FROM typed"

FILE_STATUS_SQL = f"""WITH {FILE_CTES},
faulty AS (
    SELECT file_id
    FROM (SELECT *, record_no = min(record_no) OVER (PARTITION BY file_id, subject) AS is_first
        FROM records) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({FIELDS}))
    WHERE {VIOLATED_RULE_EXPR} IS NOT NULL
        AND (is_first OR column_name NOT IN ('condition', 'age', 'sex', 'treatment', 'response'))
    UNION
    SELECT file_id FROM records r GROUP BY file_id, r.sample HAVING count(*) > 1
),
statuses AS (
    SELECT file_id, CASE WHEN NOT accepted THEN 'missing_columns'
        WHEN file_id IN (FROM faulty) THEN 'invalid' ELSE 'loaded' END AS status
    FROM headers
),
contents AS (
    SELECT file_id, count(DISTINCT project) AS n_projects, count(DISTINCT subject) AS n_subjects,
        count(DISTINCT t.sample) AS n_samples,
        coalesce(sum({" + ".join(POPULATIONS)}), 0)::BIGINT AS total_count
    FROM statuses LEFT JOIN typed t USING (file_id) WHERE status = 'loaded' GROUP BY ALL
)
FROM statuses LEFT JOIN contents USING (file_id)"""
