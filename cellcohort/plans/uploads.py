"""Validate, read and load small CSV files uploaded by labs. Each file is a separate study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.fields import all_valid, cast_fields, cast_validated_fields
from cellcohort.model import (
    POPULATIONS,
    SHEET_FIELDS,
    STUDY_TABLES,
    SUBJECT_ATTRIBUTES,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.reshape import normalise_sheet_rows
from cellcohort.runtime import staged
from cellcohort.sources.store import Store
from cellcohort.sources.uploads import check_headers, read_uploads, parse_upload_records

# IDs are unique only within a file, so a prefix separates these tables from the single-study ones.
FILE_TABLES = {
    table: Table(
        f"file_{table.name}", f"file_id bigint, {table.schema}", ("file_id", *table.key)
    )
    for table in STUDY_TABLES
}
FILE_STATUS = Table(
    "file_status",
    "file_id bigint, status string, n_projects bigint, n_subjects bigint, n_samples bigint,"
    " total_count bigint",
    ("file_id",),
)

# Read only from a subject's first record. Later records still supply their project and sample.
FIRST_RECORD_FIELDS = [field for field in SUBJECT_ATTRIBUTES if field != "project"]
EVERY_RECORD_FIELDS = [
    field for field in SHEET_FIELDS if field not in FIRST_RECORD_FIELDS
]


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's missing required columns and the extra columns that will be ignored.

    Names must match exactly, so a synonym such as 'gender' produces an entry in both lists.
    """
    return check_headers(read_uploads(spark, data_dir)).selectExpr(
        "file_id",
        "size(missing_columns) = 0 AS accepted",
        "array_join(missing_columns, ',') AS missing_columns",
        "array_join(extra_columns, ',') AS extra_columns",
    )


def read_study_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploads with differing column orders into one typed wide table.

    Nothing is validated: missing values and malformed numbers become null, and files that lack a
    required column produce no rows.
    """
    records = parse_upload_records(read_uploads(spark, data_dir))
    return records.selectExpr("file_id", "record_no", *cast_fields())


def load_study_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads into four tables scoped by ``file_id``, accepting or rejecting whole files.

    Returns each file's status, which is 'missing_columns', 'invalid' (an invalid value or a
    duplicate sample) or 'loaded', with summary counts for loaded files.
    """
    uploads = read_uploads(spark, data_dir)
    flagged = parse_upload_records(uploads).selectExpr(
        "file_id",
        "record_no",
        f"NOT {all_valid(EVERY_RECORD_FIELDS)} AS is_bad",
        f"NOT {all_valid(FIRST_RECORD_FIELDS)} AS is_bad_if_first",
        *cast_validated_fields(),
    )
    store = Store(spark, output_dir)
    with staged(flagged) as records, staged(
        _compute_file_statuses(uploads, records)
    ) as statuses:
        accepted = records.join(
            statuses.filter("status = 'loaded'"), "file_id", "left_semi"
        )
        tables = normalise_sheet_rows(accepted, order="record_no", scope=["file_id"])
        file_tables = {FILE_TABLES[table]: df for table, df in tables.items()}
        store.commit(replace=file_tables | {FILE_STATUS: statuses}, tag="load")
    return store.read(FILE_STATUS)


def _compute_file_statuses(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each file's status and totals. Fewer samples than records indicates a duplicate."""
    total_count_expr = " + ".join(
        f"cast({population} AS decimal(20))" for population in POPULATIONS
    )
    subjects = aggregate(
        records,
        ["file_id", "subject"],
        "any(is_bad) OR min_by(is_bad_if_first, record_no) AS is_bad",
        "count(*) AS n_records",
        f"sum({total_count_expr}) AS cells",
    )
    totals = aggregate(
        subjects,
        ["file_id"],
        "any(is_bad) AS is_bad",
        "count(*) AS n_subjects",
        "sum(n_records) AS n_records",
        "try_cast(sum(cells) AS bigint) AS total_count",
    )
    distinct_counts = aggregate(
        records,
        ["file_id"],
        "count(DISTINCT project) AS n_projects",
        "count(DISTINCT sample) AS n_samples",
    )
    return (
        check_headers(uploads)
        .join(totals, "file_id", "left")
        .join(distinct_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            """CASE
                WHEN size(missing_columns) > 0 THEN 'missing_columns'
                WHEN is_bad OR n_samples < n_records THEN 'invalid'
                ELSE 'loaded'
            END AS status""",
            *(
                f"if(status = 'loaded', nvl({column}, 0), NULL) AS {column}"
                for column in FILE_STATUS.columns[2:]
            ),
        )
    )
