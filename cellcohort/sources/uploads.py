"""Read many small uploaded CSV files, each with its own header.

Spark's CSV reader assumes that all files share one column order, so each upload is read as a single
string and parsed with built-in functions. Each file is parsed independently of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    unquote,
)
from cellcohort.functions.quoting import quoted_list
from cellcohort.model import SHEET_FIELDS, SHEET_FILES
from cellcohort.operators.ordering import add_row_numbers
from cellcohort.runtime import spread
from cellcohort.sources import files
from cellcohort.sources.store import MissingTableError, Store

MAX_UPLOAD_BYTES = 64 << 20
REQUIRED_COLUMNS = f"array({quoted_list(SHEET_FIELDS)})"


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``file_id``, ``file_name`` and ``content`` of every upload in ``source``.

    Uses the ``sheet_files`` table if it exists. Otherwise reads the ``*.csv`` files and numbers
    them from 1 in file name order.
    """
    store = Store(spark, source)
    if store.has(SHEET_FILES):
        return store.read(SHEET_FILES)

    reader = spark.read.option("pathGlobFilter", "*.[cC][sS][vV]")
    sizes = reader.load(str(source), "binaryFile")
    if oversized := sizes.filter(f"length > {MAX_UPLOAD_BYTES}").select("path").first():
        raise ValueError(
            f"{oversized.path} is too large for an upload. Load it with load_study."
        )
    raw_df = reader.text(str(source), wholetext=True)
    # Spark lists empty files but reads no rows from them, so left join from the file listing.
    names = files.list_input_paths(raw_df).selectExpr(
        "substring_index(path, '/', -1) AS file_name"
    )
    if names.isEmpty():
        raise MissingTableError(
            f"There is no table '{SHEET_FILES.name}' or CSV file in {source}."
        )
    listing = add_row_numbers(names, [], ["file_name"]).withColumnRenamed(
        "position", "file_id"
    )
    contents = raw_df.selectExpr("_metadata.file_name", "value AS content")
    return listing.join(contents, "file_name", "left").select(*SHEET_FILES.columns)


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return each file's missing required columns and extra columns as sorted arrays."""
    return uploads.selectExpr(
        "file_id", f"{parse_csv_header('content')} AS header"
    ).selectExpr(
        "file_id",
        f"sort_array(array_except({REQUIRED_COLUMNS}, header)) AS missing_columns",
        f"sort_array(array_except(header, {REQUIRED_COLUMNS})) AS extra_columns",
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse uploads into ``file_id``, ``record_no`` and one string column per sheet field.

    Files that are missing a required column are skipped.
    """
    indices = ", ".join(
        f"int(array_position(header, '{field}')) - 1" for field in SHEET_FIELDS
    )
    records = f"if(array_contains(places, -1), NULL, {split_csv_records('content')})"
    return (
        spread(uploads, "file_id")
        .selectExpr("file_id", "content", f"{parse_csv_header('content')} AS header")
        .selectExpr("file_id", "content", f"array({indices}) AS places")
        .selectExpr(
            "file_id", "places", f"posexplode({records}) AS (record_no, record)"
        )
        .filter("record_no > 0")
        .selectExpr(
            "file_id", "record_no", "places", f"{split_csv_fields('record')} AS fields"
        )
        .selectExpr(
            "file_id",
            "record_no",
            *(
                f"get(fields, places[{i}]) AS {field}"
                for i, field in enumerate(SHEET_FIELDS)
            ),
        )
        .selectExpr(
            "file_id",
            "bigint(record_no) AS record_no",
            *(f"{unquote(field)} AS {field}" for field in SHEET_FIELDS),
        )
    )
