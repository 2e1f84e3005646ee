"""Read a large wide-format sheet from Parquet or CSV as unvalidated strings."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from cellcohort.functions.quoting import identifier
from cellcohort.model import SHEET_FIELDS, SHEET_ROWS
from cellcohort.sources import files
from cellcohort.sources.csv_ranges import MalformedSheetError, read_records
from cellcohort.sources.reports import CSV_OPTIONS
from cellcohort.sources.store import MissingTableError
from cellcohort.sources.versions import VersionedFolder

EXPORTED_SHEET = "exported_sheet.csv"


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing required columns, listed in sorted order in ``columns``."""

    def __init__(self, columns: Iterable[str]) -> None:
        self.columns = sorted(columns)
        super().__init__(f"The sheet lacks required columns: {self.columns}")


def require_columns(
    columns: Iterable[str], required: Iterable[str] = SHEET_FIELDS
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing. Names must match exactly."""
    missing = set(required) - set(columns)
    if missing:
        raise MissingColumnsError(missing)


def resolve_sheet_path(spark: SparkSession, source: str) -> str:
    """``sheet_rows.parquet`` or ``.csv`` in ``source``, else an export there, else ``source``."""
    folder = VersionedFolder(spark, source)
    names = (f"{SHEET_ROWS.name}.{extension}" for extension in ("parquet", "csv"))
    if sheet_path := next(folder.history(*names), None) or folder.find(EXPORTED_SHEET):
        return sheet_path
    extension = ".parquet" if folder.root.endswith(".parquet") else ".csv"
    has_parts = any(
        extension in name.lower() for name in files.list_folder(spark, folder.root)
    )
    if not (has_parts or files.is_file(spark, folder.root)):
        raise MissingTableError(f"There is no sheet at {source}.")
    return folder.root


def compute_sheet_fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the paths, sizes and modification times of the sheet's files. Reads no data."""
    return files.fingerprint(spark, resolve_sheet_path(spark, source))


def read_sheet(
    spark: SparkSession, source: str, fields: Sequence[str] = SHEET_FIELDS
) -> DataFrame:
    """Read ``row_id`` and the sheet fields, with the fields as strings.

    Columns are matched by name and extra columns are ignored. ``source`` is a data folder, a
    ``.parquet`` path, a CSV file or a folder of CSV part files.
    """
    path = resolve_sheet_path(spark, source)
    if not path.endswith(".parquet"):
        return _read_csv(spark, path, fields)
    sheet = spark.read.parquet(path)
    require_columns(sheet.columns, ("row_id", *fields))
    cast_exprs = (f"string({column}) AS {column}" for column in map(identifier, fields))
    return sheet.selectExpr("bigint(row_id) AS row_id", *cast_exprs)


def _read_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read CSV records, numbered by file name and then line. All files must share one header."""
    headers, rows = read_records(spark, path)
    header_lines = (line for (line,) in headers.distinct().collect())
    header, *conflicting_headers = {
        tuple(names) for names in csv.reader(header_lines)
    } or [()]
    if conflicting_headers:
        raise MalformedSheetError(
            f"A CSV header does not conform to the others in {path}."
        )
    require_columns(header, fields)

    schema = ", ".join(f"c{index} string" for index in range(len(header)))
    # The inline generator ensures each record is parsed once, however many filters use its fields.
    parsed = rows.select(
        "row_id", inline(array(from_csv("record", schema, CSV_OPTIONS)))
    )
    return parsed.selectExpr(
        "row_id", *(f"c{header.index(f)} AS {identifier(f)}" for f in fields)
    )
