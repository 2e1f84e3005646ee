"""Read and write CSV and JSON reports for end users and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellcohort.runtime import create_small_dataframe
from cellcohort.sources.versions import VersionedFolder, Writer

# RFC 4180 quoting. Leading and trailing whitespace is part of a label, so Spark must not trim it.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame, *, gzipped: bool = False) -> Writer:
    """Return a writer for CSV part files with headers. File name order preserves the row order."""
    compression_options = {"compression": "gzip"} if gzipped else {}
    return df.write.options(header=True, **CSV_OPTIONS, **compression_options).csv


def json_writer(df: DataFrame) -> Writer:
    """Return a writer that saves a single-row DataFrame as a JSON document, keeping null fields."""
    return df.write.option("ignoreNullFields", False).json


def read_saved_csv(folder: VersionedFolder, name: str, schema: str) -> DataFrame:
    """Read the latest version of a CSV report, or return an empty DataFrame if none exists."""
    path = folder.find(name)
    if path is None:
        return create_small_dataframe(folder.spark, [], schema)
    return folder.spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )


def read_saved_json(folder: VersionedFolder, name: str, schema: str) -> DataFrame:
    """Read the latest version of a JSON report, or return an empty DataFrame if none exists.

    Both compact and pretty-printed JSON are supported.
    """
    path = folder.find(name)
    if path is None:
        return create_small_dataframe(folder.spark, [], schema)
    return folder.spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
