"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cellcohort import model
from cellcohort.model import POPULATIONS, SHEET_FIELDS, Table

TABLES = (
    *model.STUDY_TABLES,
    model.SHEET_ROWS,
    model.SHEET_FILES,
    model.COUNT_READINGS,
    model.ASSAY_BATCHES,
    model.SAMPLE_BATCHES,
    model.VISIT_WINDOWS,
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2026, 1, 5, 12)
HEADER = ",".join(SHEET_FIELDS)
# Synthetic patient record that supplies the default values for test sheet rows.
VALID_RECORD = "p1,u1,melanoma,50,M,miraclib,yes,s1,PBMC,0,10,20,30,15,25"


def get_shared_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_sheet_row(row_id: int, **overrides: str | None) -> tuple:
    fields = dict(zip(SHEET_FIELDS, VALID_RECORD.split(","), strict=True)) | overrides
    return (row_id, NOON, *(fields[name] for name in SHEET_FIELDS))


def make_count_rows(sample: str, counts: Sequence[int | None]) -> list[tuple]:
    return [
        (sample, p, int(n))
        for p, n in zip(POPULATIONS, counts, strict=True)
        if n is not None
    ]


def append_parquet_file(data_dir: Path, table: Table, rows: Iterable[Sequence]) -> str:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    schema = pa.schema(
        (n, ARROW_TYPES[t]) for n, t in map(str.split, table.schema.split(","))
    )
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir``. Any not in ``tables`` are written empty."""
    for table in TABLES:
        append_parquet_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def query(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Doubles may differ by ``tolerance``, relative or absolute."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = tuple(
            "" if v is None or isinstance(v, float) else repr(v) for v in row
        )
        return non_float_key, tuple(
            v if isinstance(v, float) else math.inf for v in row
        )

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual_rows, expected_rows = (
        sorted(tuples(result), key=sort_key) for result in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = query(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def read_csv_parts(path: str) -> list[dict[str, str]]:
    """Read the records from all CSV part files in ``path``, in file order."""
    records = []
    for part_file in sorted(Path(path).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records
