"""Test that synthetic CSV sheets, including malformed ones, are split safely or rejected."""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from cellcohort import Store, model
from cellcohort.plans.loading import load_study
from cellcohort.sources import csv_ranges
from cellcohort.sources.csv_ranges import MalformedSheetError
from cellcohort.sources.sheets import read_sheet
from tests.support import HEADER, VALID_RECORD, assert_same_rows

NOTES = [
    *(
        "",
        "plain",
        '5" tube',
        '"a,b"',
        '""',
        '"""quoted"""',
        '"two\nlines"',
        '"crlf\r\nend\r\n"',
    ),
    *(
        '"\n\n"',
        '"looks,like\n"",a"",record\n"',
        '"' + "long é\n" * 400 + '"',
        '"a\n","\nb"',
    ),
]


def make_sheet_with_notes(notes: dict[int, str]) -> str:
    records = (
        f"{VALID_RECORD.replace('s1', f's{n}')},{notes.get(n, '')}"
        for n in range(1, 1001)
    )
    return "\n".join([f"{HEADER},notes", *records])


@pytest.fixture
def small_ranges(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions_preserving_order(
    spark, tmp_path, small_ranges, line_end
):
    rng = Random(line_end)
    records = [VALID_RECORD.replace("melanoma", rng.choice(NOTES)) for _ in range(90)]
    text = "".join(
        line + line_end * rng.choice([1, 1, 2]) for line in ["", HEADER, *records]
    )
    (tmp_path / "sheet.csv").write_text(text, encoding="utf-8", newline="")
    parsed = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    expected = [
        (n, *(field or None for field in record[:15]))
        for n, record in enumerate(parsed)
    ]

    sheet_df = read_sheet(spark, tmp_path / "sheet.csv")
    rows = sheet_df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows([row[:-1] for row in rows], expected[1:])
    assert len({row[-1] for row in rows}) > 4


@pytest.mark.parametrize(
    ("later_notes", "error"),
    [({}, MalformedSheetError), ({500: '"a,b"'}, SparkRuntimeException)],
)
def test_unclosed_quote_fails_load_before_writing(spark, tmp_path, later_notes, error):
    sheet_path = tmp_path / "sheet.csv"
    study_dir = tmp_path / "study"
    sheet_path.write_text(make_sheet_with_notes({10: '5" tube', 11: '"see" lab'}))
    load_study(spark, sheet_path, study_dir)
    sheet_path.write_text(make_sheet_with_notes({10: '"see lab'} | later_notes))
    with pytest.raises(error, match="never closed"):
        load_study(spark, sheet_path, study_dir)
    assert Store(spark, study_dir).read(model.SAMPLES).count() == 1000


def test_rejects_record_exceeding_max_size(spark, tmp_path, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 10_000)
    (tmp_path / "sheet.csv").write_text(
        make_sheet_with_notes({10: '"see lab', 900: 'size 5"'})
    )
    with pytest.raises(MalformedSheetError, match="never closed"):
        read_sheet(spark, tmp_path)


def test_reads_gzip_file_with_cr_line_endings(spark, tmp_path):
    text = make_sheet_with_notes({3: '"two\nlines"'}).replace("\n", "\r")
    (tmp_path / "sheet.csv.gz").write_bytes(gzip.compress(text.encode()))
    actual_df = read_sheet(spark, tmp_path).select("row_id", "sample")
    assert_same_rows(actual_df, [(n, f"s{n}") for n in range(1, 1001)])
