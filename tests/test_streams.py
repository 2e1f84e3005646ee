"""Test that streams reach the same final state regardless of batching, restarts or replays."""

from __future__ import annotations

from hashlib import sha512

import pytest
from pyspark.errors import StreamingQueryException

from cellcohort import Store, model
from cellcohort.plans.loading import load_study
from cellcohort.sources import store as store_module
from cellcohort.streaming import readings, readings_sql, sheets, sheets_sql
from cellcohort.streaming.feeds import Pace
from tests.studies import make_edge_case_study
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    make_sheet_row,
    tuples,
    write_tables,
)

STREAM_CASES = {
    sheets.stream_load_study: (model.SHEET_ROWS, sheets_sql.LOADED_SUBJECTS_SQL),
    sheets.stream_baseline_counts: (model.SHEET_ROWS, sheets_sql.BASELINE_COUNTS_SQL),
    readings.stream_sample_frequencies: (
        model.COUNT_READINGS,
        readings_sql.LIVE_FREQUENCIES_SQL,
    ),
    readings.stream_reading_intake: (
        model.COUNT_READINGS,
        readings_sql.READING_INTAKE_SQL,
    ),
    readings.stream_recount_alerts: (
        model.COUNT_READINGS,
        readings_sql.RECOUNT_ALERTS_SQL,
    ),
}


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_recovers_from_crash_after_write_without_loss_or_duplicates(
    spark, settings, tmp_path, monkeypatch, job
):
    settings({"spark.sql.shuffle.partitions": 2})
    source_table, expected_sql = STREAM_CASES[job]
    tables = make_edge_case_study()
    data_dir = write_tables(
        tmp_path / "in", tables | {source_table: tables[source_table][200:]}
    )
    original_commit = Store.commit

    def commit_then_fail(store: Store, **changes) -> None:
        original_commit(store, **changes)
        raise InterruptedError("stopped before Spark recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        job(spark, data_dir, tmp_path / "out")

    append_parquet_file(tmp_path / "in", source_table, tables[source_table][:200])
    assert_matches_sql(job(spark, data_dir, tmp_path / "out"), expected_sql, data_dir)
    job(spark, data_dir, tmp_path / "out")
    assert len(list((tmp_path / "out").glob("v*"))) == 2


def test_stream_deduplicates_across_micro_batches_within_run(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": 2})
    for sample, sex in [("s1", "M"), ("s1", "F"), ("s2", "M")]:
        data_dir = append_parquet_file(
            tmp_path, model.SHEET_ROWS, [make_sheet_row(1, sample=sample, sex=sex)] * 2
        )
    counts_df = sheets.stream_baseline_counts(
        spark, data_dir, pace=Pace(max_files_per_batch=1)
    )
    assert tuples(counts_df) == [("p1", 2, 1, 1, 0, 1, 1)]


def test_late_arriving_rows_supersede_samples_subjects_and_projects(spark, tmp_path):
    input_batches = [
        [
            make_sheet_row(50, sample="s1", subject="moves", project="vanishes"),
            make_sheet_row(60, sample="s2", subject="ages", age="60"),
            make_sheet_row(70, sample="s3", subject="ages", age="70"),
            make_sheet_row(80, sample="s4", subject="untouched"),
            make_sheet_row(1, sample="s4", age="?"),
        ],
        [
            make_sheet_row(10, sample="s1", subject="late"),
            make_sheet_row(20, sample="s2", subject="late", b_cell="3"),
            make_sheet_row(90, sample="s3", subject="too late"),
            make_sheet_row(2, sample=""),
        ],
    ]
    for rows in input_batches:
        data_dir = append_parquet_file(tmp_path / "in", model.SHEET_ROWS, rows)
        sheets.stream_load_study(spark, data_dir, tmp_path / "live")
    load_study(spark, data_dir, tmp_path / "batch")

    stream_store = Store(spark, tmp_path / "live")
    batch_store = Store(spark, tmp_path / "batch")
    for table in model.STUDY_TABLES:
        assert_same_rows(stream_store.read(table), batch_store.read(table))
    ages = dict(tuples(stream_store.read(model.SUBJECTS).select("subject_id", "age")))
    assert ages == {"ages": 70, "late": 50, "untouched": 50}
    assert_same_rows(
        stream_store.read(model.QUARANTINED_ROWS).select("row_id", "reason"),
        [(1, "age:integer"), (2, "sample:not_null")],
    )
    sample_changes_df = spark.read.parquet(stream_store.folder.find("samples.changes"))
    assert {row.sample_id for row in sample_changes_df.collect()} == {"s1", "s2"}


def get_bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def test_single_late_row_avoids_full_table_scan_and_rewrite(
    spark, tmp_path, monkeypatch
):
    """I/O stays low even in the micro-batch that compacts earlier change sets."""
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    # Scale Parquet pages down with the table; disable vectored I/O so Hadoop counts the bytes read.
    session.conf.set("parquet.page.row.count.limit", 500)
    session.conf.set("parquet.dictionary.page.size", 20_000)
    session.conf.set("parquet.hadoop.vectored.io.enabled", False)

    def make_hashed_row(row_id: int, sample: int, subject: int) -> tuple:
        sample_id, subject_id = (
            sha512(b"%d" % n).hexdigest() for n in (sample, subject)
        )
        return make_sheet_row(row_id, sample=sample_id, subject=subject_id)

    def load_and_measure_io(rows: list[tuple]) -> tuple[int, int]:
        data_dir = append_parquet_file(tmp_path / "in", model.SHEET_ROWS, rows)
        bytes_before = get_bytes_read(spark)
        sheets.stream_load_study(session, data_dir, tmp_path / "out")
        part_files = max((tmp_path / "out").glob("v*")).glob("kept_rows.*/part-*")
        return get_bytes_read(spark) - bytes_before, sum(
            path.stat().st_size for path in part_files
        )

    _, table_bytes = load_and_measure_io(
        [make_hashed_row(10 + n, n, n if n % 3 else 0) for n in range(100_000)]
    )
    for late_row in (
        make_hashed_row(1, sample=300, subject=1),
        make_hashed_row(2, sample=-1, subject=0),
    ):
        assert max(load_and_measure_io([late_row])) < table_bytes / 5
    compacted_tables = {path.stem for path in (tmp_path / "out").glob("v*/*.changes1")}
    assert compacted_tables == {
        "subjects",
        "samples",
        "cell_counts",
        "kept_rows",
        "subject_first_rows",
    }
    assert Store(spark, tmp_path / "out").read(model.SAMPLES).count() == 100_001


def test_stream_load_rejects_output_dir_with_externally_written_samples(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, {model.SHEET_ROWS: [make_sheet_row(1)]})
    with pytest.raises(ValueError, match="a folder of its own"):
        sheets.stream_load_study(spark, data_dir, data_dir)
