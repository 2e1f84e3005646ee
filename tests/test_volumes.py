"""Test shuffle volumes when a study is too large to broadcast its keys."""

from __future__ import annotations

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cellcohort import Store, model, runtime
from cellcohort.operators import joins, sieve
from cellcohort.plans import (
    frequencies,
    history,
    loading,
    report,
    sheet_checks,
    updates,
)
from cellcohort.plans.cohorts import get_cohort_samples
from cellcohort.plans.loading_sql import LOADED_STUDY_SQL
from cellcohort.plans.sheet_checks_sql import LINKED_SUBJECTS_SQL, REPEATED_SAMPLES_SQL
from cellcohort.plans.updates_sql import MERGED_STUDY_SQL
from cellcohort.sources import store
from cellcohort.streaming.sheets import stream_load_study
from cellcohort.streaming.sheets_sql import LOADED_SUBJECTS_SQL
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    make_count_rows,
    make_sheet_row,
    tuples,
    write_tables,
)

N_SAMPLES, N_REPEATED, N_STORED = 600, 20, 40


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    """Write a synthetic sheet with a few duplicate samples, plus a much smaller stored study."""
    sample_indices = [*range(N_SAMPLES), *range(N_REPEATED)]
    stored_indices = range(N_STORED)
    tables = {
        model.SHEET_ROWS: [
            make_sheet_row(
                row_id, sample=f"s{i}", subject=f"u{i // 3}", b_cell=str(row_id)
            )
            for row_id, i in enumerate(sample_indices)
        ],
        model.PROJECTS: [("p1",)],
        model.SUBJECTS: [
            (
                f"u{i}",
                "p1",
                "healthy" if i % 4 else "melanoma",
                50,
                "F",
                "miraclib",
                "no",
            )
            for i in stored_indices
        ],
        model.SAMPLES: [(f"s{i}", f"u{i}", "PBMC", 0) for i in stored_indices],
        model.CELL_COUNTS: [
            row for i in stored_indices for row in make_count_rows(f"s{i}", [i + 1] * 5)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("delivery"), tables)


@pytest.fixture
def as_if_large(monkeypatch, many_tasks):
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def collect_shuffle_metrics(
    df: DataFrame, unit: str = "Records"
) -> list[tuple[str, int]]:
    """Execute ``df`` and return the schema and "Records" or "Bytes" written for each shuffle."""

    def walk_plan(node) -> list[tuple[str, int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk_plan(node.plan())
        children = node.children()
        metrics = [
            metric
            for i in range(children.size())
            for metric in walk_plan(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            n_written = node.metrics().apply(f"shuffle{unit}Written").value()
            metrics.append((node.schema().catalogString(), n_written))
        return metrics

    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffled_for_writes(monkeypatch) -> list[tuple[str, int]]:
    metrics = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        metrics.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return metrics


def measure_shuffle_bytes(df: DataFrame) -> int:
    return sum(n_bytes for _, n_bytes in collect_shuffle_metrics(df, "Bytes"))


def count_shuffled_rows_with_column(column: str, metrics: list[tuple[str, int]]) -> int:
    return sum(n_rows for schema, n_rows in metrics if f"{column}:" in schema)


@pytest.mark.parametrize(("max_blocks", "most_candidates"), [(1000, 1200), (1, 10_000)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, max_blocks, most_candidates
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    df = spark.range(10_000).selectExpr("string(nullif(id, 1)) AS key", "id")
    candidates, unmatched = map(
        tuples, sieve.split_by_bloom_filter(df, df.where("id % 10 = 0").select("key"))
    )
    assert_same_rows(candidates + unmatched, df)
    assert (
        all(row_id % 10 for _, row_id in unmatched)
        and len(candidates) <= most_candidates
    )
    assert (
        sieve.split_by_bloom_filter(df, df.select("key").limit(0)).others.count()
        == 10_000
    )


def test_load_shuffles_full_rows_only_for_duplicate_samples(
    spark, delivery, as_if_large, shuffled_for_writes
):
    assert_matches_sql(loading.load_study(spark, delivery), LOADED_STUDY_SQL, delivery)
    assert (
        0
        < count_shuffled_rows_with_column("monocyte", shuffled_for_writes)
        <= 3 * N_REPEATED
    )


def test_large_cohort_filters_out_other_samples_before_shuffle(
    spark, delivery, as_if_large
):
    samples_df = get_cohort_samples(Store(spark, delivery), model.DEFAULT_COHORT)
    assert (
        max(n_rows for _, n_rows in collect_shuffle_metrics(samples_df)) < N_STORED / 2
    )
    expected = [(f"s{i}", 5 * (i + 1)) for i in range(0, N_STORED, 4)]
    assert_same_rows(samples_df.select("sample", "total_count"), expected)


def test_sorting_cohort_frequencies_shuffles_one_row_per_sample(
    spark, awkward, many_tasks
):
    samples_df = runtime.checkpoint(
        get_cohort_samples(Store(spark, awkward), model.DEFAULT_COHORT)
    )
    sorted_df = frequencies.build_sorted_cohort_frequencies(
        samples_df, model.POPULATIONS
    )
    assert (
        count_shuffled_rows_with_column("sample", collect_shuffle_metrics(sorted_df))
        == samples_df.where(model.IS_ASSESSED).count()
    )
    unsorted_df = frequencies.build_cohort_frequency_rows(samples_df)
    assert (
        sorted_df.collect()
        == unsorted_df.orderBy("population", "response", "sample").collect()
    )


def test_large_study_gzips_frequency_csvs_with_same_content(
    spark, awkward, tmp_path, monkeypatch
):
    def read_data_lines(name: str, pattern: str, decompress) -> list[bytes]:
        part_files = sorted(
            Path(Store(spark, tmp_path).folder.find(name)).glob(pattern)
        )
        return [
            line
            for path in part_files
            for line in decompress(path.read_bytes()).splitlines()[1:]
        ]

    names = ("sample_frequencies.csv", "cohort_frequencies.csv")
    report.analysis_report(spark, awkward, tmp_path)
    uncompressed = [read_data_lines(name, "part-*.csv", bytes) for name in names]
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    report.analysis_report(spark, awkward, tmp_path)
    assert (
        all(uncompressed)
        and [read_data_lines(name, "part-*.csv.gz", gzip.decompress) for name in names]
        == uncompressed
    )


def test_merge_does_not_shuffle_counts_for_new_samples(
    spark, delivery, tmp_path, as_if_large
):
    merged_df = updates.merge_sheet_into_store(spark, delivery, tmp_path)
    assert (
        0
        < count_shuffled_rows_with_column(
            "population", collect_shuffle_metrics(merged_df)
        )
        <= 3 * 5 * N_STORED
    )
    assert_matches_sql(merged_df, MERGED_STUDY_SQL, delivery)
    part_files = tmp_path.glob("v*/cell_counts.changes/part-*")
    rows_per_file = [tuples(spark.read.parquet(str(path))) for path in part_files]
    assert rows_per_file and all(rows == sorted(rows) for rows in rows_per_file)


def test_loaded_table_join_has_bounded_partition_size(
    spark, delivery, as_if_large, monkeypatch
):
    monkeypatch.setattr(loading, "COUNTS_PER_TASK", 150)
    loaded_df = loading.load_study(spark, delivery)
    partition_sizes = (
        loaded_df.selectExpr("spark_partition_id() AS task")
        .toPandas()["task"]
        .value_counts()
    )
    assert partition_sizes.sum() == 5 * N_SAMPLES and partition_sizes.max() <= 2 * 150


def test_loaded_table_join_shuffles_under_half_the_bytes_of_naive_join(
    spark, tmp_path, as_if_large
):
    rows = [
        make_sheet_row(i, sample=f"s{i}", subject=f"u{i // 3}") for i in range(30_000)
    ]
    data_dir = write_tables(tmp_path, {model.SHEET_ROWS: rows})
    loaded_df = loading.load_study(spark, data_dir, tmp_path / "out")
    _, subjects_df, samples_df, counts_df = map(
        Store(spark, tmp_path / "out").read, model.STUDY_TABLES
    )
    naive_join_df = counts_df.join(
        samples_df.join(subjects_df, "subject_id"), "sample_id"
    )
    assert (
        0 < measure_shuffle_bytes(loaded_df) < measure_shuffle_bytes(naive_join_df) / 2
    )


def test_load_sorts_tables_with_bounded_partition_size(
    spark, delivery, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(loading, "SAMPLES_PER_TASK", 30)
    conf_before = spark.conf.getAll
    assert_matches_sql(
        loading.load_study(spark, delivery, tmp_path), LOADED_STUDY_SQL, delivery
    )
    part_files = tmp_path.glob("v*/samples.parquet/part-*")
    assert max(pq.read_metadata(path).num_rows for path in part_files) <= 30
    assert spark.conf.getAll == conf_before


def test_duplicate_detection_shuffles_full_rows_only_for_duplicates(
    spark, delivery, awkward, as_if_large
):
    duplicates_df = sheet_checks.repeated_sample_keys(spark, delivery)
    assert (
        0
        < count_shuffled_rows_with_column(
            "monocyte", collect_shuffle_metrics(duplicates_df)
        )
        <= 5 * N_REPEATED
    )
    assert_matches_sql(duplicates_df, REPEATED_SAMPLES_SQL, delivery)
    linked_df = sheet_checks.linked_subject_ids(spark, awkward)
    assert_matches_sql(linked_df, LINKED_SUBJECTS_SQL, awkward)


def test_count_history_is_sorted_with_bounded_partition_size(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(history, "COUNTS_PER_TASK", 100)
    tables = {
        model.SAMPLES: [("s1", "u", "PBMC", 0)],
        model.CELL_COUNTS: [(f"s{i}", "b_cell", i) for i in range(2000)],
        model.COUNT_READINGS: [(1, "s1", "b_cell", 5, NOON, NOON)],
    }
    history_df = history.count_history(
        spark, write_tables(tmp_path, tables), tmp_path / "out"
    )
    expected = [(f"s{i}", 1, i) for i in range(2000)] + [("s1", 2, 5)]
    assert_same_rows(history_df.select("sample_id", "version", "count"), expected)
    part_files = tmp_path.glob("out/v*/count_history.parquet/part-*")
    assert max(pq.read_metadata(path).num_rows for path in part_files) <= 2 * 100


def test_stream_shuffles_full_rows_only_for_duplicate_samples(
    spark, delivery, as_if_large, shuffled_for_writes
):
    assert_matches_sql(
        stream_load_study(spark, delivery), LOADED_SUBJECTS_SQL, delivery
    )
    assert (
        0
        < count_shuffled_rows_with_column("monocyte", shuffled_for_writes)
        <= 2 * N_REPEATED
    )
