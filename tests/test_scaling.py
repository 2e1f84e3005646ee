"""Test physical plan properties that only matter at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cellcohort import Store, model
from cellcohort.operators import joins
from cellcohort.operators.joins import join_skewed
from cellcohort.operators.ordering import add_running_totals
from cellcohort.operators.quantiles import compute_distribution
from cellcohort.plans import (
    catalog,
    comparison,
    dashboard,
    loading,
    longitudinal,
    updates,
)
from cellcohort.plans.loading_sql import LOADED_STUDY_SQL
from cellcohort.plans.cohorts import get_cohort_samples
from cellcohort.sources import store
from tests.studies import make_edge_case_study
from tests.support import NOON, assert_matches_sql, append_parquet_file, write_tables


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture
def small_skew_counts(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_join_to_aggregate_splits_skewed_partition(spark, small_skew_counts):
    df = spark.range(0, 9000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    key_counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(key_counts_df, "key"))
    assert "skew=true" in get_final_plan(join_skewed(df, key_counts_df, ["key"]))


def test_hot_subject_key_triggers_skew_join(spark, tmp_path, small_skew_counts):
    ids = [f"{i * 7919 % 10007:x}" for i in range(3000)]
    samples = [
        (s, s if i % 3 else "dominant", "PBMC", i % 7) for i, s in enumerate(ids)
    ]
    counts = [(s, "b_cell", i + 1) for i, s in enumerate(ids)]
    subjects = [
        (s, "p", "melanoma", 50, "F", "miraclib", "no") for s in [*ids, "dominant"]
    ]
    tables = dict(
        zip(model.STUDY_TABLES, ([("p",)], subjects, samples, counts), strict=True)
    )
    data_dir = write_tables(tmp_path, tables | {model.SAMPLES: samples[:1500]})
    append_parquet_file(tmp_path, model.SAMPLES, samples[1500:])
    assert "skew=true" in get_final_plan(
        get_cohort_samples(Store(spark, data_dir), model.DEFAULT_COHORT)
    )
    for job in (
        longitudinal.change_from_baseline,
        catalog.cohort_attrition,
        catalog.sql_cohort_catalog,
    ):
        assert "skew=true" in get_final_plan(job(spark, data_dir))


def test_small_feed_is_applied_without_shuffling_stored_counts(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    tables = {
        model.SAMPLES: [("s1", "u", "PBMC", 0)],
        model.CELL_COUNTS: [(f"s{i}", "b_cell", i) for i in range(20_000)],
        model.COUNT_READINGS: [(1, "s1", "b_cell", 5, NOON, NOON)],
    }
    study_store = Store(spark, write_tables(tmp_path, tables))
    plan = get_final_plan(
        updates.changed_counts(study_store, study_store.read(model.CELL_COUNTS))
    )
    assert re.search(r"BroadcastHashJoin.*LeftSemi.*\n(?!.*Shuffle)", plan)


def test_ranking_single_large_group_is_balanced_across_partitions(spark, many_tasks):
    df = spark.range(0, 8000, 1, 4).selectExpr("'only' AS g", "pow(1.01, -id / 8) AS x")
    ranked_df = compute_distribution(df, ["g"], "x").selectExpr(
        "spark_partition_id() AS task", "n_below"
    )
    partition_sizes = ranked_df.toPandas()["task"].value_counts()
    assert (
        len(partition_sizes) == 4
        and partition_sizes.max() < 1.4 * partition_sizes.mean()
    )


def test_cohort_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    samples_df = get_cohort_samples(Store(spark, awkward), model.DEFAULT_COHORT)
    plan = get_final_plan(
        samples_df.where(model.IS_BASELINE).select("sample", "b_cell")
    )
    for column, value in (vars(model.DEFAULT_COHORT) | {model.TIME_FIELD: 0}).items():
        assert f"EqualTo({column},{value})" in plan
    assert not re.search(r"\bage:|\bsex:", plan)
    sample_view_df = dashboard.dashboard_sample_view(spark, awkward, sample="s001")
    assert "EqualTo(sample_id,s001)" in get_final_plan(sample_view_df)


@pytest.mark.parametrize(("broadcast_limit", "wide_shuffles"), [(1000, 0), (0, 1)])
def test_load_scans_sheet_once_and_shuffles_full_rows_at_most_once(
    spark, tmp_path, monkeypatch, many_tasks, broadcast_limit, wide_shuffles
):
    n_files = spark.sparkContext.defaultParallelism
    for i in range(n_files):
        append_parquet_file(
            tmp_path,
            model.SHEET_ROWS,
            make_edge_case_study()[model.SHEET_ROWS][i::n_files],
        )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        query_execution = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
        plan_nodes.extend(plan.split("\n\n")[1:])
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    loaded_df = loading.load_study(spark, tmp_path)
    assert_matches_sql(loaded_df, LOADED_STUDY_SQL, tmp_path)
    assert sum("sheet_rows.parquet" in node for node in plan_nodes) == 1
    assert (
        sum(") Exchange" in node and "monocyte" in node for node in plan_nodes)
        == wide_shuffles
    )


def test_small_cohort_filters_counts_before_pivot(spark, awkward, monkeypatch):
    def has_semi_join_before_pivot() -> bool:
        plan = get_final_plan(
            get_cohort_samples(Store(spark, awkward), model.DEFAULT_COHORT)
        )
        return bool(re.search(r"partial_sum.*\n.*BroadcastHashJoin.*LeftSemi", plan))

    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    assert has_semi_join_before_pivot()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert not has_semi_join_before_pivot()


def test_running_totals_shuffle_rows_once_by_partition_id(spark, many_tasks):
    df = spark.range(0, 800, 1, 5).selectExpr("id % 2 AS g", "-id AS x", "1 AS n")
    totals_df = add_running_totals(df, ["g"], "x", ["n"])
    plan = get_final_plan(totals_df)
    assert (
        plan.count("Exchange shufflepartitionid") == 1
        and "rangepartitioning" not in plan
    )
    assert totals_df.where("n_below <> (799 + x) div 2 OR n_total <> 400").isEmpty()


def test_loaded_files_are_sorted_by_id(spark, awkward, tmp_path):
    loading.load_study(spark, awkward, tmp_path)
    for table in model.STUDY_TABLES:
        for part_file in tmp_path.glob(f"v*/{table.name}.parquet/part-*"):
            ids = pq.read_table(part_file)[table.key[0]].to_pylist()
            assert ids == sorted(ids)


def test_rank_tests_avoid_python_udfs_and_cross_joins(spark, awkward):
    plan = get_final_plan(comparison.significance_by_project(spark, awkward))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
