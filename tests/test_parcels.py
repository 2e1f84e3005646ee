"""Test that compressed columnar shuffles preserve rows and produce balanced partitions."""

from __future__ import annotations

from collections import Counter

import pytest

from cellcohort.operators import parcels
from tests.support import tuples

# Synthetic note values; the last one is intentionally invalid UTF-8.
NOTE_EXPR = r"array('', NULL, ' γδ\n', string(X'FF00'))[int(id % 4)] AS note"


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch, settings):
    monkeypatch.setattr(parcels, "CHUNK_BYTES", 2000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})


def test_large_join_matches_native_join_with_skewed_null_duplicate_and_unmatched_keys(
    spark,
):
    key_expr = "if(id % 3 = 0, '7', string(nullif(id % 500, 1))) AS key"
    df = spark.range(0, 3000, 1, 4).selectExpr("id", key_expr, NOTE_EXPR)
    lookup_df = spark.range(0, 410, 1, 2).selectExpr(
        f"nullif(id, 5) + {1 << 60} AS value", "string(nullif(id % 400, 2)) AS key"
    )
    columns = ("key", "id", "hex(note)", "value")
    joined_df = parcels.join_large_table(df, lookup_df, "key", 300)
    actual = tuples(joined_df.selectExpr(*columns, "spark_partition_id()"))
    expected = tuples(df.join(lookup_df, "key").selectExpr(*columns))
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert max(Counter(row[-1] for row in actual).values()) <= 2 * 300


def test_range_partitions_are_ordered_and_balanced_for_non_uniform_keys(spark):
    df = spark.range(0, 2000, 1, 3).selectExpr(
        "nullif(1000 - id * id * id, 0) AS key", NOTE_EXPR
    )
    columns = ("key", "hex(note)")
    partitioned_df = parcels.repartition_by_range(df, "key", 200).sortWithinPartitions(
        "key"
    )
    actual = partitioned_df.selectExpr(*columns, "spark_partition_id()").collect()
    assert [row[:-1] for row in actual] == df.orderBy("key").selectExpr(
        *columns
    ).collect()
    assert max(Counter(row[-1] for row in actual).values()) <= 1.1 * 200


def test_empty_input_returns_no_rows(spark):
    non_empty_df = spark.range(0, 5, 1, 1)
    empty_df = non_empty_df.filter("id < 0")
    assert parcels.repartition_by_range(empty_df, "id", 100).count() == 0
    assert parcels.join_large_table(empty_df, non_empty_df, "id", 100).count() == 0
    assert parcels.join_large_table(non_empty_df, empty_df, "id", 100).count() == 0
