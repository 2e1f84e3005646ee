from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cellcohort.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    add_trailing_aggregates,
)
from cellcohort.operators.quantiles import (
    compute_box_stats,
    compute_distribution,
    compute_group_medians,
    compute_quartiles,
    with_centred_ranks,
)
from cellcohort.runtime import create_small_dataframe
from tests.support import assert_same_rows, tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Return skewed data with a hot key, a single-row group and about a third of values tied."""
    rng = np.random.default_rng(3)
    groups = [*rng.choice(["a", "big", "c"], 299, p=[0.1, 0.8, 0.1]).tolist(), "lone"]
    values = np.where(rng.random(300) < 1 / 3, 2.5, rng.normal(2, 3, 300).round(1))
    return pd.DataFrame({"g": groups, "id": range(300), "x": values})


@pytest.fixture
def rows(spark, table):
    shuffled = table.sample(frac=1, random_state=1).itertuples(index=False)
    return create_small_dataframe(
        spark, list(shuffled), "g string, id bigint, x double"
    )


def test_row_numbers_are_consecutive_across_partitions(rows, table):
    groups = table.groupby("g")["id"]
    expected = table.assign(
        position=groups.cumcount() + 1, size=groups.transform("size")
    )
    assert_same_rows(
        add_row_numbers(rows, ["g"], ["id"]), expected.itertuples(index=False)
    )


def test_null_keys_form_separate_group(spark):
    df = create_small_dataframe(
        spark, [(None, 2), ("a", 3), (None, 1)], "g string, id bigint"
    )
    expected = [(None, 1, 1, 2), (None, 2, 2, 2), ("a", 3, 1, 1)]
    assert_same_rows(add_row_numbers(df, ["g"], ["id"]), expected)
    totals_df = add_running_totals(df.selectExpr("*", "id AS w"), ["g"], "id", ["w"])
    assert_same_rows(
        totals_df.drop("w"), [(None, 1, 0, 3), (None, 2, 1, 3), ("a", 3, 0, 3)]
    )


def test_trailing_windows_span_block_boundaries(rows, table):
    result_df = add_trailing_aggregates(
        rows, ["g"], ["id"], 5, {"top": "max(x)"}, block_rows=7
    )
    expected = [
        (g, i, x, max(table.x[(table.g == g) & (table.id < i)].tail(5), default=None))
        for g, i, x in table.itertuples(index=False)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("method", ["linear", "hazen"])
def test_quartiles_match_numpy(rows, table, method):
    expected = [
        (g, len(x), *np.quantile(x, [0.25, 0.5, 0.75], method=method))
        for g, x in table.groupby("g")["x"]
    ]
    assert_same_rows(
        compute_quartiles(compute_distribution(rows, ["g"], "x"), ["g"], method),
        expected,
    )


def test_box_plot_whiskers_are_bounded_by_fences_and_quartiles(spark):
    values = {"far": [1, 2, 3, 4, 5, 100, None, float("nan")], "step": [0, 0, 0, 100]}
    df = create_small_dataframe(
        spark, [(g, x) for g in values for x in values[g]], "g string, x double"
    )
    assert_same_rows(
        compute_box_stats(compute_distribution(df, ["g"], "x"), ["g"]),
        [
            ("far", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
            ("step", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
        ],
    )


def test_tied_values_get_average_rank(rows, table):
    expected_ranks = table.groupby("g")["x"].transform(
        lambda x: x.rank() - x.rank().mean()
    )
    result_df = with_centred_ranks(rows, ["g"], "x").select("id", "rank")
    assert dict(tuples(result_df)) == dict(
        zip(table["id"], expected_ranks, strict=True)
    )


def test_medians_match_pandas_for_small_and_large_groups(rows, table):
    sparse_df = rows.selectExpr(
        "*", "if(id % 2 = 0, x, NULL) AS some", "double(NULL) AS none"
    )
    expected = [
        (
            g,
            group.x.median(),
            group.x[group.id % 2 == 0].median() if g != "lone" else None,
            None,
        )
        for g, group in table.groupby("g")
    ]
    result_df = compute_group_medians(
        sparse_df, ["g"], ["x", "some", "none"], max_rows_in_memory=50
    )
    assert_same_rows(result_df, expected)
