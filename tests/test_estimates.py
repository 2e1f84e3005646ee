"""Test that sketches and samples stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellcohort.plans.boxes import approx_box_summary
from cellcohort.plans.catalog import approx_distinct_subjects
from cellcohort.plans.catalog_sql import EXACT_ENROLMENT_SQL
from cellcohort.plans.cohorts_sql import STUDY_CTES
from cellcohort.plans.dashboard import plot_point_sample
from tests.support import assert_same_rows, query, get_shared_data_dir, tuples


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward) -> str:
    """Provide an edge-case dataset and one with groups large enough for sketches to compress."""
    return awkward if request.param == "awkward" else get_shared_data_dir(request.param)


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""WITH {STUDY_CTES}
        SELECT condition, treatment, sample_type, population, response, list_sort(list(percentage))
        FROM assessed GROUP BY ALL"""
    exact = {row[:5]: row[5] for row in tuples(query(sql, data_dir))}
    actual = {row[:5]: row[5:] for row in tuples(approx_box_summary(spark, data_dir))}
    assert actual.keys() == exact.keys()
    for key, (n, min_value, *quartiles, max_value) in actual.items():
        values = exact[key]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = max(1, math.floor((p - 0.001) * n))
            max_rank = math.ceil((p + 0.001) * n)
            assert values[min_rank - 1] <= quartile <= values[min(max_rank, n - 1)]


def test_enrolment_curves_are_within_three_percent(spark, data_dir):
    exact = {row[:3]: row[3:] for row in tuples(query(EXACT_ENROLMENT_SQL, data_dir))}
    actual = {
        row[:3]: row[3:] for row in tuples(approx_distinct_subjects(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for key, estimates in actual.items():
        assert estimates == pytest.approx(exact[key], rel=0.03, abs=1)


def test_plot_sampling_selects_whole_samples_uniformly_and_deterministically(
    request, spark, simulated, simulated_shares
):
    def sample_points(**options):
        return plot_point_sample(spark, simulated, samples_per_arm=250, **options)

    actual_pdf = sample_points().toPandas()
    assert actual_pdf.groupby("response")["sample"].nunique().to_dict() == {
        "yes": 250,
        "no": 250,
    }
    expected_pdf = simulated_shares[
        simulated_shares["sample"].isin(actual_pdf["sample"])
    ]
    assert_same_rows(actual_pdf.to_numpy(), expected_pdf[actual_pdf.columns].to_numpy())
    for key, sampled_values in actual_pdf.groupby(
        ["population", "response"]
    ).percentage:
        all_values = simulated_shares.groupby(
            ["population", "response"]
        ).percentage.get_group(key)
        ecdf_diffs = [
            np.mean(sampled_values <= x) - np.mean(all_values <= x) for x in all_values
        ]
        assert np.abs(ecdf_diffs).max() < 0.12
    assert set(sample_points(seed=1).toPandas()["sample"]) != set(actual_pdf["sample"])
    request.getfixturevalue("many_tasks")
    assert_same_rows(sample_points(), actual_pdf.to_numpy())


def test_small_arm_is_not_downsampled(spark, awkward):
    sql = f"WITH {STUDY_CTES} SELECT c.sample, population, subject, response, percentage FROM compared c"
    assert_same_rows(plot_point_sample(spark, awkward), query(sql, awkward))
