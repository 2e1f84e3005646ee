"""Test small synthetic studies against results calculated by hand from textbook formulas."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from cellcohort import model
from cellcohort.model import CONTROL_DONOR
from cellcohort.plans import (
    batches,
    catalog,
    comparison,
    longitudinal,
    markers,
    treatments,
    visits,
)
from tests.support import NOON, assert_same_rows, make_count_rows, write_tables


def subject(
    subject_id, response="yes", project="p1", condition="melanoma", treatment="miraclib"
):
    return (subject_id, project, condition, 50, "F", treatment, response)


def write_study(data_dir, subjects, samples, extra_tables=None) -> str:
    """Write a study. ``samples`` holds (subject ID, day, B cell %) tuples; the n-th gets ID s{n}."""
    tables = {
        model.PROJECTS: [("p1",), ("p2",)],
        model.SUBJECTS: subjects,
        model.SAMPLES: [
            (f"s{n}", subject_id, "PBMC", day)
            for n, (subject_id, day, _) in enumerate(samples)
        ],
        model.CELL_COUNTS: [
            row
            for n, (*_, pct) in enumerate(samples)
            for row in make_count_rows(f"s{n}", [pct, 0, 0, 0, 100 - pct])
        ],
    }
    return write_tables(data_dir, tables | (extra_tables or {}))


def select_b_cells(df, *columns: str):
    return df.filter("population = 'b_cell'").select(*columns)


def compute_two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def test_wilson_interval_for_eight_of_ten_responders(spark, tmp_path):
    subjects = [
        subject(f"u{n}", r) for n, r in enumerate(["yes"] * 8 + ["no"] * 2 + [None])
    ]
    rates_df = catalog.response_rates(
        spark, write_study(tmp_path, subjects, [])
    ).filter("sex = 'all'")
    assert rates_df.first()[3:] == pytest.approx(
        (11, 10, 8, 0.8, 0.4902, 0.9433), abs=1e-4
    )


def test_trend_and_change_from_baseline_for_increasing_frequency(spark, tmp_path):
    samples = [
        ("u", -7, 90),
        ("u", 0, 10),
        ("u", 10, 40),
        ("u", 20, 40),
        ("once", 0, 5),
    ]
    data_dir = write_study(tmp_path, [subject("u")], samples)
    trends_df = select_b_cells(
        longitudinal.subject_trends(spark, data_dir), "n", "slope", "intercept"
    )
    assert_same_rows(trends_df, [(3, 1.5, 15.0)])
    changes_df = select_b_cells(
        longitudinal.change_from_baseline(spark, data_dir), "change_pct", "log2_fold"
    )
    assert_same_rows(changes_df, [(30.0, 2.0)] * 2)


def test_missed_visits_are_classified_as_gap_dropout_or_never_sampled(spark, tmp_path):
    subjects = [
        subject(subject_id) for subject_id in ("keen", "gappy", "left", "absent")
    ]
    samples = [
        ("keen", 5, 1),
        ("keen", 16, 1),
        ("gappy", 12, 1),
        ("left", 9, 1),
        ("left", 11, 1),
    ]
    windows = {
        model.VISIT_WINDOWS: [("p1", "first", 7, 5, 9), ("p1", "second", 14, 12, 16)]
    }
    missed_df = visits.missed_visits(
        spark, write_study(tmp_path, subjects, samples, windows)
    )
    assert_same_rows(
        missed_df.select("subject", "visit_name", "kind"),
        [
            *(("gappy", "first", "gap"), ("left", "second", "dropout")),
            *(
                ("absent", "first", "never_sampled"),
                ("absent", "second", "never_sampled"),
            ),
        ],
    )


def test_biased_batch_is_flagged_and_corrected(spark, tmp_path):
    """Five controls have mean 10 and SD 2. The sixth measures 40, so the overall mean is 15."""
    samples = [
        *((CONTROL_DONOR, 0, pct) for pct in (8, 12, 8, 12, 10, 40)),
        ("u", 0, 40),
    ]
    batch_tables = {
        model.ASSAY_BATCHES: [(n, "lab", NOON + timedelta(n)) for n in range(6)],
        model.SAMPLE_BATCHES: [(f"s{n}", min(n, 5)) for n in range(7)],
    }
    data_dir = write_study(tmp_path, [], samples, batch_tables)
    drift_df = select_b_cells(
        batches.control_drift(spark, data_dir), "n_history", "z", "out_of_control"
    )
    assert_same_rows(drift_df, [*((n, None, False) for n in range(5)), (5, 15.0, True)])
    adjusted_df = batches.batch_adjusted_frequencies(spark, data_dir).filter(
        "sample = 's6'"
    )
    assert_same_rows(
        select_b_cells(adjusted_df, "factor", "adjusted_pct"), [(0.375, 15.0)]
    )


def test_percentiles_count_each_healthy_subject_once_and_ties_as_half(spark, tmp_path):
    subjects = [
        subject("u"),
        *(subject(subject_id, None, condition="healthy") for subject_id in "abcd"),
    ]
    samples = [("u", 0, pct) for pct in (5, 20, 35, 50)]
    samples += [
        ("a", 0, 1),
        ("a", 7, 10),
        ("a", 9, 99),
        ("b", 0, 20),
        ("c", 0, 30),
        ("d", 0, 40),
    ]
    percentiles_df = markers.healthy_reference_percentiles(
        spark, write_study(tmp_path, subjects, samples)
    )
    assert_same_rows(
        select_b_cells(percentiles_df, "percentage", "healthy_percentile", "flag"),
        [
            (5.0, 0.0, "low"),
            (20.0, 37.5, "normal"),
            (35.0, 75.0, "normal"),
            (50.0, 100.0, "high"),
        ],
    )


def test_kruskal_wallis_with_ties(spark, tmp_path):
    """Arms of size 3, 2 and 2 have rank sums 7, 8.5 and 12.5, with tie groups of size 3 and 2."""
    subjects = [subject(arm, treatment=arm) for arm in "abc"]
    samples = [
        (arm, 7, pct) for arm, pct in zip("aaabbcc", [1, 2, 2, 2, 5, 5, 9], strict=True)
    ]
    h = (12 / 56 * (49 / 3 + 72.25 / 2 + 156.25 / 2) - 24) / (1 - (24 + 6) / 336)
    result_df = comparison.treatment_rank_test(
        spark, write_study(tmp_path, subjects, samples)
    )
    assert_same_rows(
        select_b_cells(result_df, "n_treatments", "h", "p_value"),
        [(3, h, math.exp(-h / 2))],
    )


def test_van_elteren_applies_per_project_weights_and_tie_correction(spark, tmp_path):
    """U is 3.5 over 4 pairs (variance 1.5) in p1, and 2 over 2 pairs (variance 2/3) in p2."""
    subjects = [subject(r + p, r, p) for r in model.ARMS for p in ("p1", "p2")]
    percentages = {"yesp1": [2, 3], "nop1": [1, 2], "yesp2": [60], "nop2": [40, 50]}
    samples = [
        (subject_id, 0, pct)
        for subject_id in percentages
        for pct in percentages[subject_id]
    ]
    z = (1.5 / 5 + 1 / 4) / math.sqrt(1.5 / 25 + 2 / 3 / 16)
    result_df = comparison.project_stratified_test(
        spark, write_study(tmp_path, subjects, samples)
    )
    assert_same_rows(
        select_b_cells(result_df, "n_projects", "z", "p_value"),
        [(2, z, compute_two_sided_p_value(z))],
    )


def test_wilcoxon_signed_rank_with_tie_and_zero_difference(spark, tmp_path):
    """The ranks are 1, 2.5, 2.5, 4 and 5, so the tie-corrected variance is 13.75 - 6/48."""
    changes = [1, -2, 2, 5, 8, 0]
    subjects = [subject(f"u{n}") for n in range(6)]
    samples = [
        (f"u{n}", day, 20 + change * (day > 0))
        for n, change in enumerate(changes)
        for day in (0, 7)
    ]
    result_df = longitudinal.paired_change_test(
        spark, write_study(tmp_path, subjects, samples)
    )
    assert_same_rows(
        select_b_cells(result_df, "n", "median_change", "w_plus", "p_value"),
        [(5, 2.0, 12.5, compute_two_sided_p_value((12.5 - 7.5) / math.sqrt(13.625)))],
    )


def test_matched_comparison_recovers_known_treatment_effect(spark, tmp_path):
    """Of ten pairs, seven favour the treatment, one favours the placebo, and two are concordant."""
    outcomes = [("yes", "no")] * 7 + [("no", "yes"), ("yes", "yes"), ("no", "no")]
    subjects, samples = [], []
    for pair_id, responses in enumerate(outcomes):
        for treatment, response in zip(["miraclib", "placebo"], responses, strict=True):
            subjects.append(
                subject(f"{treatment}{pair_id}", response, treatment=treatment)
            )
            samples.append((f"{treatment}{pair_id}", 0, 10 * pair_id + 2))
    row = treatments.matched_treatment_comparison(
        spark, write_study(tmp_path, subjects, samples)
    ).first()
    ci_margin = 1.96 * math.sqrt(9 - 36 / 12) / 12
    assert (row.n_pairs, row.treatment_rate, row.comparator_rate) == (10, 0.8, 0.2)
    assert row[-4:] == pytest.approx(
        (0.6, 0.5 - ci_margin, 0.5 + ci_margin, 2 * 9 / 256), abs=1e-4
    )
