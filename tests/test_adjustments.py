"""Test that matching and imputation remove known biases from synthetic trials."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cellcohort import model
from cellcohort.operators.imputation import pooled_mean_difference
from cellcohort.operators.matching import match_pairs
from cellcohort.plans.treatments import matched_treatment_comparison
from cellcohort.plans.visits import impute_missed_visits
from cellcohort.runtime import create_small_dataframe
from tests.support import assert_same_rows, make_count_rows, write_tables


def test_matching_is_one_to_one_and_maximises_exact_matches_first(spark, many_tasks):
    rng = np.random.default_rng(6)
    arms = rng.choice(["new", "old", "other"], 240, p=[0.45, 0.4, 0.15]).tolist()
    x_values = np.where(rng.random(240) < 1 / 3, 5, rng.integers(60, size=240)).tolist()
    subjects = list(zip(range(240), arms, x_values, strict=True))
    df = create_small_dataframe(spark, subjects, "id bigint, arm string, x bigint")
    pairs = match_pairs(df, "id", "arm", "arm = 'new'", [["x"], ["x div 10"]]).collect()

    assert max(Counter(control.id for _, control in pairs).values()) == 1
    assert (
        max(Counter((treated.id, control.arm) for treated, control in pairs).values())
        == 1
    )
    assert all(t.arm == "new" != c.arm and t.x // 10 == c.x // 10 for t, c in pairs)
    counts = Counter(zip(arms, x_values, strict=True))
    max_exact = sum(
        min(n, counts["new", x]) for (arm, x), n in counts.items() if arm != "new"
    )
    assert (
        sum(treated.x == control.x for treated, control in pairs)
        == max_exact
        < len(pairs)
    )


def test_matching_removes_confounding_by_age(spark, tmp_path):
    """Only young subjects respond, regardless of treatment, and most receive the new treatment."""
    rng = np.random.default_rng(7)
    subjects, samples, counts = [], [], []
    for i in range(400):
        is_young = i % 2 == 0
        treatment = (
            "miraclib" if rng.random() < (0.8 if is_young else 0.2) else "placebo"
        )
        age, response = (31 + i % 7, "yes") if is_young else (71 + i % 7, "no")
        sex = "F" if i % 3 == 0 else "M"
        subjects.append(
            (f"u{i}", f"p{i % 3}", "melanoma", age, sex, treatment, response)
        )
    subjects.append(("unmatched", "p0", "rare", 50, "F", "placebo", "no"))
    subjects.append(("ageless", "p0", "melanoma", 999, "F", "placebo", "no"))
    subjects.append(("waiting", "p0", "melanoma", 33, "F", "placebo", None))
    for subject, *_ in subjects:
        samples.append((subject, subject, "PBMC", 0))
        counts += make_count_rows(
            subject, rng.multinomial(3000, [0.12, 0.22, 0.33, 0.16, 0.17])
        )
    tables = {
        model.SUBJECTS: subjects,
        model.SAMPLES: samples,
        model.CELL_COUNTS: counts,
    }
    data_dir = write_tables(
        tmp_path, tables | {model.PROJECTS: [("p0",), ("p1",), ("p2",)]}
    )

    melanoma, rare = sorted(matched_treatment_comparison(spark, data_dir).collect())
    assert melanoma.n_comparator_subjects == sum(
        row[5] == "placebo" for row in subjects[:400]
    )
    assert melanoma.n_pairs > 60
    assert melanoma.treatment_rate == melanoma.comparator_rate
    assert (melanoma.rate_difference, melanoma.p_value) == (0, 1)
    assert -0.1 < melanoma.ci_low < 0 < melanoma.ci_high < 0.1
    assert melanoma.mean_age_gap < 4 and melanoma.mean_profile_distance < 4
    assert (rare.n_comparator_subjects, rare.n_pairs, rare.rate_difference) == (
        1,
        0,
        None,
    )


def test_imputation_corrects_selective_dropout_bias(spark, tmp_path):
    """Responders end three points higher, but those with a high baseline tend to drop out."""
    rng = np.random.default_rng(9)
    subjects = [("never seen", "p", "melanoma", 50, "F", "miraclib", "no")]
    samples = []
    counts = []
    true_values = {"yes": [], "no": []}
    for i in range(600):
        response = ("yes", "no")[i % 2]
        baseline = rng.normal(30, 5)
        follow_up = baseline + rng.normal(3 if response == "yes" else 0, 1)
        true_values[response].append(follow_up)
        subjects.append((f"u{i}", "p", "melanoma", 50, "F", "miraclib", response))
        dropped_out = rng.random() < (
            0.8 if response == "yes" and baseline > 30 else 0.1
        )
        for day, percentage in (
            [(0, baseline)] if dropped_out else [(0, baseline), (8, follow_up)]
        ):
            samples.append((f"s{i}-{day}", f"u{i}", "PBMC", day))
            n_cells = round(percentage * 100)
            counts += make_count_rows(
                f"s{i}-{day}", (n_cells, 10_000 - n_cells, 0, None, 0)
            )
    data_dir = write_tables(
        tmp_path,
        {
            model.PROJECTS: [("p",)],
            model.SUBJECTS: subjects,
            model.SAMPLES: samples,
            model.CELL_COUNTS: counts,
            model.VISIT_WINDOWS: [("p", "baseline", 0, 0, 0), ("p", "week 1", 7, 5, 9)],
        },
    )

    actual = {
        row.population: row for row in impute_missed_visits(spark, data_dir).collect()
    }
    b_cell = actual["b_cell"]
    true_diff = np.mean(true_values["yes"]) - np.mean(true_values["no"])
    assert {row.visit_name for row in actual.values()} == {"week 1"}
    assert (b_cell.n_observed, b_cell.n_imputed) == (
        len(samples) - 600,
        1201 - len(samples),
    )
    assert b_cell.observed_difference < true_diff - 1.5
    assert b_cell.pooled_difference == pytest.approx(true_diff, abs=0.2)
    assert b_cell.dropout_bias == pytest.approx(
        b_cell.observed_difference - true_diff, abs=0.2
    )
    full_data_se = np.sqrt(
        sum(np.var(arm, ddof=1) / len(arm) for arm in true_values.values())
    )
    assert b_cell.se == pytest.approx(full_data_se, rel=0.1)
    assert (
        b_cell.ci_low < true_diff < b_cell.ci_high
        and 0 < b_cell.missing_information < 0.2
    )
    assert (actual["nk_cell"].n_observed, actual["nk_cell"].pooled_difference) == (
        0,
        None,
    )


def test_pooling_complete_data_matches_difference_in_means(spark):
    values = {"whole": [1.0, 3, 8, 2, 5, 4], "thin": [1.0, 3, 8, None, 5, 4]}
    rows = [(g, i, y, float(i)) for g in values for i, y in enumerate(values[g])]
    df = create_small_dataframe(
        spark, rows, "g string, id int, v double, before double"
    )
    pooled_df = pooled_mean_difference(
        df, ["g"], "id", "id % 2 = 0", "v", "before", (0, 100)
    )
    first_arm, second_arm = np.reshape(values["whole"], (3, 2)).T
    se = np.sqrt((first_arm.var(ddof=1) + second_arm.var(ddof=1)) / 3)
    assert_same_rows(
        pooled_df.select("g", "pooled_difference", "se", "missing_information"),
        [
            ("whole", first_arm.mean() - second_arm.mean(), se, 0.0),
            ("thin", None, None, None),
        ],
    )


@pytest.mark.parametrize("job", [matched_treatment_comparison, impute_missed_visits])
def test_empty_study_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
