from __future__ import annotations

import math
import re
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from cellcohort.functions.arithmetic import rounded_mean, rounded_share
from cellcohort.functions.fields import all_valid, first_validation_error
from cellcohort.functions.tails import (
    chi_square_upper_p,
    exact_rank_sum_two_sided_p,
    sign_test_two_sided_p,
    normal_two_sided_p,
)
from cellcohort.model import (
    MISSING_TOKENS,
    NUMERIC_FIELDS,
    POPULATIONS,
    SHEET_FIELDS,
    SHEET_ROWS,
)
from cellcohort.runtime import create_small_dataframe
from tests.studies import EDGE_CASE_TEXTS
from tests.support import make_sheet_row


def evaluate_expression(spark, expression: str, schema: str, rows: list[tuple]) -> list:
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def reference_violated_rule(field: str, text: str | None) -> str | None:
    if text is None or text in MISSING_TOKENS:
        return None if field == "response" else "not_null"
    if field in NUMERIC_FIELDS and not re.fullmatch(r"-?[0-9]{1,12}(\.0+)?", text):
        return "integer"
    if text not in {"sex": ("M", "F"), "response": ("yes", "no")}.get(field, (text,)):
        return "domain"
    return "non_negative" if field in POPULATIONS and float(text) < 0 else None


def test_validation_matches_reference_on_edge_cases_in_every_field(spark):
    cases = [(field, text) for field in SHEET_FIELDS for text in EDGE_CASE_TEXTS]
    rows = [make_sheet_row(0, **{field: text}) for field, text in cases]
    errors = [
        (rule := reference_violated_rule(field, text)) and f"{field}:{rule}"
        for field, text in cases
    ]
    assert (
        evaluate_expression(spark, first_validation_error(), SHEET_ROWS.schema, rows)
        == errors
    )
    assert evaluate_expression(spark, all_valid(), SHEET_ROWS.schema, rows) == [
        not e for e in errors
    ]


def test_shares_round_half_up_on_the_exact_quotient(spark):
    cases = [
        (1, 128),
        (1, 3),
        (0, 5),
        (201, 2_000_000),
        (10**16, 128 * 10**16),
        (2**62, 2**63 - 1),
    ]
    cases += [(10**16 - 1, 128 * 10**16), (4 * 10**12 - 1, 4 * 10**12 - 1)]
    expected = [
        math.floor(Fraction(c * 10**6, t) + Fraction(1, 2)) / 10**4 for c, t in cases
    ]
    actual = evaluate_expression(
        spark, rounded_share("c", "t"), "c bigint, t bigint", [*cases, (0, 0)]
    )
    assert actual == [*expected, None]
    assert actual[0] == 0.7813


def test_means_round_half_even_on_the_exact_quotient(spark):
    cases = [
        (535, 200),
        (533, 200),
        (1, 8),
        (3, 8),
        (400, 3),
        (1999, 2000),
        (2**63 - 1, 1),
        (0, 0),
    ]
    actual = evaluate_expression(
        spark, rounded_mean("t", "n"), "t bigint, n bigint", cases
    )
    expected = ["2.68", "2.66", "0.12", "0.38", "133.33", "1.00", f"{2**63 - 1}.00"]
    assert actual == [*map(Decimal, expected), None]


def test_normal_p_value_is_accurate_until_clamped_to_zero(spark):
    z_scores = [0.0, -0.3, 1.96, 8.0, -25.0, 37.0]
    rows = [(z,) for z in [*z_scores, 37.2, None]]
    actual = evaluate_expression(spark, normal_two_sided_p("z"), "z double", rows)
    assert actual[:-2] == pytest.approx(
        [math.erfc(abs(z) / 2**0.5) for z in z_scores], 1e-12, abs=0
    )
    assert actual[-2:] == [0.0, None]


def test_chi_square_p_value_matches_closed_forms(spark):
    cases = [(0.0, 3), (3.84, 1), (9.0, 2), (18.467, 4), (1e9, 4)]
    expected = [1, math.erfc(1.92**0.5), math.exp(-4.5), math.exp(-9.2335) * 10.2335, 0]
    actual = evaluate_expression(
        spark, chi_square_upper_p("x", "k"), "x double, k bigint", cases
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_sign_test_p_value_matches_binomial_sum(spark):
    cases = [(0, 0), (0, 1), (3, 3), (0, 6), (9, 2), (40, 61)]
    expected = [
        min(
            1, 2 * sum(math.comb(a + b, k) for k in range(min(a, b) + 1)) / 2 ** (a + b)
        )
        for a, b in cases
    ]
    actual = evaluate_expression(
        spark, sign_test_two_sided_p("a", "b"), "a bigint, b bigint", cases
    )
    assert actual == pytest.approx(expected, rel=1e-10)


def compute_exact_p_values(spark, cases: list[tuple[int, int, int]]) -> list[float]:
    schema = "u bigint, m bigint, n bigint"
    return evaluate_expression(
        spark, exact_rank_sum_two_sided_p("u", "m", "n"), schema, cases
    )


def test_exact_rank_sum_p_value_matches_enumeration(spark):
    cases, expected = [], []
    for n_small, n_large in [(1, 1), (1, 6), (2, 2), (3, 3), (3, 20), (5, 7), (8, 9)]:
        rank_combinations = combinations(range(n_small + n_large), n_small)
        u_values = [sum(ranks) - math.comb(n_small, 2) for ranks in rank_combinations]
        for u in range(n_small * n_large // 2 + 1):
            cases.append((u, n_small, n_large))
            expected.append(
                min(1, 2 * sum(value <= u for value in u_values) / len(u_values))
            )
    assert compute_exact_p_values(spark, cases) == pytest.approx(expected, rel=1e-12)


def test_exact_rank_sum_p_value_handles_very_large_arm(spark):
    n_large = 10**12
    # At this arm size, U / n_large is effectively a sum of eight uniform variables (Irwin-Hall).
    cdf_at_three = (3**8 - 8 * 2**8 + 28) / math.factorial(8)
    actual = compute_exact_p_values(
        spark, [(0, 8, n_large), (3 * n_large, 8, n_large), (41, 1, n_large)]
    )
    expected = [2 / math.comb(n_large + 8, 8), 2 * cdf_at_three, 2 * 42 / (n_large + 1)]
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)
