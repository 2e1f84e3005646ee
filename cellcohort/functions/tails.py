"""Tail probabilities for test statistics, evaluated in the JVM on one row per test.

Spark SQL has no special functions, so these expressions call its bundled Apache Commons Math.
"""

from __future__ import annotations

SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
MIN_P_VALUE = 1e-300
Z_95 = 1.96


def _call_special_function(class_name: str, method: str, *arguments: str) -> str:
    double_args = [f"double({argument})" for argument in arguments]
    call = f"java_method('{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}', '{method}', {', '.join(double_args)})"
    return f"if({' + '.join(double_args)} IS NULL, NULL, double({call}))"


def _flush_to_zero(p_value: str) -> str:
    return f"if({p_value} < {MIN_P_VALUE}, 0D, {p_value})"


def normal_two_sided_p(z: str) -> str:
    """Return SQL for the two-sided p-value of the standard normal statistic ``z``."""
    return _flush_to_zero(_call_special_function("Erf", "erfc", f"abs({z}) / sqrt(2)"))


def chi_square_upper_p(statistic: str, dof: str) -> str:
    """Return SQL for the upper-tail chi-square p-value with ``dof`` degrees of freedom."""
    return _flush_to_zero(
        _call_special_function(
            "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
        )
    )


def sign_test_two_sided_p(n_positive: str, n_negative: str) -> str:
    """Return SQL for the exact two-sided sign test p-value."""
    min_count = f"least({n_positive}, {n_negative})"
    max_count = f"greatest({n_positive}, {n_negative})"
    lower_tail = _call_special_function(
        "Beta", "regularizedBeta", "0.5", max_count, f"{min_count} + 1"
    )
    return f"if({n_positive} = {n_negative}, 1D, least(1D, 2 * {lower_tail}))"


def exact_rank_sum_two_sided_p(u: str, n_small: str, n_large: str) -> str:
    """Return SQL for the exact two-sided Mann-Whitney p-value, given the smaller U and no ties.

    A Gaussian binomial coefficient counts the orderings for each U. By the q-binomial theorem, the
    number with U <= ``u`` is an alternating sum over ``j`` of the restricted partition counts of
    ``u - j * n_large - j * (j + 1) / 2`` with part sizes 1, 1..j and 1..n_small-j. The cost is
    logarithmic in ``u``, so the larger arm can be any size.
    """
    target = f"({u} - j * {n_large} - j * (j + 1) div 2)"
    part_sizes = (
        f"transform(sequence(0, int({n_small})), i -> greatest(1, if(i > j, i - j, i)))"
    )
    lower_tail_count = f"""aggregate(
        filter(sequence(0, int({n_small})), j -> {target} >= 0),
        0D,
        (total, j) -> total + pow(-1, j) * {_count_restricted_partitions(target, part_sizes)})"""
    n_orderings = f"aggregate(sequence(1, {n_small}), 1D, (ways, i) -> ways * ({n_large} + i) / i)"
    return f"least(1D, 2 * {lower_tail_count} / {n_orderings})"


def _count_restricted_partitions(target: str, part_sizes: str) -> str:
    """Return SQL that counts the integer partitions of ``target`` into ``part_sizes``.

    This is the coin change problem: each part can be used any number of times. Multiplicities are
    chosen one bit at a time, least significant first. ``carries[c]`` counts the choices that match
    the target's bits so far and carry ``c`` into the next bit.
    """
    updated_sums = (
        "zip_with(sums, concat(array_repeat(0D, coin), sums), (a, b) -> nvl(a, 0D) + b)"
    )
    sums = f"aggregate({part_sizes}, carries, (sums, coin) -> {updated_sums})"
    return f"""aggregate(
        sequence(0, length(bin({target})) - 1),
        array(1D),
        (carries, digit) -> filter({sums}, (ways, sum) -> sum % 2 = getbit({target}, digit)),
        carries -> carries[0])"""
