"""SQL expressions for percentages and means, rounded on exact quotients rather than doubles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Below this total, count * 2,000,000 does not overflow a bigint.
LARGEST_BIGINT_TOTAL = 4 * 10**12


def share(count: str, total: str = "total_count") -> str:
    """Return SQL for ``count`` as a percentage of ``total``, or null if the total is zero.

    Multiplying before dividing gives equal fractions the same double, so rank tests detect ties.
    """
    return f"({count} * 100D / nullif({total}, 0))"


def rounded_share(count: str, total: str = "total_count") -> str:
    """Return SQL for the percentage rounded half up to four decimals, or null for a zero total."""

    def build_scaled_percentage(sql_type: str) -> str:
        numerator = f"cast({count} AS {sql_type})"
        denominator = f"cast({total} AS {sql_type})"
        return f"({numerator} * 2000000 + {denominator}) div ({denominator} * 2)"

    return f"""CASE
        WHEN {total} >= {LARGEST_BIGINT_TOTAL} THEN {build_scaled_percentage("decimal(20)")}
        WHEN {total} > 0 THEN {build_scaled_percentage("bigint")}
    END / 10000D"""


def rounded_mean(total: str, n: str) -> str:
    """Return SQL for integer ``total`` / ``n`` as a decimal, rounded half to even at two places."""
    fractional_part = f"cast({total} % {n} AS decimal(19)) / cast({n} AS decimal(18))"
    return f"if({n} > 0, {total} div {n} + bround({fractional_part}, 2), NULL)"


def double(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def array_from_template(template: str, items: Iterable[str]) -> str:
    """Build a SQL array by formatting the template with each item."""
    return f"array({', '.join(template.format(item) for item in items)})"


def double_array(values: Iterable[float]) -> str:
    """Format values as a SQL array of double literals without losing precision."""
    return array_from_template("{}", map(double, values))


def dot_product(left: Iterable[str], right: Iterable[str]) -> str:
    """Return SQL for the dot product of two equal-length lists of expressions."""
    return (
        "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right, strict=True)) + ")"
    )


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Return SQL for the squared Euclidean distance between two vectors of expressions."""
    differences = [f"({a} - {b})" for a, b in zip(left, right, strict=True)]
    return dot_product(differences, differences)
