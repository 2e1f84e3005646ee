"""Rank statistics in plain DuckDB SQL, following their textbook definitions."""

from __future__ import annotations


def erfc(x: str) -> str:
    """Return SQL for the complementary error function.

    Uses a series below 2 and a continued fraction otherwise (Abramowitz and Stegun 7.1.6, 7.1.14).
    """
    term_indices = "range(80, 0, -1)::DOUBLE[]"
    return f"""CASE WHEN {x} < 2
        THEN 1 - 2 / sqrt(pi()) * {x} * exp(-{x} * {x})
            * list_reduce({term_indices}, lambda s, k: 1 + s * 2 * {x} * {x} / (2 * k + 1), 1::DOUBLE)
        ELSE exp(-{x} * {x}) / sqrt(pi()) / list_reduce({term_indices}, lambda s, k: {x} + k / 2 / s, {x})
    END"""


def zero_if_tiny(p_value: str) -> str:
    return f"if(({p_value}) < 1e-300, 0, {p_value})"


def mid_rank(group_cols: str, value: str) -> str:
    return f"""(rank() OVER (PARTITION BY {group_cols} ORDER BY {value})
        + (count(*) OVER (PARTITION BY {group_cols}, {value}) - 1) / 2)"""


def mann_whitney(
    source: str, group_cols: str, value: str = "percentage", family: str = "NULL"
) -> str:
    """Build CTEs, ending in ``tests``, that compare responders and non-responders in ``source``."""
    return f"""
    ranked AS (
        SELECT {group_cols}, response = 'yes' AS is_first, {value} AS v, {mid_rank(group_cols, value)} AS r,
            count(*) OVER (PARTITION BY {group_cols}, {value})::DOUBLE AS tied
        FROM {source}
    ),
    sums AS (
        SELECT {group_cols}, count(*) FILTER (is_first) AS n1, count(*) FILTER (NOT is_first) AS n2,
            median(v) FILTER (is_first) AS responders_median_pct,
            median(v) FILTER (NOT is_first) AS nonresponders_median_pct,
            sum(r) FILTER (is_first) AS rank_sum, sum(tied * tied - 1) AS ties,
            min(v) = max(v) AS all_equal
        FROM ranked GROUP BY ALL
    ),
    statistics AS (
        SELECT *, n1 + n2 AS n, least(n1, n2) AS few, greatest(n1, n2) AS many,
            if(few > 0, rank_sum - n1 * (n1 + 1) / 2, NULL) AS u,
            few <= 8 AND ties = 0 AS is_exact,
            if(is_exact, least(u, n1 * n2 - u), 0)::BIGINT AS low,
            greatest(0, abs(u - n1 * n2 / 2) - 0.5)
                / sqrt(abs(n1 * n2 / 6 * (n + 1 - ties / (n * (n - 1))))) AS x
        FROM sums
    ),
    raw AS (
        SELECT *, CASE
            WHEN u IS NULL THEN NULL
            WHEN all_equal THEN 1
            WHEN is_exact THEN least(1, 2 * list_sum(list_reduce(
                list_transform(range(1, few + 1), lambda i: [i::DOUBLE]),
                lambda ways, i: list_transform(range(1, low + 2), lambda k: list_sum(
                    list_transform(range(k, 0, -i[1]::BIGINT), lambda j: coalesce(ways[j], 0)
                        - coalesce(ways[greatest(0, j - many - i[1]::BIGINT)], 0)))),
                [1::DOUBLE]))
                / list_product(list_transform(range(1, few + 1), lambda i: (many + i) / i)))
            ELSE {zero_if_tiny(erfc("x"))}
        END AS p_value
        FROM statistics
    ),
    scaled AS (
        SELECT *, p_value * count(p_value) OVER (PARTITION BY {family})
            / row_number() OVER (PARTITION BY {family} ORDER BY p_value NULLS LAST) AS stretched
        FROM raw
    ),
    tests AS (
        SELECT {group_cols}, n1 AS n_responders, n2 AS n_nonresponders,
            responders_median_pct, nonresponders_median_pct, u AS mannwhitney_u, p_value,
            min(stretched) OVER (PARTITION BY {family} ORDER BY p_value DESC NULLS FIRST)
                AS p_value_fdr_bh
        FROM scaled
    )"""
