"""Exact ranks, medians, quartiles and box plots for groups of any size.

All are computed from a group's *distribution*: one row per distinct ``value`` with its count ``n``,
the count ``n_below`` of smaller values and the group's count ``n_total``. Equal values are
aggregated before the shuffle, and no task holds more than a slice of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, join_skewed
from cellcohort.operators.ordering import add_running_totals
from cellcohort.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The 1-based position of quantile p: definitions 7 and 5 of Hyndman and Fan (1996).
QUANTILE_POSITION_EXPRS = {
    "linear": "((n_total - 1) * {p}D + 1)",
    "hazen": "least(greatest(n_total * {p}D + 0.5D, 1), n_total)",
}
LOW_FENCE = "(q1 - 1.5D * (q3 - q1))"
HIGH_FENCE = "(q3 + 1.5D * (q3 - q1))"
MAX_ROWS_SORTED_IN_MEMORY = 10_000


def compute_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the distribution of ``value_expr`` in each group, excluding null and NaN.

    ``count_conditions`` maps column names to predicates, giving conditional counts instead of ``n``.
    """
    count_conditions = count_conditions or {"n": "true"}
    histogram_df = aggregate(
        df.filter(f"{value_expr} IS NOT NULL AND NOT isnan({value_expr})"),
        [*group_cols, f"{value_expr} AS value"],
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    return add_running_totals(histogram_df, group_cols, "value", list(count_conditions))


def value_at_position(position: str, count_col: str = "n") -> str:
    """Return a SQL aggregate for a distribution's value at a 1-based position in sorted order."""
    return f"max(if({count_col}_below < {position} AND {position} <= {count_col}_below + {count_col}, value, NULL))"


def median(count_col: str = "n") -> str:
    """Return a SQL aggregate for a distribution's median, using the counts in ``count_col``."""
    lower = f"({count_col}_total + 1) div 2"
    upper = f"{count_col}_total div 2 + 1"
    return f"({value_at_position(lower, count_col)} + {value_at_position(upper, count_col)}) / 2"


def compute_quartiles(
    distribution_df: DataFrame, group_cols: Sequence[str], method: str = "linear"
) -> DataFrame:
    """Return ``n``, ``q1``, ``median`` and ``q3`` for each group of a distribution."""
    if method not in QUANTILE_POSITION_EXPRS:
        raise ValueError(
            f"method must be one of {sorted(QUANTILE_POSITION_EXPRS)}, not {method!r}"
        )

    def interpolate_quantile(p: float) -> str:
        position = QUANTILE_POSITION_EXPRS[method].format(p=p)
        lower = value_at_position(f"floor({position})")
        upper = value_at_position(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    quartile_exprs = (
        f"{interpolate_quantile(p)} AS {name}" for name, p in QUARTILES.items()
    )
    return aggregate(distribution_df, group_cols, "sum(n) AS n", *quartile_exprs)


def compute_box_stats(
    distribution_df: DataFrame, group_cols: Sequence[str], method: str = "linear"
) -> DataFrame:
    """Compute Tukey box plot statistics for each group: quartiles, whiskers and outlier count.

    Whiskers extend to the furthest value within 1.5 IQR of the box and never end inside it.
    """
    return aggregate(
        join_skewed(
            distribution_df,
            compute_quartiles(distribution_df, group_cols, method).drop("n"),
            group_cols,
        ),
        [*group_cols, *QUARTILES],
        "sum(n) AS n",
        f"least(q1, min(if(value >= {LOW_FENCE}, value, NULL))) AS whisker_low",
        f"greatest(q3, max(if(value <= {HIGH_FENCE}, value, NULL))) AS whisker_high",
        f"sum(if(value BETWEEN {LOW_FENCE} AND {HIGH_FENCE}, 0, n)) AS n_outliers",
    ).selectExpr(
        *group_cols, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )


def with_centred_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rank``: the rank by ``value_col``, averaged over ties, minus the group's mean rank."""
    df = checkpoint(df)
    ranks_df = compute_distribution(df, group_cols, value_col).selectExpr(
        *group_cols, f"value AS {value_col}", "n_below + (n - n_total) / 2 AS rank"
    )
    return join_skewed(df, ranks_df, [*group_cols, value_col])


def compute_group_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    max_rows_in_memory: int = MAX_ROWS_SORTED_IN_MEMORY,
) -> DataFrame:
    """Compute the exact median of each of ``value_cols``, optimised for many, mostly small groups.

    Groups are counted first. Small groups are sorted in memory in a single aggregation, and only
    large groups use a distribution. ``group_cols`` must not contain nulls.
    """
    df = checkpoint(df.selectExpr(*group_cols, *value_cols))
    group_sizes_df = aggregate(df, group_cols, "count(*) AS n")
    large_keys_df = checkpoint(
        group_sizes_df.filter(f"n > {max_rows_in_memory}").drop("n")
    )
    if large_keys_df.isEmpty():
        return _compute_medians_in_memory(df, group_cols, value_cols)
    large_keys_df = broadcast_if_small(large_keys_df)
    small_groups_df = join_skewed(df, large_keys_df, group_cols, "left_anti")
    large_groups_df = join_skewed(df, large_keys_df, group_cols, "left_semi")
    return _compute_medians_in_memory(
        small_groups_df, group_cols, value_cols
    ).unionByName(_compute_medians_distributed(large_groups_df, group_cols, value_cols))


def _compute_medians_in_memory(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    sorted_values_df = aggregate(
        df, group_cols, *(f"sort_array(collect_list({v})) AS {v}" for v in value_cols)
    )
    median_template = (
        "(get({v}, (size({v}) - 1) div 2) + get({v}, size({v}) div 2)) / 2 AS {v}"
    )
    return sorted_values_df.selectExpr(
        *group_cols, *(median_template.format(v=v) for v in value_cols)
    )


def _compute_medians_distributed(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    key_cols = [*group_cols, "_column"]
    unpivoted_df = df.unpivot(list(group_cols), list(value_cols), "_column", "_cell")
    medians_df = aggregate(
        compute_distribution(unpivoted_df, key_cols, "_cell"),
        key_cols,
        f"{median()} AS _median",
    )
    return aggregate(
        medians_df,
        group_cols,
        *(f"max(if(_column = '{v}', _median, NULL)) AS {v}" for v in value_cols),
    )
