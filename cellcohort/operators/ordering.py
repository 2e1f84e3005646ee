"""Row numbers, running totals and trailing windows within groups of any size.

A window partitioned by group sorts each group in one task. These operators range-partition by the
sort key instead, so a large group is spread over many slices of similar size. Slices are processed
independently and combined through a summary with one row per slice and group. Slice boundaries are
estimates, so they are fixed once and affect only load balancing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cellcohort.functions.arithmetic import array_from_template, double_array
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small
from cellcohort.runtime import checkpoint

TRAILING_BLOCK_ROWS = 100_000
SLICE_SKEW_TOLERANCE = 0.1

# Window frames. Peers are the rows that tie with the current one.
CUMULATIVE_ROWS_FRAME = "ROWS UNBOUNDED PRECEDING"
CUMULATIVE_RANGE_FRAME = "RANGE UNBOUNDED PRECEDING"
PEERS_FRAME = "RANGE CURRENT ROW"


def over_clause(
    partition_cols: Sequence[str],
    order: Sequence[str] = (),
    frame: str = CUMULATIVE_ROWS_FRAME,
) -> str:
    """Build an ``OVER`` clause. Without ``order``, the frame is the whole partition."""
    clause = f"PARTITION BY {', '.join(partition_cols)}"
    if order:
        clause += f" ORDER BY {', '.join(order)} {frame}"
    return f"OVER ({clause})"


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    ``order`` should uniquely identify each row within its group.
    """
    sort_cols = [*group_cols, *order]
    sliced_df = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _line",
        )
    )
    slice_stats_df = aggregate(
        sliced_df, ["_slice", *group_cols], "count(*) AS n", "max(_line) AS last_line"
    )
    with_offsets_df = (
        _join_offsets(sliced_df, slice_stats_df, group_cols)
        if group_cols
        else _inline_offsets(sliced_df, slice_stats_df)
    )
    return with_offsets_df.selectExpr(
        *df.columns, "_line + _shift AS position", "group_size"
    )


def _join_offsets(
    sliced_df: DataFrame, slice_stats_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the offset that converts its ``_line`` to a row number within its group."""
    join_key_expr = f"struct(_slice, {', '.join(group_cols)}) AS _part"
    offsets_df = slice_stats_df.selectExpr(
        join_key_expr,
        f"sum(n) {over_clause(group_cols, ['_slice'])} - last_line AS _shift",
        f"sum(n) {over_clause(group_cols)} AS group_size",
    )
    return sliced_df.selectExpr("*", join_key_expr).join(
        broadcast_if_small(checkpoint(offsets_df)), "_part"
    )


def _inline_offsets(sliced_df: DataFrame, slice_stats_df: DataFrame) -> DataFrame:
    """Inline the offsets as an array literal, as a single group has only one per partition."""
    slice_stats = sorted(slice_stats_df.collect())
    offsets = [0] * (slice_stats[-1]["_slice"] + 1 if slice_stats else 1)
    n_rows = 0
    for slice_id, n, last_line in slice_stats:
        n_rows += n
        offsets[slice_id] = n_rows - last_line
    return sliced_df.selectExpr(
        "*",
        f"{array_from_template('{}L', map(str, offsets))}[_slice] AS _shift",
        f"{n_rows}L AS group_size",
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    weight_cols: Sequence[str],
    *,
    ties: bool = False,
) -> DataFrame:
    """Add ``w_below`` (the sum over preceding rows) and ``w_total`` for each weight column ``w``.

    ``order`` must be numeric and non-null. It may repeat within a group only with ``ties``, which
    also adds ``w_tied``, the sum over tied rows. Tied rows share a slice, so many ties cause skew.
    Rows are shuffled once, directly to their slice, unless they are already in a single partition.
    """
    df = checkpoint(df)
    n_slices = df.rdd.getNumPartitions()
    if n_slices > 1:
        sliced_df = _add_slice_offset_rows(
            _assign_quantile_slices(df, order, n_slices), group_cols, weight_cols
        )
        sliced_df = sliced_df.repartitionById(n_slices, "_slice")
    else:
        group_sum_exprs = (
            f"sum({w}) {over_clause(['_slice', *group_cols])} AS {w}_in_group"
            for w in weight_cols
        )
        sliced_df = df.coalesce(1).selectExpr("*", "spark_partition_id() AS _slice")
        sliced_df = sliced_df.selectExpr("*", *group_sum_exprs)
    rows_window, range_window, peers_window = (
        over_clause(["_slice", *group_cols], [order], frame)
        for frame in (CUMULATIVE_ROWS_FRAME, CUMULATIVE_RANGE_FRAME, PEERS_FRAME)
    )
    total_exprs = []
    for w in weight_cols:
        if ties:
            total_exprs.append(
                f"sum({w}) {range_window} - sum({w}) {peers_window} AS {w}_below"
            )
            total_exprs.append(f"sum({w}) {peers_window} AS {w}_tied")
        else:
            total_exprs.append(f"sum({w}) {rows_window} - {w} AS {w}_below")
        total_exprs.append(f"max({w}_in_group) {rows_window} AS {w}_total")
    return sliced_df.selectExpr(*df.columns, *total_exprs).filter(
        f"{order} IS NOT NULL"
    )


def _add_slice_offset_rows(
    sliced_df: DataFrame, group_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add offset rows holding the totals of preceding slices. Their null sort key sorts first."""
    slice_totals_df = aggregate(
        sliced_df,
        ["_slice", *group_cols],
        *(f"sum({w}) AS {w}_here" for w in weight_cols),
    )
    offsets_df = slice_totals_df.selectExpr(
        "_slice",
        *group_cols,
        *(
            f"sum({w}_here) {over_clause(group_cols, ['_slice'])} - {w}_here AS {w}"
            for w in weight_cols
        ),
        *(
            f"sum({w}_here) {over_clause(group_cols)} AS {w}_in_group"
            for w in weight_cols
        ),
    )
    return sliced_df.unionByName(offsets_df, allowMissingColumns=True)


def _assign_quantile_slices(df: DataFrame, order: str, n_slices: int) -> DataFrame:
    """Add ``_slice``, the quantile bucket of each row's ``order``, using binary search.

    Unlike a range partition ID, it is known before the shuffle, so slices can be pre-aggregated.
    """
    probabilities = [i / n_slices for i in range(1, n_slices)]
    bounds = df.approxQuantile(order, probabilities, SLICE_SKEW_TOLERANCE / n_slices)
    sliced_df = df.selectExpr("*", "0 AS _slice", f"{double_array(bounds)} AS _cuts")
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        next_slice_expr = (
            f"if({order} > get(_cuts, _slice + {step - 1}), _slice + {step}, _slice)"
        )
        sliced_df = sliced_df.selectExpr(
            "* EXCEPT (_slice)", f"{next_slice_expr} AS _slice"
        )
    return sliced_df.drop("_cuts")


def add_trailing_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    window_size: int,
    agg_exprs: Mapping[str, str],
    block_rows: int = TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add named aggregates over up to ``window_size`` preceding rows, excluding the current row.

    Groups are split into blocks, and the last rows of each block are replicated into the next.
    """
    block_rows = max(block_rows, window_size)
    own_block_expr = f"(position - 1) div {block_rows}"
    last_block_expr = f"(position - 1 + {window_size}) div {block_rows}"
    frame = f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"
    trailing_window = over_clause([*group_cols, "_block"], ["position"], frame)
    return (
        add_row_numbers(df, group_cols, order)
        .selectExpr(
            "*", f"explode(sequence({own_block_expr}, {last_block_expr})) AS _block"
        )
        .selectExpr(
            "*",
            *(
                f"{expr} {trailing_window} AS {name}"
                for name, expr in agg_exprs.items()
            ),
        )
        .filter(f"_block = {own_block_expr}")
        .select(*df.columns, *agg_exprs)
    )
