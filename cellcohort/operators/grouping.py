"""Helpers for grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """Apply ``groupBy`` and ``agg`` using SQL expression strings, similar to ``selectExpr``."""
    return df.groupBy(*map(expr, by)).agg(*map(expr, expressions))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order``.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    deduplicated = aggregate(
        df, keys, f"min_by(struct({value_columns}), {order}) AS first"
    )
    return deduplicated.selectExpr(*keys, "first.*")
