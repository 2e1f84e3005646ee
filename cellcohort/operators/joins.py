"""Join helpers that avoid unnecessary shuffles and handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def has_few_rows(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame can be broadcast. Counting stops once over the limit."""
    return fits_broadcast(df.limit(MAX_BROADCAST_ROWS + 1).count())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, checkpointed DataFrame and add a broadcast hint if it is small enough.

    The planner cannot tell that an aggregate will be small, so it would shuffle the other side of
    the join before the size is known.
    """
    return broadcast(df) if fits_broadcast(df.count()) else df


def lookup_join(delta: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a delta with mostly unique keys to a stored table that may be much larger.

    Spark cannot broadcast the left side of a left join, and would shuffle the whole table. It can
    broadcast a small delta to pre-filter the table with a semi join. For a large delta, both joins
    reuse the same shuffles.
    """
    return delta.join(table.join(delta, list(keys), "left_semi"), list(keys), "left")


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution can always split a hot key in ``df``.

    Spark splits a skewed join only if it shuffled both sides for that join and nothing downstream
    relies on the output partitioning. A join adjacent to a ``groupBy`` on the same keys shares its
    shuffle, so the hot key stays in one task. Adding a hash of the keys to the join condition
    forces separate shuffles without changing the result. A small ``lookup`` is still broadcast.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS key_digest"
    joined = df.selectExpr("*", hash_expr).join(
        lookup.selectExpr("*", hash_expr), ["key_digest", *keys], how
    )
    return joined.drop("key_digest")
