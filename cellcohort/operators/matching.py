"""One-to-one coarsened exact matching (Iacus, King and Porro, 2012)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cellcohort.operators.ordering import add_row_numbers
from cellcohort.runtime import checkpoint


def match_pairs(
    df: DataFrame,
    key: str,
    arm: str,
    is_treated: str,
    strata: Sequence[Sequence[str]],
    seed: int = 0,
) -> DataFrame:
    """Match treated rows to rows of every other arm, returning structs ``treated`` and ``other``.

    ``strata`` holds lists of expressions to match on, ordered from strictest to loosest. Each list
    is applied to the rows that are still unmatched. Within a stratum, each arm is numbered in a
    seeded random order and joined on row number, which avoids generating candidate pairs. A treated
    row has at most one match per arm, and any other row at most one overall. ``df`` is read once
    per list.
    """
    row_struct = f"struct({', '.join(df.columns)})"
    unmatched, matches = df, []
    for expressions in strata:
        stratified = unmatched.selectExpr(
            "*",
            f"struct({', '.join(expressions)}) AS stratum",
            f"xxhash64({seed:d}L, {key}) AS lot",
        )
        numbered = add_row_numbers(stratified, ["stratum", arm], ["lot", key])
        join_keys = ["stratum", "position"]
        treated = numbered.filter(is_treated).selectExpr(
            *join_keys, f"{row_struct} AS treated"
        )
        controls = numbered.filter(f"NOT ({is_treated})").selectExpr(
            *join_keys, f"{row_struct} AS other"
        )
        pairs = checkpoint(
            controls.join(treated, join_keys).selectExpr("treated", "other")
        )
        matches.append(pairs)
        matched_keys = pairs.selectExpr(
            f"explode(array(treated.{key}, other.{key})) AS {key}"
        )
        unmatched = unmatched.join(matched_keys, key, "left_anti")
    return reduce(DataFrame.union, matches)
