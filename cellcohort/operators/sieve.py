"""Filter out non-matching rows before a shuffle when there are too many keys to broadcast.

The keys are stored in a split-block Bloom filter: a table with a row of eight words per block, in
which each key sets one bit per word. Its size is capped. Beyond the cap, only the false positive
rate increases, so the exact join or aggregation downstream gives the same result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cellcohort.operators.grouping import aggregate
from cellcohort.runtime import checkpoint

KEYS_PER_BLOCK = 48
MAX_BLOCKS = 1 << 19
BIT_MASK_EXPRS = {
    f"_word{i}": f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))"
    for i in range(8)
}


class BloomFilterSplit(NamedTuple):
    """Candidate rows (all matches, with a false positive rate of about 1%) and the other rows."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame) -> BloomFilterSplit:
    """Split ``df``, without shuffling it, by whether each row's key may be in ``keys_df``.

    ``keys_df`` must have a single column, whose values should be nearly unique. It is eagerly
    evaluated twice.
    """
    (key_col,) = keys_df.columns
    n_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    digest_expr = f"xxhash64({key_col}) AS _digest"
    block_expr = f"pmod(hash(_digest), {n_blocks}) AS _block"
    hashed_keys_df = (
        keys_df.selectExpr(digest_expr)
        .selectExpr("*", block_expr)
        .repartition("_block")
    )
    word_exprs = (f"bit_or({mask}) AS {word}" for word, mask in BIT_MASK_EXPRS.items())
    bloom_filter_df = broadcast(
        checkpoint(aggregate(hashed_keys_df, ["_block"], *word_exprs))
    )

    probed_df = (
        df.selectExpr("*", digest_expr)
        .selectExpr("*", block_expr)
        .join(bloom_filter_df, "_block", "left")
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in BIT_MASK_EXPRS.items()
    )
    split_dfs = (
        probed_df.filter(f"({all_bits_set}) {predicate}")
        for predicate in ("IS TRUE", "IS NOT TRUE")
    )
    return BloomFilterSplit(
        *(split_df.drop("_digest", "_block", *BIT_MASK_EXPRS) for split_df in split_dfs)
    )
