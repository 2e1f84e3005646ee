"""A blocked Bloom filter (Putze et al., 2007), built by a Spark aggregation.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe reads one cache
line. The size is capped: excess keys raise the false positive rate but never cause false negatives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, transform, xxhash64

from cellcohort.llm.text import prefix_sums
from cellcohort.llm.workers import make_batch_udf

BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
BITS_PER_KEY = 12
MAX_BYTES = 64 << 20


class BlockedBloomFilter:
    """Bloom filter over the string column ``key``, capped at ``max_bytes``."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> None:
        n_bytes = min(df.count() * bits_per_key / 8, max_bytes)
        self._n_blocks = max(1, math.floor(n_bytes / BLOCK_BYTES))
        block_index, bit_pattern = self._hashes(col(key))
        word_aggs = [
            expr(
                f"bit_or(shiftleft(1L, int(shiftright(pattern, {6 * word}) & 63))) AS w{word}"
            )
            for word in range(BLOCK_WORDS)
        ]
        hashed_df = df.select(block_index.alias("block"), bit_pattern.alias("pattern"))
        block_indices, *word_columns = (
            hashed_df.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        blocks = np.zeros((self._n_blocks, BLOCK_WORDS), np.int64)
        blocks[block_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in word_columns]
        )
        self._blocks = df.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(self, key: Column | str) -> Column:
        """Test membership, with no false negatives and about 0.5% false positives by default."""
        blocks = self._blocks

        def probe(block_indices: pa.Array, bit_patterns: pa.Array) -> pa.Array:
            return pa.array(_all_bits_set(blocks.value, block_indices, bit_patterns))

        # Mark as nondeterministic, or Spark propagates the predicate across a join and also
        # probes the keys that the filter was built from.
        return make_batch_udf(probe, "boolean").asNondeterministic()(*self._hashes(key))

    def might_contain_any(self, keys: Column | str) -> Column:
        """Test whether any array element passes ``might_contain``; false for a null array."""
        blocks = self._blocks

        def probe(hashes: pa.Array) -> pa.Array:
            cumulative_hits = prefix_sums(
                _all_bits_set(blocks.value, *hashes.flatten().flatten())
            )
            offsets = prefix_sums(hashes.value_lengths().fill_null(0).to_numpy())
            return pa.array(np.diff(cumulative_hits[offsets]) > 0)

        hashes = transform(keys, lambda key: struct(*self._hashes(key)))
        return make_batch_udf(probe, "boolean")(hashes)

    def _hashes(self, key: Column | str) -> tuple[Column, Column]:
        """Hash a key to a block index and a pattern that holds a six-bit bit position per word."""
        return pmod(xxhash64(key), lit(self._n_blocks)), xxhash64(lit(1), key)


def _all_bits_set(
    blocks: np.ndarray, block_indices: pa.Array, bit_patterns: pa.Array
) -> np.ndarray:
    bit_positions = bit_patterns.to_numpy()[:, None] >> 6 * np.arange(BLOCK_WORDS) & 63
    return (blocks[block_indices.to_numpy()] >> bit_positions & 1).all(axis=1)
