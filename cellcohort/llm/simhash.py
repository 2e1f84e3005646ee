"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated, then sharded by blocks of their bits so that any two within the
Hamming radius share a shard (Manku et al., 2007). Each shard is indexed as a BK-tree and queried
with its own members. An oversized shard is split into several trees, which are broadcast to the
tasks that hold its other members. A shard that would need many trees, such as a large cluster of
near-duplicates, is first resharded on the bits that vary within it. No matches are lost, and only
fingerprints are shuffled to find them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, struct, xxhash64

from cellcohort.llm import bk_trees
from cellcohort.llm.bk_trees import FINGERPRINT_BITS
from cellcohort.llm.tables import stored
from cellcohort.llm.text import sanitize_text
from cellcohort.llm.workers import make_batch_udf, make_elementwise_udf
from cellcohort.operators.components import (
    EDGES_PER_BATCH,
    combine_batches,
    connected_components,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, fits_broadcast, join_skewed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 256
TREES_PER_SHARD = 16
HASH_SEED = 42
HASHES_PER_STEP = 1 << 15
MAX_KEY_BLOCKS = 3


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with too few words forms a
    single shingle, and a null or blank text has fingerprint zero.
    """
    simhash_udf = make_elementwise_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )
    return simhash_udf(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's smallest key).

    Rows are grouped transitively when their fingerprints differ in at most ``max_distance`` bits.
    Null and blank texts share a fingerprint and therefore a group. Texts are never truncated.
    Duplicate rows each get a result. A null key is grouped like any other, but is ignored when
    choosing the group id. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = stored(
        docs.select(col(key).alias("id"), _fingerprint_column(text, shingle_words))
    )
    labelled = _label_groups(fingerprints, max_distance)
    return labelled.select(col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest key is kept, with null keys ordered last. Ties are broken by a hash
    of the text, and any remaining ties arbitrarily.
    """
    row_id = struct(
        isnull(key).alias("is_null"),
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
    ).alias("id")
    fingerprints = stored(docs.select(row_id, _fingerprint_column(text, shingle_words)))
    id_stats = aggregate(
        _label_groups(fingerprints, max_distance),
        ["id"],
        "bool_or(id <=> component_id) AS stays",
        "count(*) AS copies",
    )
    duplicate_ids = broadcast_if_small(
        stored(id_stats.filter("NOT stays OR copies > 1"))
    )
    rows = docs.select(row_id, struct("*").alias("row"))
    deduplicated = join_skewed(rows, duplicate_ids, ["id"], "left_anti")
    tied_ids = duplicate_ids.filter("stays")
    if not tied_ids.isEmpty():
        representatives = join_skewed(
            rows, tied_ids, ["id"], "left_semi"
        ).dropDuplicates(["id"])
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``(child, parent)`` edges that connect distinct fingerprints within ``max_distance``.

    Each task reduces its matching pairs to star graphs with the same connected components, so a
    dense cluster produces few edges.
    """
    trees = stored(_build_shard_trees(fingerprints, max_distance, tree_size))
    searches = trees.selectExpr("nodes", "edges", "nodes AS probes")

    split_trees = trees.filter("parts > 1")
    n_split_nodes = split_trees.selectExpr("nvl(sum(size(nodes)), 0)").first()[0]
    if n_split_nodes:
        targets = split_trees.selectExpr("shard", "part AS host", "nodes", "edges")
        probes = split_trees.filter("part > 0").selectExpr(
            "shard", "explode(sequence(0, part - 1)) AS host", "nodes AS probes"
        )
        n_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cross_searches = probes.repartition(n_partitions, "shard", "host").join(
            broadcast(targets) if fits_broadcast(n_split_nodes) else targets,
            ["shard", "host"],
        )
        searches = searches.union(cross_searches.select(searches.columns))
    return searches.mapInArrow(
        partial(_find_edges, radius=max_distance), "child bigint, parent bigint"
    )


def build_shard_masks(
    n_fingerprints: int, max_distance: int, tree_size: int
) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    The differing bits affect at most ``max_distance`` blocks, and each mask is one combination of
    the remaining blocks. A larger corpus gets more and wider masks to keep shards small.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - MAX_KEY_BLOCKS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - MAX_KEY_BLOCKS}."
        )
    for key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + key_blocks
        if (
            n_fingerprints >> (FINGERPRINT_BITS * key_blocks // n_blocks)
            <= tree_size // 2
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def assign_shards(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Assign fingerprints to shards so that any two within ``max_distance`` share a shard.

    Returns ``shard``, ``fingerprint`` and ``parts``, the number of trees that the shard needs.
    """
    masks = build_shard_masks(fingerprints.count(), max_distance, tree_size)
    shard_keys = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    members = fingerprints.selectExpr(
        f"explode(array({shard_keys})) AS shard", "fingerprint"
    )
    return _split_dense_shards(members, max_distance, tree_size)


def _fingerprint_column(text: str, shingle_words: int) -> Column:
    return fingerprint(text, shingle_words).alias("fingerprint")


def _label_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each row's group."""
    distinct = stored(aggregate(fingerprints, ["fingerprint"], "min(id) AS least_id"))
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges, "child", "parent").toDF(
        "fingerprint", "component"
    )
    members = distinct.join(components, "fingerprint", "left").selectExpr(
        "fingerprint", "least_id", "nvl(component, fingerprint) AS component"
    )
    component_ids = aggregate(members, ["component"], "min(least_id) AS component_id")
    labels = join_skewed(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_skewed(fingerprints, labels, ["fingerprint"])


def _split_dense_shards(
    members: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Recursively split dense shards while that at least halves their pairs, and add ``parts``."""
    sizes = aggregate(members, ["shard"], f"ceil(count(*) / {tree_size}) AS parts")
    oversized = stored(sizes.filter("parts > 1"))
    assignments = join_skewed(members, oversized, ["shard"], "left").fillna(
        {"parts": 1}
    )
    is_dense = f"parts > {TREES_PER_SHARD}"
    if oversized.filter(is_dense).isEmpty():
        return assignments
    resharded = stored(_reshard(stored(assignments.filter(is_dense)), max_distance))
    replaced = resharded.selectExpr("parent AS shard").distinct()
    return join_skewed(assignments, replaced, ["shard"], "left_anti").unionByName(
        _split_dense_shards(resharded.drop("parent"), max_distance, tree_size)
    )


def _reshard(members: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` of a ``parent`` shard to one new ``shard`` per bit block.

    There are ``max_distance + 1`` blocks. Bits are assigned to them round-robin, starting with
    those that split the parent most evenly, since most bits are identical across near-duplicates.
    A parent is omitted unless its new shards together contain at most half as many pairs.
    """
    n_blocks = max_distance + 1
    bit_sums = ", ".join(
        f"sum(getbit(fingerprint, {bit}))" for bit in range(FINGERPRINT_BITS)
    )
    biases_expr = (
        "transform(ones, (n, bit) -> struct(abs(2 * n - size) AS bias, bit AS bit))"
    )
    block_expr = f"filter(sort_array({biases_expr}).bit, (bit, turn) -> turn % {n_blocks} = block)"
    mask_expr = f"aggregate({block_expr}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    bit_counts = aggregate(
        members, ["shard"], "count(*) AS size", f"array({bit_sums}) AS ones"
    )
    masks = bit_counts.selectExpr(
        "shard",
        "size",
        f"transform(sequence(0, {n_blocks - 1}), block -> {mask_expr}) AS masks",
    )
    resharded = join_skewed(members, stored(masks), ["shard"]).selectExpr(
        "shard AS parent",
        "size",
        "fingerprint",
        "explode(transform(masks, mask -> xxhash64(shard, mask, fingerprint & mask))) AS child",
    )
    size_ratios = aggregate(
        resharded, ["parent", "child"], "count(*) / max(size) AS share"
    )
    # Materialise so a retried task cannot round the sum differently and keep only part of a parent.
    pair_ratios = stored(
        aggregate(size_ratios, ["parent"], "sum(share * share) AS share")
    )
    return join_skewed(
        resharded, pair_ratios.filter("share <= 0.5"), ["parent"], "left_semi"
    ).selectExpr("parent", "child AS shard", "fingerprint")


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Build a BK-tree of up to roughly ``tree_size`` nodes for each ``part`` of each ``shard``."""
    parts = aggregate(
        assign_shards(fingerprints, max_distance, tree_size),
        ["shard", "parts", "pmod(xxhash64(fingerprint), parts) AS part"],
        "sort_array(collect_list(fingerprint)) AS nodes",
    )
    edges = make_batch_udf(bk_trees.grow, "array<int>")("nodes")
    return parts.filter("parts > 1 OR size(nodes) > 1").withColumn("edges", edges)


def _find_edges(
    searches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def iter_pairs() -> Iterator[pa.RecordBatch]:
        for batch in searches:
            for probe, node in bk_trees.search(*batch.columns, radius):
                if (is_distinct := probe != node).any():
                    yield pa.record_batch(
                        {"child": probe[is_distinct], "parent": node[is_distinct]}
                    )

    return combine_batches(iter_pairs(), EDGES_PER_BATCH)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
