from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cellcohort.llm import bk_trees, jobs, simhash
from cellcohort.llm.tables import read_table
from cellcohort.operators import joins
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    read_shared_rows,
    write_corpus,
)
from tests.support import assert_same_rows, tuples


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, radius: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate signed fingerprints that form one dense cluster and several sparse chains."""
    rng = Random(seed)

    def flip_random_bits(value: int, max_flips: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    values = [flip_random_bits(2**63, 5) for _ in range(250)]
    for step in range(150):
        values.append(
            flip_random_bits(values[-1], 4) if step % 15 else rng.getrandbits(64)
        )
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rows = make_edge_case_documents() + read_shared_rows(
        "documents", "doc_id", "text", scale="sf0.001"
    )
    rows += [(500 + n, prose(7, 1500) + " extra" * n + f" {n}") for n in range(8)]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    assert max(map(len, groups.values())) > 2
    expected = []
    for (doc_id, _), value in zip(rows, fingerprints, strict=True):
        member_ids = [
            n
            for (n, _), fp in zip(rows, fingerprints)
            if fp in groups[value] and n is not None
        ]
        expected.append((doc_id, f"{value:016x}", min(member_ids, default=None)))
    actual = jobs.group_near_duplicates(
        spark, write_corpus(tmp_path, "documents", rows)
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_search_finds_neighbors_only_within_same_tree(radius):
    values = make_clustered_fingerprints(radius)
    node_lists = [values[::2], [0, -1, 1, -2], values[1::2], [5]]
    trees = pa.array(node_lists, pa.list_(pa.int64()))
    match_batches = bk_trees.search(trees, bk_trees.grow(trees), trees, radius)
    actual = [
        (a, b)
        for probes, nodes in match_batches
        for a, b in zip(probes, nodes)
        if a < b
    ]
    assert sorted(actual) == sorted(
        p
        for nodes in node_lists
        for p in find_near_duplicate_pairs(sorted(nodes), radius)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_splitting_skewed_shards_preserves_connected_components(
    spark, monkeypatch, many_tasks, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    values = make_clustered_fingerprints(1)
    fingerprints = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = tuples(simhash.link_fingerprints(fingerprints, tree_size=8))
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_near_duplicate_pairs(values)
    )


def test_resharding_bounds_shard_size_and_keeps_near_duplicates_colocated(spark):
    # All values share one block of bits and half of them share a second, so two shards are skewed.
    rng = Random(2)
    base_values = [
        rng.getrandbits(63) & int(digit * 16, 16) for digit in "ec" for _ in range(400)
    ]
    flip_masks = (
        sum(2 << 4 * nibble for nibble in rng.sample(range(16), 3)) for _ in base_values
    )
    values = sorted(
        {
            *base_values,
            *(base ^ mask for base, mask in zip(base_values, flip_masks, strict=True)),
        }
    )
    fingerprints = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    assignments = simhash.assign_shards(fingerprints, tree_size=2).collect()

    assert max(row.parts for row in assignments) <= simhash.TREES_PER_SHARD
    shards = defaultdict(set)
    for row in assignments:
        shards[row.fingerprint].add(row.shard)
    pairs = find_near_duplicate_pairs(values)
    assert len(pairs) >= len(base_values) and all(
        shards[a] & shards[b] for a, b in pairs
    )


def test_skips_resharding_when_it_would_not_reduce_cost(spark):
    values = [(1 << bit,) for bit in range(63)]
    assignments = simhash.assign_shards(
        create_small_dataframe(spark, values, "fingerprint bigint"), tree_size=1
    )
    assert tuples(assignments.selectExpr("count(*)", "max(parts)")) == [(4 * 63, 48)]


@pytest.mark.parametrize(("size", "n_masks"), [(10**5, 4), (10**9, 10), (10**11, 20)])
def test_shard_masks_tolerate_any_three_bit_flips_at_each_corpus_size(size, n_masks):
    masks = simhash.build_shard_masks(size, 3, simhash.TREE_SIZE)
    assert len(masks) == n_masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    a, b, c, d = (prose(seed, 3000) for seed in range(4))
    expected = [(2, a + " more"), (3, b), (3, c), (None, d), (7, None)]
    duplicates = [(5, a), (None, a.upper()), (3, b), (3, b), (None, d), (8, " ")]
    docs = read_table(
        spark, write_corpus(tmp_path, "documents", duplicates + expected), "documents"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.group_near_duplicates(spark, empty_corpus).collect() == []
