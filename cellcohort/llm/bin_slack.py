"""Minimum bin slack packing (Gupta and Ho, 1999), with seeding from Fleszar and Hindi (2002)."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence


def pack_bins(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin index and offset. Lengths must be between 1 and ``capacity``.

    Each bin is seeded with the longest remaining item, which would be hardest to place later, and
    filled with the items that minimise slack. A pattern is reused while enough items remain.
    """
    pending_by_length = defaultdict(list)
    for item in reversed(range(len(lengths))):
        pending_by_length[lengths[item]].append(item)
    counts = {
        length: len(pending_by_length[length])
        for length in sorted(pending_by_length, reverse=True)
    }
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_id = 0
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(counts, capacity - longest)
        for _ in range(
            min(len(pending_by_length[length]) // n for length, n in pattern.items())
        ):
            offset = 0
            for length in pattern.elements():
                item = pending_by_length[length].pop()
                bin_ids[item], offsets[item] = bin_id, offset
                offset += length
            bin_id += 1
        for length in pattern:
            counts[length] = len(pending_by_length[length])
            if not counts[length]:
                del counts[length]
    return bin_ids, offsets


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the item counts per length that maximise the total without exceeding ``capacity``.

    Uses a bitset in which bit s is set if sum s is reachable. Items of each length are added in
    groups of 1, 2, 4 and so on (binary splitting), covering every count in few steps. Backtracking
    selects a group only when it is required, so lengths earlier in ``counts`` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        if length > capacity:
            continue
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
