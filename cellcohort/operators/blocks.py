"""Partition sampling units, such as subjects, into blocks for cluster resampling.

Rows are not replicated per resample: each task draws all resamples for one block, and Spark sums
the results. A resample's draws are first allocated to blocks by recursive bisection. Each split
has its own seed, so tasks compute consistent allocations independently. The draws have the same
distribution as resampling directly from the whole group, regardless of block size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cellcohort.operators.ordering import add_row_numbers

UNITS_PER_BLOCK = 50_000

SplitFunction = Callable[[np.random.Generator, np.ndarray, int, int], np.ndarray]


def assign_blocks(
    units: DataFrame, keys: Sequence[str], units_per_block: int
) -> DataFrame:
    """Add each unit's ``block``, index within it (``member``) and group size (``n_units``)."""
    return add_row_numbers(units, keys, ["unit"]).selectExpr(
        *units.columns,
        f"(position - 1) div {units_per_block} AS block",
        f"int((position - 1) % {units_per_block}) AS member",
        "group_size AS n_units",
    )


@dataclass(frozen=True)
class Block:
    """One block of a group. Its random draws are deterministic across tasks."""

    seed: int
    group: tuple
    number: int
    n_units: int
    units_per_block: int

    @property
    def size(self) -> int:
        """The number of units in this block."""
        return self._units_in(self.number, self.number + 1)

    def generator(self) -> np.random.Generator:
        """Return a seeded random number generator for draws within this block."""
        return self._generator(self.number, self.number + 1)

    def share(self, draws: np.ndarray, split: SplitFunction) -> np.ndarray:
        """Return how many of each resample's ``draws`` from the whole group fall in this block."""
        start = 0
        end = -(-self.n_units // self.units_per_block)
        while end - start > 1:
            middle = (start + end) // 2
            sizes = self._units_in(start, middle), self._units_in(middle, end)
            lower_draws = split(self._generator(start, end), draws, *sizes)
            if self.number < middle:
                draws, end = lower_draws, middle
            else:
                draws, start = draws - lower_draws, middle
        return draws

    def _units_in(self, start: int, end: int) -> int:
        return (
            min(end * self.units_per_block, self.n_units) - start * self.units_per_block
        )

    def _generator(self, start: int, end: int) -> np.random.Generator:
        group_hashes = (zlib.crc32(str(part).encode()) for part in self.group)
        return np.random.default_rng([self.seed, *group_hashes, start, end])


def with_replacement(
    random: np.random.Generator, draws: np.ndarray, lower: int, upper: int
) -> np.ndarray:
    """Sample how many draws with replacement fall in the ``lower`` rather than ``upper`` units."""
    return random.binomial(draws, lower / (lower + upper))


def without_replacement(
    random: np.random.Generator, draws: np.ndarray, lower: int, upper: int
) -> np.ndarray:
    """Sample how many draws without replacement fall in the ``lower`` units.

    Unlike NumPy's hypergeometric sampler, this is not limited to a billion units. Each round
    selects every unit in the pool with probability 0.5. If the selection fits within the remaining
    draws, it is accepted and removed from the pool. Otherwise it becomes the new pool.
    """
    pool = np.tile([[lower], [upper]], len(draws))
    remaining = draws.copy()
    lower_draws = np.zeros_like(draws)
    while remaining.any():
        selected = random.binomial(pool, 0.5)
        is_accepted = selected.sum(axis=0) <= remaining
        lower_draws += selected[0] * is_accepted
        remaining -= selected.sum(axis=0) * is_accepted
        pool = np.where(is_accepted, pool - selected, selected)
    return lower_draws
