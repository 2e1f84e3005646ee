"""Find the local maxima of a one-parameter likelihood, which may be multimodal."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

BISECTION_STEPS = 40


def find_local_maxima(
    derivative: Callable[[float], float], grid: Sequence[float]
) -> Iterator[float]:
    """Yield local maxima by bisecting grid intervals where ``derivative`` stops being positive."""
    signs = [(point, derivative(point) > 0) for point in grid]
    for (low, positive_at_low), (high, positive_at_high) in pairwise(signs):
        if positive_at_low and not positive_at_high:
            for _ in range(BISECTION_STEPS):
                midpoint = (low + high) / 2
                low, high = (
                    (midpoint, high) if derivative(midpoint) > 0 else (low, midpoint)
                )
            yield (low + high) / 2
