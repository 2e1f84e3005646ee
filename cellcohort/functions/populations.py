"""Expand SQL expression templates for each cell population.

Jobs stay in wide format (one row per sample), which shuffles a fifth as many rows, and unpivot to
one row per population as late as possible. In templates, ``{p}`` is the population name.
"""

from __future__ import annotations

from cellcohort.functions.arithmetic import share
from cellcohort.model import POPULATIONS

SHARE = share("{p}")
HAS_ALL_POPULATIONS = " AND ".join(
    f"{population} IS NOT NULL" for population in POPULATIONS
)


def for_each_population(*templates: str) -> list[str]:
    """Return one SQL expression per template and population."""
    return [
        template.format(p=population)
        for template in templates
        for population in POPULATIONS
    ]


def explode_populations(**templates: str) -> str:
    """Return SQL that unpivots populations into rows in name order, one column per template."""
    stack_args = [
        expr
        for population in sorted(POPULATIONS)
        for expr in (
            f"'{population}'",
            *(t.format(p=population) for t in templates.values()),
        )
    ]
    return f"stack({len(POPULATIONS)}, {', '.join(stack_args)}) AS (population, {', '.join(templates)})"
