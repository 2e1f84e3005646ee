"""Convert between the wide sheet format (one row per sample) and the long normalised tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellcohort.functions.arithmetic import array_from_template, rounded_share, share
from cellcohort.functions.populations import for_each_population, explode_populations
from cellcohort.functions.quoting import identifier, literal
from cellcohort.model import (
    CELL_COUNTS,
    POPULATIONS,
    PROJECTS,
    SAMPLES,
    SUBJECTS,
    Table,
)
from cellcohort.operators.grouping import aggregate, first_per_key

SHEET_TO_STORE_COLUMNS = {
    "project": "project_id",
    "subject": "subject_id",
    "sample": "sample_id",
}
STORE_TO_SHEET_COLUMNS = {
    store_col: sheet_col for sheet_col, store_col in SHEET_TO_STORE_COLUMNS.items()
}
OTHER_COUNTS_COLUMN = "other_counts"


def pivot_counts(
    cell_counts_df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Pivot to one row per ``sample`` with ``total_count`` and a count per population.

    The five standard populations each get a column, and additional ``populations`` go in the
    ``other_counts`` array. Missing counts are null.
    """
    count_template = "sum(if(population = {0}, count, NULL))"
    extra_populations = [
        literal(name) for name in populations if name not in POPULATIONS
    ]
    other_counts_expr = array_from_template(
        f"struct({{0}} AS population, {count_template} AS count)", extra_populations
    )
    return aggregate(
        cell_counts_df,
        ["sample_id AS sample"],
        "sum(count) AS total_count",
        *for_each_population(count_template.format("'{p}'") + " AS {p}"),
        *(
            [f"{other_counts_expr} AS {OTHER_COUNTS_COLUMN}"]
            if extra_populations
            else []
        ),
    )


def unpivot_counts(samples_df: DataFrame) -> DataFrame:
    """Unpivot the population columns into ``population`` and ``count``, dropping null counts."""
    id_cols = [
        column
        for column in samples_df.columns
        if column not in (*POPULATIONS, OTHER_COUNTS_COLUMN)
    ]
    unpivot_expr = explode_populations(count="{p}")
    if OTHER_COUNTS_COLUMN in samples_df.columns:
        standard_counts_expr = array_from_template(
            "struct('{0}' AS population, {0} AS count)", POPULATIONS
        )
        unpivot_expr = f"inline(concat({standard_counts_expr}, {OTHER_COUNTS_COLUMN}))"
    return samples_df.selectExpr(*id_cols, unpivot_expr).filter("count IS NOT NULL")


def unpivot_percentages(samples_df: DataFrame, *, rounded: bool = False) -> DataFrame:
    """Apply ``unpivot_counts`` and add each count's ``percentage`` of ``total_count``."""
    percentage_expr = rounded_share("count") if rounded else share("count")
    return unpivot_counts(samples_df).selectExpr(
        "*", f"{percentage_expr} AS percentage"
    )


def normalise_sheet_rows(
    df: DataFrame,
    order: str = "row_id",
    scope: Sequence[str] = (),
    populations: Sequence[str] = POPULATIONS,
) -> dict[Table, DataFrame]:
    """Split validated, typed sheet rows (one per sample) into the four tables of a study.

    Subjects are deduplicated by keeping their first row by ``order``. ``scope`` lists the columns
    that distinguish studies, which are retained in every table.
    """
    df = df.withColumnsRenamed(SHEET_TO_STORE_COLUMNS)
    subjects_df = df.selectExpr(*scope, *SUBJECTS.columns, order)
    stack_args = ", ".join(
        f"{literal(name)}, {identifier(name)}" for name in sorted(populations)
    )
    unpivot_expr = f"stack({len(populations)}, {stack_args}) AS (population, count)"
    return {
        PROJECTS: df.selectExpr(*scope, "project_id").distinct(),
        SUBJECTS: first_per_key(subjects_df, [*scope, "subject_id"], order).drop(order),
        SAMPLES: df.selectExpr(*scope, *SAMPLES.columns),
        CELL_COUNTS: df.selectExpr(*scope, "sample_id", unpivot_expr),
    }


def build_sorted_counts(
    df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return the cell counts from ``normalise_sheet_rows``, sorted by key within each partition.

    The sort runs before the unpivot, so it handles only one row per sample.
    """
    samples_df = df.withColumnsRenamed(SHEET_TO_STORE_COLUMNS).sortWithinPartitions(
        "sample_id"
    )
    return normalise_sheet_rows(samples_df, populations=populations)[CELL_COUNTS]
