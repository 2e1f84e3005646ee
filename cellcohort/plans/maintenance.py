"""Maintenance jobs for a stored study: data layout, referential integrity and population panel.

Set the output directory to the data directory to run in place. Tables in a commit become visible
atomically, so an interrupted job leaves the last committed tables intact and can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.quoting import quoted_list
from cellcohort.model import (
    CELL_COUNTS,
    POPULATIONS,
    PROJECTS,
    SAMPLES,
    STUDY_TABLES,
    SUBJECTS,
    TIME_FIELD,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.plans.frequencies import FREQUENCIES, build_frequency_table
from cellcohort.plans.store_checks import PARENT_TABLES
from cellcohort.plans.updates import get_latest_readings
from cellcohort.runtime import staged
from cellcohort.sources.store import Store

# Filter columns for each table, most frequently used first.
LOOKUP_COLUMNS = {
    PROJECTS: (),
    SUBJECTS: ("condition", "treatment", "response", "sex"),
    SAMPLES: ("sample_type", TIME_FIELD),
    CELL_COUNTS: ("population",),
}
EXTENDED_PANEL = (*POPULATIONS, "dendritic_cell", "treg")

REMOVED_ROWS = Table(
    "removed_rows",
    "table_name string, row_key string, cause_table string, cause_id string",
    ("table_name", "row_key"),
)
ADDED_COUNTS = Table("added_counts", CELL_COUNTS.schema, CELL_COUNTS.key)


def arrange_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the study tables for data skipping on cohort, sample type, time and population.

    Each table is range-partitioned and sorted by its lookup columns, then its first key column,
    which spreads skewed lookup values evenly across partitions. Returns summary statistics for
    each combination of lookup values in the rewritten tables.
    """
    source = Store(spark, data_dir)
    store = Store(spark, output_dir)
    tables = {}
    for table, columns in LOOKUP_COLUMNS.items():
        sort_cols = (*columns, table.key[0])
        tables[table] = (
            source.read(table)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
    panel_update = store.panel_change(source.populations())
    store.commit(replace=tables | panel_update, tag="arrange", presorted=STUDY_TABLES)

    summary_dfs = (
        aggregate(
            store.read(table),
            [f"'{table.name}' AS table_name", *columns],
            "count(*) AS n_rows",
            f"min({table.key[0]}) AS first_id",
            f"max({table.key[0]}) AS last_id",
            *(["sum(count) AS total_count"] if table == CELL_COUNTS else []),
        )
        for table, columns in LOOKUP_COLUMNS.items()
    )
    summary_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    lookup_cols = (column for columns in LOOKUP_COLUMNS.values() for column in columns)
    return summary_df.select(
        "table_name", *lookup_cols, "n_rows", "first_id", "last_id", "total_count"
    )


def cascade_removals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    projects: Sequence[str] = (),
    subjects: Sequence[str] = (),
    samples: Sequence[str] = (),
) -> DataFrame:
    """Cascade-delete the given projects, subjects and samples, along with any orphaned rows.

    Each deleted row is upserted into ``removed_rows`` with its cause: the first ID, checking the
    row itself and then its ancestors, that is either requested for deletion or missing. Returns
    every row of the study labeled 'kept' or 'removed'.
    """
    store = Store(spark, output_dir)
    store.seed(Store(spark, data_dir), STUDY_TABLES)
    removal_ids = {
        PROJECTS: projects,
        SUBJECTS: subjects,
        SAMPLES: samples,
        CELL_COUNTS: (),
    }
    with ExitStack() as stack:
        flagged_dfs: dict[Table, DataFrame] = {}
        for table, ids in removal_ids.items():
            df = _add_removal_cause(
                store.read(table), table, ids, flagged_dfs.get(PARENT_TABLES.get(table))
            )
            flagged_dfs[table] = stack.enter_context(staged(df))
        audit_dfs = (
            df.filter("cause IS NOT NULL").selectExpr(
                *_row_identifier_exprs(table), "cause.*"
            )
            for table, df in flagged_dfs.items()
        )
        store.commit(
            replace={
                table: df.filter("cause IS NULL") for table, df in flagged_dfs.items()
            },
            upsert={REMOVED_ROWS: reduce(DataFrame.union, audit_dfs)},
            tag="remove",
        )

    removed_df = store.read(REMOVED_ROWS).selectExpr(
        *REMOVED_ROWS.key, "'removed' AS action", "cause_table", "cause_id"
    )
    retained_dfs = (
        store.read(t).selectExpr(*_row_identifier_exprs(t), "'kept'", "NULL", "NULL")
        for t in removal_ids
    )
    return reduce(DataFrame.union, retained_dfs, removed_df)


def _add_removal_cause(
    df: DataFrame, table: Table, removal_ids: Sequence[str], parents: DataFrame | None
) -> DataFrame:
    """Add a ``cause`` column, null for retained rows. ``parents`` must already have this column."""

    def build_cause_struct(cause_table: Table) -> str:
        return f"struct('{cause_table.name}' AS cause_table, {cause_table.key[0]} AS cause_id)"

    parent_cause_expr = "NULL"
    if parents is not None:
        join_keys = PARENT_TABLES[table].key
        df = join_skewed(
            df,
            parents.selectExpr(*join_keys, "cause", "true AS found"),
            join_keys,
            "left",
        )
        parent_cause_expr = (
            f"if(found, cause, {build_cause_struct(PARENT_TABLES[table])})"
        )
    removal_predicate = (
        f"{table.key[0]} IN ({quoted_list(removal_ids)})" if removal_ids else "false"
    )
    cause_expr = f"if({removal_predicate}, {build_cause_struct(table)}, {parent_cause_expr}) AS cause"
    return df.selectExpr(*table.columns, cause_expr)


def _row_identifier_exprs(table: Table) -> tuple[str, str]:
    return (
        f"'{table.name}' AS table_name",
        f"concat_ws(':', {', '.join(table.key)}) AS row_key",
    )


def extend_population_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    populations: Sequence[str] = EXTENDED_PANEL,
) -> DataFrame:
    """Add populations to a stored study and backfill their latest counts from the readings feed.

    ``populations`` is the complete new panel and must include every stored population. Existing
    counts are never modified. Returns the frequency table with an ``added`` flag for new counts.
    """
    source = Store(spark, data_dir)
    store = Store(spark, output_dir)
    counts_df = source.read(CELL_COUNTS)
    if unmatched_row := counts_df.filter(
        ~counts_df["population"].isin(list(populations))
    ).first():
        raise ValueError(
            f"The study has counts of {unmatched_row.population!r}, which the panel lacks."
        )
    new_populations = [name for name in populations if name not in POPULATIONS]
    readings_df = get_latest_readings(source, new_populations).join(
        source.read(SAMPLES), "sample_id", "left_semi"
    )
    existing_df = counts_df.filter(counts_df["population"].isin(new_populations))

    store.seed(source, [PROJECTS, SUBJECTS, SAMPLES])
    with staged(
        readings_df.join(existing_df, list(CELL_COUNTS.key), "left_anti")
    ) as added_df:
        tables = {CELL_COUNTS: counts_df.unionByName(added_df), ADDED_COUNTS: added_df}
        store.commit(replace=tables | store.panel_change(populations), tag="extend")
    store.commit(
        replace={FREQUENCIES: build_frequency_table(store.read(CELL_COUNTS))},
        tag="extend",
    )

    added_flags_df = store.read(ADDED_COUNTS).selectExpr(
        "sample_id AS sample", "population", "true AS added"
    )
    flagged_df = store.read(FREQUENCIES).join(
        added_flags_df, list(FREQUENCIES.key), "left"
    )
    return flagged_df.selectExpr(
        *FREQUENCIES.key,
        "count",
        "total_count",
        "percentage",
        "nvl(added, false) AS added",
    )
