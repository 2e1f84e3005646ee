"""Streaming jobs for incoming sheet rows. Late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.fields import all_present, number_or_null
from cellcohort.model import (
    CELL_COUNTS,
    DEFAULT_COHORT,
    PROJECTS,
    QUARANTINED_ROWS,
    SAMPLES,
    SHEET_ROWS,
    SUBJECTS,
    TIME_FIELD,
    Cohort,
    Table,
)
from cellcohort.operators.grouping import aggregate, first_per_key
from cellcohort.operators.reshape import (
    SHEET_TO_STORE_COLUMNS,
    normalise_sheet_rows,
    build_sorted_counts,
)
from cellcohort.operators.sieve import split_by_bloom_filter
from cellcohort.plans.cohorts import filter_by_labels
from cellcohort.plans.loading import get_accepted_rows, validate_rows, get_rejected_rows
from cellcohort.runtime import checkpoint, staged
from cellcohort.sources.store import TOMBSTONE_COLUMN, Store
from cellcohort.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    add_to_totals,
    deduplicate_stream,
    read_feed,
    run_feed,
)

# Each sample's source sheet row, along with that row's subject attributes.
ACCEPTED_ROWS = Table(
    "kept_rows",
    f"sample_id string, row_id bigint, {SUBJECTS.schema}",
    SAMPLES.key,
    also_found_by=SUBJECTS.key,
)
# These two state tables let a micro-batch avoid reading other rows for its subjects and projects.
FIRST_ROWS = Table(
    "subject_first_rows", "subject_id string, row_id bigint", SUBJECTS.key
)
PROJECT_SIZES = Table("project_sizes", "project_id string, n_rows bigint", PROJECTS.key)
BASELINE_COUNTS = Table(
    "baseline_counts",
    "project string, n_samples bigint, n_subjects bigint, n_responders bigint,"
    " n_nonresponders bigint, n_male bigint, n_female bigint",
    ("project",),
)


def stream_load_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally load the four study tables from a stream of sheet rows.

    The tables always match the output of ``load_study`` for the rows received so far, regardless
    of arrival order or batching. Invalid rows are written to ``quarantined_rows``. Returns each
    subject with their sample count and total cell count.
    """
    store = Store(spark, output_dir)
    written_by_stream = store.has(FIRST_ROWS) and store.last_tag(
        FIRST_ROWS
    ) == store.last_tag(SAMPLES)
    if store.has(SAMPLES) and not written_by_stream:
        raise ValueError(
            f"Another job wrote the samples in {store.folder.root}, so the stream cannot tell"
            " which sheet rows they came from. Give it a folder of its own."
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        with (
            staged(
                get_accepted_rows(batch).withColumnsRenamed(SHEET_TO_STORE_COLUMNS),
                spark,
            ) as candidates,
            staged(_select_rows_to_upsert(candidates, store)) as upserts,
        ):
            subjects = checkpoint(_get_subject_changes(upserts, store))
            projects = checkpoint(_get_project_changes(upserts, store))
            changes = normalise_sheet_rows(upserts) | {
                ACCEPTED_ROWS: upserts,
                QUARANTINED_ROWS: get_rejected_rows(batch),
            }
            changes |= {SUBJECTS: subjects, FIRST_ROWS: subjects}
            changes |= {PROJECTS: projects, PROJECT_SIZES: projects}
            changes[CELL_COUNTS] = build_sorted_counts(upserts)
            store.commit(upsert=changes, tag=tag, presorted=[CELL_COUNTS])

    validated_rows = validate_rows(read_feed(spark, data_dir, SHEET_ROWS, pace))
    run_feed(
        validated_rows.selectExpr("*", "is_valid AS is_accepted"),
        "load",
        store,
        process_batch,
        pace,
    )

    sample_totals = aggregate(
        store.read_or_empty(CELL_COUNTS), ["sample_id"], "sum(count) AS cells"
    )
    subject_totals = aggregate(
        store.read_or_empty(SAMPLES).join(sample_totals, "sample_id"),
        ["subject_id"],
        "count(*) AS n_samples",
        "sum(cells) AS total_count",
    )
    return store.read_or_empty(SUBJECTS).join(subject_totals, "subject_id")


def _get_first_row_per_sample(df: DataFrame) -> DataFrame:
    """Return the first row per sample, shuffling full rows only for possible duplicates."""
    row_counts = aggregate(df, ["sample_id"], "count(*) AS n")
    possible_duplicates, unique_rows = split_by_bloom_filter(
        df, checkpoint(row_counts.filter("n > 1").select("sample_id"))
    )
    return unique_rows.unionByName(
        first_per_key(possible_duplicates, ["sample_id"], "row_id")
    )


def _select_rows_to_upsert(candidates: DataFrame, store: Store) -> DataFrame:
    """Return rows that add a sample or precede its stored row, with the ids they replace."""
    existing_rows = store.find(
        ACCEPTED_ROWS, candidates.select("sample_id")
    ).selectExpr(
        "sample_id",
        *(f"{c} AS old_{c}" for c in ("row_id", "subject_id", "project_id")),
    )
    first_rows = _get_first_row_per_sample(candidates)
    return first_rows.join(existing_rows, "sample_id", "left").filter(
        "nvl(row_id < old_row_id, true)"
    )


def _get_subject_changes(upserts: DataFrame, store: Store) -> DataFrame:
    """Return upserts for subjects with a new first row and tombstones for those with no rows."""
    columns = ["row_id", *SUBJECTS.columns]
    affected_subjects = upserts.selectExpr(
        "explode(array(subject_id, old_subject_id)) AS subject_id"
    )
    first_rows = store.find(FIRST_ROWS, affected_subjects)
    replaced_ids = upserts.selectExpr("old_row_id AS row_id").dropna()

    # Look up a subject's other rows only if their first row was replaced.
    stale_subjects = checkpoint(
        first_rows.join(replaced_ids, "row_id", "left_semi").select("subject_id")
    )
    remaining_rows = store.find(ACCEPTED_ROWS, stale_subjects).join(
        replaced_ids, "row_id", "left_anti"
    )
    candidates = upserts.select(*columns).union(remaining_rows.select(*columns))
    first_candidates = first_per_key(candidates, ["subject_id"], "row_id").join(
        stale_subjects, "subject_id", "full"
    )
    remaining_first_rows = first_rows.join(replaced_ids, "row_id", "left_anti")
    return (
        first_candidates.join(
            remaining_first_rows.withColumnRenamed("row_id", "to_beat"),
            "subject_id",
            "left",
        )
        .filter("nvl(row_id < to_beat, true)")
        .selectExpr(*columns, f"row_id IS NULL AS {TOMBSTONE_COLUMN}")
    )


def _get_project_changes(upserts: DataFrame, store: Store) -> DataFrame:
    """Return updated accepted-row counts for affected projects, with tombstones for empty ones."""
    deltas = upserts.selectExpr(
        "stack(2, project_id, 1L, old_project_id, -1L) AS (project_id, n_rows)"
    ).dropna()
    stored_counts = store.find(PROJECT_SIZES, deltas.select("project_id"))
    updated_counts = aggregate(
        deltas.union(stored_counts), ["project_id"], "sum(n_rows) AS n_rows"
    )
    return updated_counts.selectExpr("*", f"n_rows = 0 AS {TOMBSTONE_COLUMN}")


def stream_baseline_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = DEFAULT_COHORT,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running baseline enrolment counts per project from unvalidated rows.

    Redelivered samples and subjects are deduplicated. Each row is evaluated independently, so a
    subject with conflicting rows is counted under both responses or sexes.
    """
    store = Store(spark, output_dir)
    baseline = filter_by_labels(
        read_feed(spark, data_dir, SHEET_ROWS, pace), **vars(cohort)
    ).filter(
        f"{number_or_null(TIME_FIELD)} = 0 AND {all_present('project', 'subject', 'sample')}"
    )
    unpivoted = baseline.selectExpr(
        "project",
        """stack(4,
            'n_samples', sample,
            'n_subjects', subject,
            decode(response, 'yes', 'n_responders', 'no', 'n_nonresponders'), subject,
            decode(sex, 'M', 'n_male', 'F', 'n_female'), subject) AS (counter, id)""",
    ).filter("counter IS NOT NULL")

    def process_batch(batch: DataFrame, tag: str) -> None:
        counter_exprs = (
            f"bigint(counter = '{c}') AS {c}" for c in BASELINE_COUNTS.columns[1:]
        )
        add_to_totals(
            store, BASELINE_COUNTS, batch.selectExpr("project", *counter_exprs), tag
        )

    run_feed(
        deduplicate_stream(unpivoted), BASELINE_COUNTS.name, store, process_batch, pace
    )
    return store.read_or_empty(BASELINE_COUNTS)
