"""Incrementally apply new sheets and recounts to a stored study.

Each job updates the store in its output directory. Missing tables are first copied from the data
directory; pass the same directory for both to update a study in place. A job's changes are
committed atomically, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellcohort.functions.fields import (
    all_valid,
    reading_validation_error,
    sheet_fields,
    cast_validated_fields,
)
from cellcohort.model import (
    CELL_COUNTS,
    COUNT_READINGS,
    POPULATIONS,
    PROJECTS,
    SAMPLES,
    STUDY_TABLES,
    SUBJECTS,
    TIME_FIELD,
    Table,
)
from cellcohort.operators.grouping import aggregate, first_per_key
from cellcohort.operators.joins import join_skewed, lookup_join
from cellcohort.operators.sieve import split_by_bloom_filter
from cellcohort.plans.cohorts import read_with_sheet_names, get_sample_counts
from cellcohort.plans.frequencies import FREQUENCIES, build_frequency_table
from cellcohort.plans.loading import build_sheet_tables, triaged
from cellcohort.runtime import staged
from cellcohort.sources.sheets import read_sheet
from cellcohort.sources.store import TOMBSTONE_COLUMN, Store

# Audit tables for the latest run of each job.
MERGED_SAMPLES = Table(
    "merged_samples", "sample_id string, action string", ("sample_id",)
)
CHANGED_COUNTS = Table(
    "changed_counts", f"{CELL_COUNTS.schema}, previous_count bigint", CELL_COUNTS.key
)
REFRESHED_FREQUENCIES = Table(
    "refreshed_frequencies",
    "sample string, population string, count bigint, total_count bigint, percentage double,"
    " previous_percentage double",
    FREQUENCIES.key,
)
QUARANTINED_READINGS = Table(
    "quarantined_readings", f"{COUNT_READINGS.schema}, reason string"
)

SAMPLE_FIELDS = ("subject", "sample_type", TIME_FIELD, *POPULATIONS)
REFRESH_TAG = "refresh_"


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sheet merge and return the stored sample values that would change."""
    study = Store(spark, data_dir)
    samples = read_with_sheet_names(study, SAMPLES)
    valid = read_sheet(spark, data_dir).filter(all_valid())
    typed = valid.selectExpr("row_id", *cast_validated_fields())
    matched = join_skewed(typed, samples, ["sample"], "left_semi")
    deduplicated = first_per_key(
        matched.selectExpr("row_id", "sample", *SAMPLE_FIELDS), ["sample"], "row_id"
    )
    stored = samples.join(get_sample_counts(study), "sample", "left").selectExpr(
        "sample", *(f"{field} AS stored_{field}" for field in SAMPLE_FIELDS)
    )
    stack_args = ", ".join(
        f"'{f}', string(stored_{f}), string({f})" for f in SAMPLE_FIELDS
    )
    return (
        deduplicated.join(stored, "sample")
        .selectExpr(
            "sample",
            f"stack({len(SAMPLE_FIELDS)}, {stack_args}) AS (field, stored_value, sheet_value)",
        )
        .filter("stored_value IS DISTINCT FROM sheet_value")
    )


def merge_sheet(sheet: DataFrame, store: Store) -> None:
    """Upsert a sheet's samples and counts, and insert any new subjects and projects."""
    populations = store.populations()
    with triaged(sheet, sheet_fields(populations)) as rows:
        tables, quarantine = build_sheet_tables(rows, populations)
        for table in (PROJECTS, SUBJECTS):
            tables[table] = tables[table].join(
                store.read(table), list(table.key), "left_anti"
            )
        audit_tables = quarantine | {
            MERGED_SAMPLES: _add_merge_action(tables[SAMPLES], store)
        }
        store.commit(
            upsert=tables, replace=audit_tables, tag="merge", presorted=[CELL_COUNTS]
        )


def _add_merge_action(samples: DataFrame, store: Store) -> DataFrame:
    """Mark each sample as 'inserted' or 'replaced', without shuffling definitely new samples."""
    stored = store.read(SAMPLES).selectExpr("sample_id", "'replaced' AS action")
    if store.is_small(SAMPLES):
        merged = samples.join(stored, "sample_id", "left")
    else:
        maybe_existing, new_samples = split_by_bloom_filter(
            samples, stored.select("sample_id")
        )
        joined = maybe_existing.join(stored, "sample_id", "left")
        merged = joined.unionByName(new_samples, allowMissingColumns=True)
    return merged.fillna({"action": "inserted"})


def merge_sheet_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new sheet into the stored study instead of rebuilding it.

    Each sample and its counts are upserted from its first valid row. Stored subjects never change.
    Returns every sample of the merged study with its merge action.
    """
    source = Store(spark, data_dir)
    store = Store(spark, output_dir)
    populations = _resolve_store(CELL_COUNTS, store, source).populations()
    sheet = read_sheet(spark, data_dir, sheet_fields(populations))
    store.seed(source, STUDY_TABLES)
    merge_sheet(sheet, store)

    totals = aggregate(
        store.read(CELL_COUNTS), ["sample_id"], "sum(count) AS total_count"
    )
    samples = (
        store.read(SAMPLES)
        .join(totals, "sample_id", "left")
        .join(store.read(MERGED_SAMPLES), "sample_id", "left")
    )
    return join_skewed(
        samples, store.read(SUBJECTS), ["subject_id"], "left"
    ).selectExpr(
        *SAMPLES.columns,
        "project_id",
        "response",
        "total_count",
        "nvl(action, 'kept') AS action",
    )


def _resolve_store(table: Table, store: Store, source: Store) -> Store:
    """Return the output store if it has ``table``, otherwise fall back to ``source``."""
    return store if store.has(table) else source


def get_unusable_readings(source: Store, study: Store) -> DataFrame:
    """Return the distinct count readings that fail validation, each with its ``reason``."""
    known_samples = study.read(SAMPLES).selectExpr("sample_id", "true AS is_known")
    error_expr = reading_validation_error(study.populations())
    readings = join_skewed(
        source.read(COUNT_READINGS), known_samples, ["sample_id"], "left"
    ).selectExpr(
        *COUNT_READINGS.columns,
        f"coalesce({error_expr}, if(is_known, NULL, 'unknown_sample')) AS reason",
    )
    return readings.filter("reason IS NOT NULL").distinct()


def get_latest_readings(source: Store, populations: Sequence[str]) -> DataFrame:
    """Return the count from the latest valid reading for each sample and population."""
    return aggregate(
        source.read(COUNT_READINGS).filter(
            f"{reading_validation_error(populations)} IS NULL"
        ),
        CELL_COUNTS.key,
        "max_by(count, struct(measured_at, reading_id)) AS count",
    )


def changed_counts(
    source: Store, cell_counts: DataFrame, study: Store | None = None
) -> DataFrame:
    """Return the latest readings that differ from ``cell_counts``, for the samples in ``study``."""
    study = study or source
    stored = cell_counts.selectExpr(*CELL_COUNTS.key, "count AS previous_count")
    return (
        lookup_join(
            get_latest_readings(source, study.populations()), stored, CELL_COUNTS.key
        )
        .filter("count IS DISTINCT FROM previous_count")
        .join(study.read(SAMPLES).select("sample_id"), "sample_id")
    )


def upsert_count_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving counts and recounts into the cell-count table.

    The latest measurement is used regardless of arrival order. Readings that are invalid or refer
    to an unknown sample go to ``quarantined_readings``. Returns every count with its upsert action.
    """
    source = Store(spark, data_dir)
    store = Store(spark, output_dir)
    store.seed(source, [CELL_COUNTS])
    study = _resolve_store(SAMPLES, store, source)
    with staged(changed_counts(source, store.read(CELL_COUNTS), study)) as changes:
        audit_tables = {
            CHANGED_COUNTS: changes,
            QUARANTINED_READINGS: get_unusable_readings(source, study),
        }
        store.commit(upsert={CELL_COUNTS: changes}, replace=audit_tables, tag="recount")

    change_log = store.read(CHANGED_COUNTS).selectExpr(
        *CELL_COUNTS.key,
        "previous_count",
        "nvl2(previous_count, 'updated', 'inserted') AS action",
    )
    return (
        store.read(CELL_COUNTS)
        .join(change_log, list(CELL_COUNTS.key), "left")
        .selectExpr(
            *CELL_COUNTS.columns,
            "nvl2(action, previous_count, count) AS previous_count",
            "nvl(action, 'unchanged') AS action",
        )
    )


def refresh_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the frequency table from the stored counts with the feed applied.

    The table is tagged with the version of the counts it was built from, and only samples that were
    recounted or have changed since then are recomputed. One changed count affects all of a sample's
    percentages. Returns the recounted samples' rows, with percentages before and after the feed.
    """
    source = Store(spark, data_dir)
    store = Store(spark, output_dir)
    study = _resolve_store(CELL_COUNTS, store, source)
    counts = study.read(CELL_COUNTS)
    tag = REFRESH_TAG + study.version(CELL_COUNTS)
    stale_ids = _find_stale_samples(store, study)
    if stale_ids is None:
        store.commit(replace={FREQUENCIES: build_frequency_table(counts)}, tag=tag)
        stale_ids = counts.select("sample_id").limit(0)

    with staged(
        changed_counts(source, counts, _resolve_store(SAMPLES, store, source))
    ) as changes:
        affected_ids = stale_ids.union(changes.select("sample_id"))
        with staged(
            counts.join(affected_ids, "sample_id", "left_semi")
        ) as previous_counts:
            unchanged = previous_counts.join(
                changes, list(CELL_COUNTS.key), "left_anti"
            )
            refreshed = build_frequency_table(
                unchanged.unionByName(changes.select(*CELL_COUNTS.columns))
            )
            stored = store.read(FREQUENCIES).join(
                affected_ids.toDF("sample"), "sample", "left_semi"
            )
            deletes = stored.join(refreshed, list(FREQUENCIES.key), "left_anti")
            upserts = refreshed.withColumn(TOMBSTONE_COLUMN, lit(False)).unionByName(
                deletes.withColumn(TOMBSTONE_COLUMN, lit(True))
            )
            previous_percentages = build_frequency_table(previous_counts).selectExpr(
                *FREQUENCIES.key, "percentage AS previous_percentage"
            )
            recounted = refreshed.join(
                changes.selectExpr("sample_id AS sample"), "sample", "left_semi"
            )
            report = recounted.join(previous_percentages, list(FREQUENCIES.key), "left")
            store.commit(
                {REFRESHED_FREQUENCIES: report}, upsert={FREQUENCIES: upserts}, tag=tag
            )
    return store.read(REFRESHED_FREQUENCIES)


def _find_stale_samples(store: Store, study: Store) -> DataFrame | None:
    """Return samples whose frequencies may be stale, or ``None`` if a full refresh is needed."""
    last_version = (store.last_tag(FREQUENCIES) or "").removeprefix(REFRESH_TAG)
    changed = study.changed_since(CELL_COUNTS, last_version)
    if changed is None:
        return None
    recounted = store.read_or_empty(REFRESHED_FREQUENCIES)
    return changed.select("sample_id").union(recounted.select("sample"))
