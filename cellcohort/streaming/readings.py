"""Streaming jobs for individual cell counts and recounts. Late readings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.arithmetic import share
from cellcohort.functions.fields import reading_validation_error
from cellcohort.functions.populations import HAS_ALL_POPULATIONS, for_each_population
from cellcohort.model import (
    ASSAY_BATCHES,
    CELL_COUNTS,
    COUNT_READINGS,
    POPULATIONS,
    SAMPLE_BATCHES,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.plans.frequencies import FREQUENCIES, build_frequency_rows
from cellcohort.runtime import checkpoint, staged
from cellcohort.sources.store import Store
from cellcohort.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    add_to_totals,
    deduplicate_stream,
    read_feed,
    run_feed,
)

IS_USABLE = f"{reading_validation_error()} IS NULL"

LIVE_FREQUENCIES = Table("live_frequencies", FREQUENCIES.schema, FREQUENCIES.key)
READING_INTAKE = Table(
    "reading_intake",
    "site string, day date, n_readings bigint, n_late bigint, n_unusable bigint",
    ("site", "day"),
)
RECOUNT_ALERTS = Table(
    "recount_alerts",
    f"reading_id bigint, {CELL_COUNTS.schema}, stored_count bigint, change_pct double",
    ("reading_id",),
)


def stream_sample_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a sample's frequencies once every population has a reading, and again on recounts.

    The streaming state holds each sample's latest measurement per population, so incomplete samples
    survive a restart, and each micro-batch writes only the samples it updated.
    """
    store = Store(spark, output_dir)
    latest_expr = (
        "max(struct(measured_at, reading_id, count)) FILTER (WHERE population = '{p}')"
    )
    samples = aggregate(
        read_feed(spark, data_dir, COUNT_READINGS, pace).filter(IS_USABLE),
        ["sample_id AS sample"],
        *for_each_population(f"({latest_expr}).count AS {{p}}"),
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        complete_samples = batch.filter(HAS_ALL_POPULATIONS).selectExpr(
            "*", f"{' + '.join(POPULATIONS)} AS total_count"
        )
        store.commit(
            upsert={LIVE_FREQUENCIES: build_frequency_rows(complete_samples)}, tag=tag
        )

    run_feed(samples, LIVE_FREQUENCIES.name, store, process_batch, pace)
    return store.read_or_empty(LIVE_FREQUENCIES)


def stream_reading_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_minutes: int = 60,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count total, late and invalid readings per site and measurement date.

    Redelivered readings are deduplicated. Readings with no matching site count under 'unknown'.
    """
    store = Store(spark, output_dir)
    readings = (
        read_feed(spark, data_dir, COUNT_READINGS, pace)
        .filter("measured_at IS NOT NULL")
        .selectExpr(
            "reading_id",
            "sample_id",
            "date(measured_at) AS day",
            f"received_at > measured_at + INTERVAL {late_after_minutes:d} MINUTES AS is_late",
            f"{IS_USABLE} AS is_usable",
        )
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        study_store = Store(spark, data_dir)
        sample_counts = aggregate(
            batch,
            ["sample_id", "day"],
            "count(*) AS n_readings",
            "count_if(is_late) AS n_late",
            "count_if(NOT is_usable) AS n_unusable",
        )
        with staged(sample_counts, spark) as staged_counts:
            sample_batches = study_store.find(
                SAMPLE_BATCHES, staged_counts.select("sample_id")
            )
            enriched = checkpoint(
                staged_counts.join(sample_batches, "sample_id", "left")
            )
            assay_batches = study_store.find(ASSAY_BATCHES, enriched.select("batch_id"))
            increments = enriched.join(assay_batches, "batch_id", "left").fillna(
                {"site": "unknown"}
            )
            add_to_totals(store, READING_INTAKE, increments, tag)

    run_feed(
        deduplicate_stream(readings), READING_INTAKE.name, store, process_batch, pace
    )
    return store.read_or_empty(READING_INTAKE)


def stream_recount_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_change_pct: int = 20,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on readings that differ from the stored count by more than ``max_change_pct`` percent.

    Alerts are deduplicated against the alert table itself, so the stream keeps no state for the
    many readings that trigger no alert.
    """
    store = Store(spark, output_dir)
    exceeds_threshold = (
        "cast(abs(count - stored_count) AS decimal(19)) * 100"
        f" > cast(stored_count AS decimal(19)) * {max_change_pct:d}"
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        with staged(batch.distinct(), spark) as readings:
            stored_counts = Store(spark, data_dir).find(
                CELL_COUNTS, readings.select("sample_id")
            )
            stored_counts = stored_counts.withColumnRenamed("count", "stored_count")
            flagged = checkpoint(
                readings.join(stored_counts, list(CELL_COUNTS.key)).filter(
                    exceeds_threshold
                )
            )
            existing_alerts = store.find(RECOUNT_ALERTS, flagged.select("reading_id"))
            new_alerts = flagged.join(
                existing_alerts, "reading_id", "left_anti"
            ).selectExpr(
                "*", f"{share('(count - stored_count)', 'stored_count')} AS change_pct"
            )
            store.commit(upsert={RECOUNT_ALERTS: new_alerts}, tag=tag)

    valid_readings = read_feed(spark, data_dir, COUNT_READINGS, pace).filter(IS_USABLE)
    run_feed(
        valid_readings.drop("measured_at", "received_at"),
        RECOUNT_ALERTS.name,
        store,
        process_batch,
        pace,
    )
    return store.read_or_empty(RECOUNT_ALERTS)
