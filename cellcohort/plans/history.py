"""SCD Type 2 history of cell counts, for auditing and point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.fields import reading_validation_error
from cellcohort.functions.quoting import literal
from cellcohort.model import CELL_COUNTS, COUNT_READINGS, SAMPLES, Table
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import lookup_join
from cellcohort.operators.ordering import add_row_numbers, over_clause
from cellcohort.runtime import repartition_by_row_count, staged
from cellcohort.sources.store import Store

KEY_COLUMNS = list(CELL_COUNTS.key)
COUNT_HISTORY = Table(
    "count_history",
    "sample_id string, population string, version int, count bigint, reading_id bigint,"
    " valid_from timestamp, valid_to timestamp",
    (*KEY_COLUMNS, "version"),
)
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
COUNTS_PER_TASK = 1_000_000


def count_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each (sample, population) count with its validity interval.

    The stored count is the first version. An incoming reading starts a new version if it was
    measured later than all previous readings and changes the value. ``valid_from`` is null for the
    first version and ``valid_to`` for the current one. Query the table with ``counts_as_of``.
    """
    input_store = Store(spark, data_dir)
    output_store = Store(spark, output_dir)
    stored_counts = repartition_by_row_count(
        input_store.read(CELL_COUNTS), KEY_COLUMNS, COUNTS_PER_TASK
    )
    with staged(_changes(input_store, stored_counts)) as changes:
        changed_keys = changes.select(*KEY_COLUMNS).distinct()
        initial_versions = stored_counts.join(changed_keys, KEY_COLUMNS, "left_semi")
        versions = changes.unionByName(initial_versions, allowMissingColumns=True)
        numbered_versions = add_row_numbers(versions, KEY_COLUMNS, ["valid_from"])
        end_times = numbered_versions.selectExpr(
            *KEY_COLUMNS, "position - 1 AS position", "valid_from AS valid_to"
        )
        intervals = numbered_versions.join(
            end_times, [*KEY_COLUMNS, "position"], "left"
        )
        unchanged_counts = stored_counts.join(changed_keys, KEY_COLUMNS, "left_anti")
        history = intervals.unionByName(unchanged_counts, allowMissingColumns=True)
        output_store.commit(
            {COUNT_HISTORY: history.selectExpr("*", "int(nvl(position, 1)) AS version")}
        )
    return output_store.read(COUNT_HISTORY)


def counts_as_of(spark: SparkSession, data_dir: str, *, moment: str) -> DataFrame:
    """Return the cell counts as of a UTC timestamp such as '2026-02-01 12:00'.

    ``data_dir`` must contain the table written by ``count_history``.
    """
    as_of = _utc_timestamp_expr(f"TIMESTAMP_NTZ {literal(moment)}")
    history = Store(spark, data_dir).read(COUNT_HISTORY)
    snapshot = history.filter(
        f"nvl(valid_from <= {as_of}, true) AND nvl({as_of} < valid_to, true)"
    )
    return snapshot.select(*CELL_COUNTS.columns)


def _changes(store: Store, stored_counts: DataFrame) -> DataFrame:
    """Return the readings that changed a count on arrival.

    Each key's readings are bucketed by arrival hour, carrying forward the latest measurement from
    earlier buckets, so that no single task holds all the readings of a hot key.
    """
    valid_readings = store.read(COUNT_READINGS).filter(
        f"{reading_validation_error(store.populations())} IS NULL"
    )
    arrivals = aggregate(
        valid_readings.join(store.read(SAMPLES), "sample_id", "left_semi"),
        [*KEY_COLUMNS, f"{_utc_timestamp_expr('received_at')} AS valid_from"],
        "max(struct(measured_at, reading_id, count)) AS best",
    ).selectExpr("*", "unix_seconds(valid_from) div 3600 AS hour")
    hourly_buckets = aggregate(
        arrivals, [*KEY_COLUMNS, "hour"], "max(best) AS best"
    ).selectExpr(
        *KEY_COLUMNS,
        "hour",
        f"max(best) {over_clause(KEY_COLUMNS, ['hour'], PRECEDING_ROWS_FRAME)} AS carried",
    )
    running_max_expr = f"max(best) {over_clause([*KEY_COLUMNS, 'hour'], ['valid_from'], PRECEDING_ROWS_FRAME)}"
    return (
        arrivals.join(
            lookup_join(hourly_buckets, stored_counts, KEY_COLUMNS),
            [*KEY_COLUMNS, "hour"],
        )
        .selectExpr("*", f"greatest(carried, {running_max_expr}) AS before")
        .filter(
            "nvl(best > before, true) AND best.count IS DISTINCT FROM nvl(before.count, count)"
        )
        .selectExpr(*KEY_COLUMNS, "best.count", "best.reading_id", "valid_from")
    )


def _utc_timestamp_expr(timestamp_ntz: str) -> str:
    """Return SQL that interprets a TIMESTAMP_NTZ as UTC, regardless of the session time zone."""
    return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_ntz}))"
