"""Read a folder of incoming files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellcohort.model import Table
from cellcohort.operators.grouping import aggregate
from cellcohort.runtime import STATE_SETTINGS, set_defaults
from cellcohort.sources.store import SNAPSHOT_SUFFIX, Store

BATCH_TAG = "batch"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Without an ``interval``, such as '5 minutes', the query processes all available data and stops.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_feed(
    spark: SparkSession, data_dir: str, table: Table, config: Pace
) -> DataFrame:
    """Read the Parquet files of ``table`` as a stream, using its declared schema."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.max_files_per_batch)
    # A glob pattern lets the path match either a folder of incoming files or a single file.
    escaped_dir = re.sub(r"([{}\[\]*?\\])", r"\\\1", str(data_dir).rstrip("/"))
    return reader.parquet(f"{escaped_dir}/{{{table.name}{SNAPSHOT_SUFFIX}}}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation combines them before the shuffle. A row is new if it has appeared in only one
    micro-batch.
    """
    flagged_df = aggregate(
        stream.selectExpr("*", "current_timestamp() AS batch_time"),
        stream.columns,
        "min(batch_time) = max(batch_time) AS is_new",
    )
    return flagged_df.filter("is_new").drop("is_new")


def add_to_totals(store: Store, table: Table, increments: DataFrame, tag: str) -> None:
    """Add ``increments`` to the counters of a small summary table."""
    counter_cols = [column for column in table.columns if column not in table.key]
    combined_df = store.read_or_empty(table).union(
        increments.selectExpr(*table.columns)
    )
    totals = aggregate(
        combined_df, table.key, *(f"sum({col}) AS {col}" for col in counter_cols)
    )
    store.commit(replace={table: totals}, tag=tag)


def run_feed(
    stream: DataFrame,
    name: str,
    store: Store,
    process_batch: Callable[[DataFrame, str], None],
    config: Pace,
) -> None:
    """Run the stream, calling ``process_batch`` with each micro-batch and its commit tag.

    The checkpoint is kept inside the store's folder. Spark may replay the last micro-batch after a
    restart, so the tag is used to detect whether it was already committed.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        prefix = f"{name}_{BATCH_TAG}"
        committed_tags = (tag for tag in store.folder.tags() if tag.startswith(prefix))
        if next(committed_tags, None) == f"{prefix}{batch_id}":
            # Upstream stateful operators must still process the rows to rebuild their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, f"{prefix}{batch_id}")

    set_defaults(stream.sparkSession, STATE_SETTINGS)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder.root}/_progress/{name}")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
