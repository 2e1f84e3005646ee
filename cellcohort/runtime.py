"""Spark session setup and shared storage for data that must outlive an executor."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellcohort.sources import files

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_INPUT_BYTES = 128 << 20
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are narrow, so by default a hot key would reach about 10 million rows before it is split.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, and these interactive features add overhead to each one.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Late data is never dropped, so streaming state never expires and should be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(__package__)
    return builder.config(
        map=SESSION_SETTINGS | STATE_SETTINGS | (settings or {})
    ).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix=f"{__package__}-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staged(
    frame: DataFrame, reader: SparkSession | None = None, **write_options: str | int
) -> Iterator[DataFrame]:
    """Stage ``frame`` as Parquet in the shared folder for the duration of a ``with`` block.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics. The files are deleted on exit, so nothing that outlives the block may depend on
    them. ``reader`` is the session that reads them back and defaults to ``frame.sparkSession``.
    """
    spark = reader or frame.sparkSession
    folder = make_temp_path(spark, "staged")
    try:
        frame.write.options(**write_options).parquet(folder)
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        file_system, hadoop_path = files.resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def staged_in_portions(frame: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Stage a large table as highly compressed Parquet and read it back with bounded task sizes.

    Spark sizes partitions by compressed bytes, which gives a task more rows than it can sort
    without spilling. To avoid this, a separate session reads one file per task and otherwise
    inherits the settings of ``frame.sparkSession``.
    """
    spark = frame.sparkSession
    get_shared_folder(spark)
    reader = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            reader.conf.set(name, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    reader.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    set_defaults(reader, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB"})
    with staged(
        frame, reader, maxRecordsPerFile=rows_per_task, **COMPACT_PARQUET_OPTIONS
    ) as df:
        n_tasks = max(
            len(df.inputFiles()), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        reader.conf.set("spark.sql.shuffle.partitions", n_tasks)
        yield df


def is_small_scan(frame: DataFrame) -> bool:
    """Return whether ``frame`` reads a small input with fewer files than there are cores."""
    spark = frame.sparkSession
    paths = frame.inputFiles()
    sizes = (files.size(spark, unquote(path)) for path in paths)
    has_few_files = 0 < len(paths) < spark.sparkContext.defaultParallelism
    return has_few_files and sum(sizes) <= SMALL_INPUT_BYTES


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by ``key`` so that expensive per-row work uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if is_small_scan(df) else df


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition a large table by ``keys``, sizing partitions by rows. Triggers a count.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle
    partition count, so the rows sorted per task would otherwise grow with the table.
    """
    n_tasks = -(-df.count() // rows_per_task)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_tasks, cores), *keys) if n_tasks > 1 else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so one job's last tasks overlap another's first."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
