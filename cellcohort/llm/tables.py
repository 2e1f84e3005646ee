"""Read corpus tables and materialise intermediate results so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcohort.runtime import make_temp_path
from cellcohort.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as compressed Parquet in shared storage and read it back.

    This is much smaller than a checkpoint and allows column pruning. The temporary directory is
    created here and deleted when the application exits.
    """
    spark = df.sparkSession
    temp_dir = make_temp_path(spark, "corpus")
    df.write.parquet(temp_dir, compression="zstd")
    file_system, path = files.resolve_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(temp_dir)
