"""File utilities for any Hadoop-compatible file system that the session can access."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it is not a folder."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` as a ``path`` column, without moving them out of the JVM."""
    spark = df.sparkSession
    paths = Column(spark._jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles()))
    return spark.range(0, 1, 1, 1).select(explode(paths).alias("path"))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or folder at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path``. Reads no data."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return listing.selectExpr(f"hex(nvl({hash_expr}, 0))").first()[0]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()
