"""Python worker utilities: Arrow batch limits and UDFs, per-worker singletons, bounded caches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellcohort.runtime import set_defaults

T = TypeVar("T")

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CACHE_BYTES = 128 << 20
CACHE_ENTRY_OVERHEAD = 120


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Intermediate arrays are many times larger than the input text, so Spark's default is too high.
    """
    set_defaults(spark, {BATCH_SETTING: BATCH_BYTES})


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per argument."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    limit_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)


def make_elementwise_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each value in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        lambda values: pa.array(
            [func(value) for value in values.to_pylist()], arrow_type
        ),
        return_type,
    )


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker from broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *data: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


class WordCache(dict):
    """A cache of packed token IDs by word, cleared once it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._bytes = 0

    def remember(self, word: str, ids: bytes) -> bytes:
        """Store ``ids`` under ``word`` and return them."""
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        self._bytes += len(word) + len(ids) + CACHE_ENTRY_OVERHEAD
        self[word] = ids
        return ids
