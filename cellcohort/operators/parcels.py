"""Shuffle large tables in compressed columnar form, at a fraction of a row-based shuffle's size.

Each task buffers a bounded chunk of rows and serializes those with the same target partition into a
Parquet blob (a "parcel"). Spark shuffles the parcels to as many tasks as the row count requires.
Parcels get smaller as the task count grows, and the benefit is lost at around ten thousand tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cellcohort.runtime import checkpoint

CHUNK_BYTES = 48 << 20
SAMPLE_ROWS_PER_TASK = 1000
# A key is hot if its rows alone exceed this fraction of the target rows per task.
HOT_KEY_FRACTION = 0.1
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def repartition_by_range(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Range-partition on a numeric ``key``. Eagerly counts and samples ``df``."""
    n_partitions = _compute_num_partitions(df, rows_per_task)
    sampled_keys_df = df.select(key).sample(
        _compute_sample_fraction(rows_per_task), seed=0
    )
    probabilities = [i / n_partitions for i in range(1, n_partitions + 1)]
    bounds = sorted(
        sampled_keys_df.approxQuantile(key, probabilities, 0.01 / n_partitions)
    )[:-1]
    packed_df = _pack_rows(df, f"nvl(double({key}), double('-inf'))", bounds)
    return packed_df.repartitionById(n_partitions, "task").mapInArrow(
        _unpack_batches, df.schema
    )


def join_large_table(
    df: DataFrame, lookup_df: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Inner-join a large ``df`` to a smaller ``lookup_df``. Eagerly counts and samples ``df``.

    Each task holds its partition of ``lookup_df`` in memory, so lookup keys should be nearly
    unique. The join key must have the same type on both sides. Hot keys use a broadcast join, so
    their rows are not shuffled.
    """
    n_partitions = _compute_num_partitions(df, rows_per_task)
    sample_fraction = _compute_sample_fraction(rows_per_task)
    key_counts_df = df.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
    hot_keys_df = checkpoint(
        key_counts_df.filter(
            col("count") > HOT_KEY_FRACTION * sample_fraction * rows_per_task
        ).select(key)
    )
    if hot_keys_df.isEmpty():
        return _join_packed_rows(df, lookup_df, key, n_partitions)
    non_hot_df = df.join(broadcast(hot_keys_df), key, "left_anti")
    hot_joined_df = df.join(
        broadcast(lookup_df.join(broadcast(hot_keys_df), key, "left_semi")), key
    )
    return _join_packed_rows(non_hot_df, lookup_df, key, n_partitions).unionByName(
        hot_joined_df
    )


def _compute_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    return max(
        -(-df.count() // rows_per_task), df.sparkSession.sparkContext.defaultParallelism
    )


def _compute_sample_fraction(rows_per_task: int) -> float:
    return min(SAMPLE_ROWS_PER_TASK / rows_per_task, 1.0)


def _pack_rows(df: DataFrame, place: str, bounds: Sequence[float]) -> DataFrame:
    """Pack rows by target partition (``task``): the number of ``bounds`` below their ``place``."""
    keyed_df = df.selectExpr("*", f"{place} AS _place")
    return keyed_df.mapInArrow(
        partial(_pack_batches, bounds=bounds), "task int, parcel binary"
    )


def _join_packed_rows(
    df: DataFrame, lookup_df: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    partition_expr = f"pmod(xxhash64({key}), {n_partitions})"
    bounds = range(n_partitions - 1)
    left_df = _pack_rows(df, partition_expr, bounds).selectExpr(
        "*", "false AS is_lookup"
    )
    right_df = _pack_rows(lookup_df, partition_expr, bounds).selectExpr(
        "*", "true AS is_lookup"
    )
    copartitioned_df = left_df.union(right_df).repartitionById(n_partitions, "task")
    return copartitioned_df.mapInArrow(
        partial(_join_partition, key=key), df.join(lookup_df, key).schema
    )


def _rechunk_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into contiguous chunks of about ``CHUNK_BYTES``."""
    buffered, n_bytes = [], 0
    for table in tables:
        buffered.append(table)
        n_bytes += table.nbytes
        if n_bytes >= CHUNK_BYTES:
            chunk = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            n_bytes = 0
            yield chunk
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def _pack_batches(
    batches: Iterator[pa.RecordBatch], bounds: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    for chunk in _rechunk_tables(pa.Table.from_batches([batch]) for batch in batches):
        partition_ids = np.searchsorted(bounds, chunk["_place"].to_numpy()).astype(
            np.int32
        )
        table = chunk.drop_columns("_place")
        sort_indices = np.argsort(partition_ids, kind="stable")
        for row_indices in np.split(
            sort_indices, np.flatnonzero(np.diff(partition_ids[sort_indices])) + 1
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(table.take(row_indices), sink, **PARQUET_WRITE_OPTIONS)
            parcel = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"task": partition_ids[row_indices[:1]], "parcel": [parcel]}
            )


def _deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parcel in batch["parcel"]:
            yield from _deserialize_table(parcel).to_batches()


def _join_partition(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Join one partition's parcels, preserving row order so the output compresses well."""
    left_parcels, right_parcels = [], []
    for batch in batches:
        for parcel, is_lookup in zip(batch["parcel"], batch["is_lookup"].to_pylist()):
            (right_parcels if is_lookup else left_parcels).append(parcel)
    if not right_parcels:
        return
    lookup_table = pa.concat_tables(
        map(_deserialize_table, right_parcels)
    ).combine_chunks()
    lookup_keys = pa.table(
        {key: lookup_table[key], "_match": np.arange(len(lookup_table))}
    )
    for chunk in _rechunk_tables(map(_deserialize_table, left_parcels)):
        chunk_keys = pa.table({key: chunk[key], "_row": np.arange(len(chunk))})
        for matches in chunk_keys.join(
            lookup_keys, key, join_type="inner", use_threads=False
        ).to_batches():
            columns = {key: matches[key]}
            for table, row_indices in (
                (chunk, matches["_row"]),
                (lookup_table, matches["_match"]),
            ):
                matched_rows = table.drop_columns(key).take(row_indices)
                columns.update(zip(matched_rows.column_names, matched_rows.columns))
            yield from pa.table(columns).to_batches()
