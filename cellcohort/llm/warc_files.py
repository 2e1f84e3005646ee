"""Read and write WARC files (ISO 28500) using Spark's built-in readers and writers."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellcohort.llm.workers import BATCH_BYTES, limit_batch_size, make_elementwise_udf
from cellcohort.runtime import run_concurrently
from cellcohort.sources import files

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, declared_digest string, "
    "http_head string, payload binary"
)
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 3
GZIP_FORMAT = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/1."
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def write_records(records: DataFrame, output_dir: str, records_per_file: int) -> None:
    """Write the binary column ``record`` to a new directory, with one gzip member per record.

    Spark's text writer commits the files, so task retries do not create duplicates. The separator
    it appends to each row supplies the trailing zero byte of the gzip member.
    """
    spark = records.sparkSession
    members = records.select(
        make_elementwise_udf(_gzip_without_last_byte, "binary")("record").cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, lineSep="\0"
    )

    def rename_part_file(name: str) -> None:
        file_system, source = files.resolve_path(spark, f"{output_dir}/{name}")
        _, target = files.resolve_path(
            spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )
        if not file_system.rename(source, target):
            raise OSError(f"Could not rename {source}.")

    part_files = [
        name for name in files.list_folder(spark, output_dir) if name.endswith(".txt")
    ]
    run_concurrently(spark, (partial(rename_part_file, name) for name in part_files))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped archives at ``path``, returning one row per record.

    HTTP messages are split into ``http_head`` and ``payload``; any other block is all payload. A
    truncated or malformed archive raises an error naming the file, to prevent silent data loss.
    Archives named ``*.gz`` have no size limit; others are limited to 2 GB.
    """
    limit_batch_size(spark)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    parse = partial(_read_archives, schema=to_arrow_schema(schema))
    return read_archive_chunks(spark, path).mapInArrow(parse, schema)


def read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive as consecutive (``path``, ``content``) rows within a single partition.

    Spark decompresses ``*.gz`` files as a stream and splits them at each version prefix, so a task
    holds only a few records at a time. Any other file is read as one row: Spark would otherwise
    split it across tasks, and a record boundary can only be distinguished from the same bytes in
    a payload by parsing from the start.
    """
    streamed = spark.read.text(
        path, lineSep=VERSION_PREFIX.decode(), pathGlobFilter="*.gz"
    )
    whole_files = spark.read.load(path, "binaryFile").where(
        "NOT endswith(_metadata.file_name, '.gz')"
    )
    chunks = streamed.selectExpr(
        "_metadata.file_path AS path", "binary(value) AS content"
    )
    return chunks.union(whole_files.select("path", "content"))


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which is the high byte of ISIZE and usually zero."""
    member = zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT)
    if member[-1]:
        member += zlib.compress(b"", GZIP_LEVEL, GZIP_FORMAT)
    return member[:-1]


def _read_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.to_pydict().values(), strict=True)
    )
    rows, buffered_bytes = [], 0
    for path, archive_chunks in groupby(chunks, itemgetter(0)):
        for row in _parse_records(path, map(itemgetter(1), archive_chunks)):
            rows.append(row)
            buffered_bytes += len(row[-1]) + len(row[-2] or "") + len(row[0] or "")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema)


class _ChunkStream(io.RawIOBase):
    """A stream over an archive's chunks that restores the version prefixes between them."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._current = io.BytesIO(next(chunks))
        self._pieces = chunks

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(VERSION_PREFIX + chunk)
        return bytes_read


def _parse_records(path: str, chunks: Iterator[bytes]) -> Iterator[tuple]:
    stream = io.BufferedReader(_ChunkStream(chunks))
    if stream.peek().startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("a record does not start with its version")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is not a whole WARC file: {error}") from error


def _parse_record(stream: BinaryIO) -> tuple:
    fields: list[list[str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1][1] = f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip()])
    header = dict(fields)
    length = int(header.get("content-length", -1))
    if length < 0 or len(block := stream.read(length)) < length:
        raise ValueError("a record has no length or is shorter than it")

    http_head = None
    if header.get("content-type", "").startswith("application/http"):
        head, *body = BLANK_LINE_PATTERN.split(block, maxsplit=1)
        http_head = head.decode(errors="replace")
        block = b"".join(body)
    return (
        *map(
            header.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
        ),
        [value for name, value in fields if name == "warc-concurrent-to"],
        *map(header.get, ("warc-refers-to", "warc-payload-digest")),
        http_head,
        block,
    )
