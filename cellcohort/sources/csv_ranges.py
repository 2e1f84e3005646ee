"""Split large CSV files into numbered records in parallel, with support for multiline fields.

Spark splits a file into line-aligned byte ranges, but a task cannot tell whether its range starts
inside a quoted field. The first pass therefore scans each range under both initial quote states
and reports the final state and the number of records that start in it. Chaining these results
resolves each range's actual initial state and record offset. The second pass emits the records,
and only the few at range boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cellcohort.functions.csv_text import UNCLOSED_QUOTE_PATTERN, CLOSED_RECORD_PATTERN
from cellcohort.operators.grouping import aggregate
from cellcohort.runtime import checkpoint, set_defaults, create_small_dataframe

MAX_RECORD_BYTES = 4 << 20
MIN_RANGES_SETTING = "spark.sql.files.minPartitionNum"
RANGE_SCAN_KEY = ["path", "start", "begins_open"]
RANGE_SCAN_SCHEMA = (
    "path string, start bigint, length bigint, begins_open boolean, ends_open boolean,"
    " n_records bigint, is_overlong boolean, loose array<struct<number: bigint, text: binary>>"
)
FRAGMENTS_TYPE = pa.list_(pa.struct({"number": pa.int64(), "text": pa.binary()}))


class MalformedSheetError(ValueError):
    """Raised when a CSV file cannot be split into records without risking data loss."""


class CsvRecords(NamedTuple):
    """Each file's header ``record``, and the data rows with a 1-based ``row_id`` in file order."""

    headers: DataFrame
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read the CSV records of the files at ``path``, skipping empty lines.

    An unterminated quote raises ``MalformedSheetError``. If it instead spans lines up to a later
    field's opening quote, the failure occurs when ``rows`` is evaluated.
    """
    lines = _read_lines(spark, path)
    range_scans = checkpoint(
        lines.mapInArrow(_scan_both_quote_states, RANGE_SCAN_SCHEMA)
    )
    range_offsets = _resolve_range_offsets(sorted(range_scans.drop("loose").collect()))
    offsets_df = create_small_dataframe(
        spark,
        [(*key[:2], *start_state) for key, start_state in range_offsets.items()],
        "path string, start bigint, begins_open boolean, in_file bigint, before_file bigint",
    )
    fragments = range_scans.join(offsets_df, RANGE_SCAN_KEY).selectExpr(
        "*", "inline(loose)"
    )
    sorted_texts_expr = (
        "sort_array(collect_list(struct(start, string(text) AS text))).text"
    )
    boundary_records = aggregate(
        fragments,
        ["path", "before_file", "in_file + number AS number"],
        rf"array_join({sorted_texts_expr}, '\n') AS text",
    )
    inner_records = lines.mapInArrow(
        partial(_read_inner_records, chain=spark.sparkContext.broadcast(range_offsets)),
        "row_id bigint, text binary",
    )
    rows = inner_records.selectExpr("row_id", "string(text) AS text").union(
        boundary_records.filter("number > 1").selectExpr(
            "before_file + number - 1", "text"
        )
    )
    record = r"trim(TRAILING '\r' FROM text)"
    error_expr = (
        "raise_error('A quote in row ' || row_id || ' is never closed properly.')"
    )
    is_valid = rf"NOT contains(text, '\n') OR text RLIKE r'{CLOSED_RECORD_PATTERN}'"
    return CsvRecords(
        boundary_records.filter("number = 1").selectExpr(
            f"if({is_valid}, {record}, '') AS record"
        ),
        rows.selectExpr("row_id", f"if({is_valid}, {record}, {error_expr}) AS record"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both initial quote states."""
    # Both passes must see the same ranges, even if executors are added or removed in between.
    set_defaults(spark, {MIN_RANGES_SETTING: spark.sparkContext.defaultParallelism})
    lines = spark.read.text(path, lineSep="\n")
    if any(lines.selectExpr(r"value RLIKE r'\r.'").first() or ()):
        lines = spark.read.text(path, lineSep="\r")
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "binary(value) AS line",
        f"""contains(value, '"') AND value RLIKE r'{UNCLOSED_QUOTE_PATTERN}' AS opens""",
        f"""NOT contains(value, '"') OR '"' || value RLIKE r'{UNCLOSED_QUOTE_PATTERN}' AS stays_open""",
    )


def _resolve_range_offsets(
    range_scans: list[tuple],
) -> dict[tuple, tuple[bool, int, int]]:
    """Map each range to (starts in quotes, prior records in its file, data rows in prior files)."""
    range_offsets, file_offset = {}, 0
    for path, file_scans in groupby(range_scans, lambda scan: scan[0]):
        in_quotes, record_offset = False, 0
        for (
            *key,
            starts_in_quotes,
            ends_in_quotes,
            n_records,
            is_overlong,
        ) in file_scans:
            if starts_in_quotes == in_quotes and tuple(key) not in range_offsets:
                range_offsets[tuple(key)] = (in_quotes, record_offset, file_offset)
                in_quotes = ends_in_quotes or is_overlong
                record_offset = record_offset + n_records
                if is_overlong:
                    break
        if in_quotes:
            raise MalformedSheetError(f"A quote in {path} is never closed.")
        file_offset += max(record_offset - 1, 0)
    return range_offsets


class _RecordAssembler:
    """Assembles a range's lines into records numbered from 1; a carried-over record is number 0."""

    def __init__(self, starts_in_quotes: bool) -> None:
        self.is_open = starts_in_quotes
        self.n_records = 0
        self.is_overlong = False
        self.unfinished = pa.array([], pa.binary())

    def feed(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Consume a batch of lines and return the numbers and texts of the completed records."""
        in_quotes = self._open_after_each_line(batch)
        lines = pa.concat_arrays([self.unfinished, batch["line"]])
        bounds = np.append(0, np.flatnonzero(~in_quotes) + 1 + len(self.unfinished))
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), b"\n")
        texts = texts.filter(pc.invert(pc.is_in(texts, pa.array([b"", b"\r"]))))
        first_number = self.n_records + (not self.is_open)
        self.is_open, self.unfinished = bool(in_quotes[-1]), lines[bounds[-1] :]
        self.n_records = first_number + len(texts) - (not self.is_open)
        if self.unfinished.nbytes > MAX_RECORD_BYTES:
            self.is_overlong, self.unfinished = True, lines[:0]
        return first_number + np.arange(len(texts)), texts

    def _open_after_each_line(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the quote state after each line. A line resets, toggles or preserves the state."""
        opens, stays_open = (
            np.append(self.is_open, batch[name].to_numpy(zero_copy_only=False))
            for name in ("opens", "stays_open")
        )
        last_reset = np.maximum.accumulate(
            np.arange(len(opens)) * (opens == stays_open)
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        return (opens[last_reset] ^ toggle_parity ^ toggle_parity[last_reset])[1:]


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Regroup a task's batches by their source byte range."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("path", "start")
            )
            bounds = np.flatnonzero(pc.or_(*changes).to_numpy(zero_copy_only=False)) + 1
            yield from (
                batch[start:end] for start, end in pairwise([0, *bounds, len(batch)])
            )

    return groupby(
        split_batches(),
        lambda batch: tuple(col[0].as_py() for col in batch.columns[:3]),
    )


def _scan_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan each range under both initial quote states, yielding one result per state.

    The ``loose`` column holds the boundary fragments, which may be partial records or a header.
    """
    for (path, start, length), range_batches in _group_by_range(batches):
        scans = {
            in_quotes: (_RecordAssembler(in_quotes), []) for in_quotes in (False, True)
        }
        for batch in range_batches:
            for assembler, fragments in scans.values():
                numbers, texts = assembler.feed(batch)
                fragments += [
                    (n, text.as_py()) for n, text in zip(numbers[:2], texts) if n <= 1
                ]
        for starts_in_quotes, (assembler, fragments) in scans.items():
            if assembler.is_open:
                fragments.append(
                    (assembler.n_records, b"\n".join(assembler.unfinished.to_pylist()))
                )
            end_state = (assembler.is_open, assembler.n_records, assembler.is_overlong)
            columns = [
                [value] for value in (path, start, length, starts_in_quotes, *end_state)
            ]
            names = [
                field.split()[0] for field in RANGE_SCAN_SCHEMA.split(",", len(columns))
            ]
            yield pa.record_batch(
                [*columns, pa.array([fragments], FRAGMENTS_TYPE)], names
            )


def _read_inner_records(
    batches: Iterator[pa.RecordBatch], chain: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the records that the first pass did not capture as boundary fragments."""
    for key, range_batches in _group_by_range(batches):
        starts_in_quotes, record_offset, file_offset = chain.value[key]
        assembler = _RecordAssembler(starts_in_quotes)
        for numbers, texts in map(assembler.feed, range_batches):
            row_ids = file_offset + record_offset + numbers - 1
            yield pa.record_batch({"row_id": row_ids, "text": texts}).filter(
                numbers > 1
            )
