from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from cellcohort.llm import jobs, packing
from cellcohort.llm.bin_slack import solve_subset_sum, pack_bins
from cellcohort.llm.tables import stored
from cellcohort.llm.text import TOKEN_ID_DTYPE, resolve_tokenizer_path
from cellcohort.llm.tokenizing import tokenize
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    prose,
    read_shared_rows,
    write_corpus,
)
from tests.support import assert_same_rows, tuples


def validate_sequence_lengths(placements, capacity: int) -> list[int]:
    """Check (sequence, offset, length) rows for gaps and overflow, and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence]) and offset + length <= capacity
        sequences[sequence].append(length)
    return [sum(lengths) for lengths in sequences.values()]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 7), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(counts, capacity):
    choices = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    chosen = solve_subset_sum(counts, capacity)
    assert sum(chosen.elements()) == max(sum(c) for c in choices if sum(c) <= capacity)
    assert all(n <= counts[length] for length, n in chosen.items())


def test_pack_bins_finds_exact_fit_where_first_fit_needs_extra_bin():
    lengths = [5, 4, 4, 3, 2, 2]
    assert validate_sequence_lengths(zip(*pack_bins(lengths, 10), lengths), 10) == [
        10,
        10,
    ]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_cached_tokenization_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, prose(1, 900)]
    texts_df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).coalesce(1)
    actual = texts_df.select(
        tokenize(spark, "text", resolve_tokenizer_path(name))
    ).collect()
    assert [np.frombuffer(row[0], TOKEN_ID_DTYPE).tolist() for row in actual] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_packs_every_token_once_with_minimal_padding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    rows = [*make_edge_case_documents(), (-1, "a " * 4095), (-2, "a " * 4096)]
    rows += read_shared_rows("documents", "doc_id", "text", scale="sf0.001")
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    actual = jobs.pack_documents(
        spark, write_corpus(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    sequence_lengths = validate_sequence_lengths(
        [(r.sequence_id, r.offset, r.length) for r in actual], 4096
    )
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


def test_identical_rows_spread_across_pools_without_sequence_id_collisions(
    spark, many_tasks
):
    pieces = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, id % 50 + 1) AS length",
        "'old' AS offset",
        "1 AS row",
        "2 AS pool",
    )
    packed = packing.pack(pieces, capacity=64, pool_pieces=300)
    assert packed.columns == ["length", "row", "pool", "sequence_id", "offset"]
    placements = tuples(packed.select("sequence_id", "offset", "length"))
    sequence_lengths = validate_sequence_lengths(placements, 64)
    assert len(placements) == 900 and sum(sequence_lengths) > 0.98 * 64 * len(
        sequence_lengths
    )
    assert {sequence % 3 for sequence, _, length in placements if length == 7} == {
        0,
        1,
        2,
    }
    with pytest.raises(PythonException, match="length from 1 to 10"):
        packing.pack(pieces, capacity=10).collect()


def test_assemble_sequences_orders_pieces_and_pads_non_power_of_two_lengths(spark):
    contents = {0: [[1, 2, 3], [4, 5]], 1: [[6], [7, 8, 9]]}
    rows = [
        (ids[0], 0, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes(), sequence, offset)
        for sequence, parts in contents.items()
        for ids, offset in zip(parts, accumulate(map(len, parts), initial=0))
    ]
    schema = "doc_id long, start long, length long, ids binary, sequence_id long, offset long"
    pieces = create_small_dataframe(spark, rows[::-1], schema)
    actual = sorted(packing.assemble_sequences(pieces, pad_id=99, capacity=8).collect())
    assert [np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in actual] == [
        [1, 2, 3, 4, 5, 99, 99, 99],
        [6, 7, 8, 9],
    ]
    assert [[piece.doc_id for piece in row.pieces] for row in actual] == [
        [1, 4],
        [6, 7],
    ]


def test_pack_sequences_matches_pack_then_assemble(spark):
    lengths = [5, 3, 7, 7, 6, 8, 7, 4, 6, 7]
    rows = [
        (n, 0, k, np.arange(n, n + k, dtype=TOKEN_ID_DTYPE).tobytes())
        for n, k in enumerate(lengths)
    ]
    pieces = create_small_dataframe(
        spark, rows, "doc_id long, start long, length long, ids binary"
    )
    actual = sorted(
        packing.pack_sequences(pieces, 99, capacity=8, pool_pieces=5).collect()
    )
    packed = packing.pack(pieces, capacity=8, pool_pieces=5)
    assert actual == sorted(
        packing.assemble_sequences(packed, 99, capacity=8).collect()
    )


def test_checksums_are_computed_from_packed_token_ids(spark, tmp_path, monkeypatch):
    def store_zeroed_ids(df):
        zeros = expr("unhex(repeat('00', length(row.ids)))")
        return stored(df.withColumn("row", col("row").withField("ids", zeros)))

    monkeypatch.setattr(packing, "stored", store_zeroed_ids)
    actual = jobs.pack_documents(
        spark, write_corpus(tmp_path, "documents", [(1, prose(1))])
    )
    (piece,) = actual.collect()
    assert piece.ids_crc32 == zlib.crc32(np.zeros(piece.length, TOKEN_ID_DTYPE))
    assert (
        actual.columns
        == "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.pack_documents(spark, empty_corpus).collect() == []
