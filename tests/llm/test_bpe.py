from __future__ import annotations

import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellcohort.llm import bpe, jobs
from cellcohort.llm.text import resolve_tokenizer_path, unpack_ids
from cellcohort.llm.workers import WordCache
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import make_edge_case_documents, read_shared_rows, write_corpus
from tests.support import assert_same_rows, tuples


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return bpe._CachedEncoder(
        Path(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True, min_size=8),
)
def test_merge_pairs_matches_leftmost_lowest_rank_scan(tokens, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = [3 + rank % 3 for rank in range(len(pairs))]
    expected = list(tokens)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(pairwise(expected)) if p in ranks
    ]:
        rank, position = min(candidates)
        expected[position : position + 2] = [merged_ids[rank]]
    assert bpe.merge_pairs(tokens, ranks, merged_ids) == expected


@settings(database=None, deadline=None, derandomize=True, max_examples=1000)
@given(text=st.text(" \n\t\xa0\x1c\x85'stlaé×1.ж") | st.text())
def test_encode_matches_reference_tokenizer(encoder, library, text):
    assert encoder.encode(text) == pack_token_ids(
        library.encode(text, add_special_tokens=False).ids
    )


def test_round_trip_matches_reference_for_documents_and_long_word(
    spark, tmp_path, library
):
    rows = [
        *make_edge_case_documents(),
        (-1, "ab" * 30_000),
        *read_shared_rows("documents", "doc_id", "text")[:80],
    ]
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert decoded == (text or "")
        digests = (
            sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    actual = jobs.bpe_round_trip(spark, write_corpus(tmp_path, "documents", rows))
    assert_same_rows(actual, expected)


def test_decode_handles_nulls_unknown_ids_and_truncated_utf8(spark, library):
    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    ids = [*library.encode("a🙂").ids[:-1], 99_999, 50256]
    df = create_small_dataframe(
        spark,
        [(pack_token_ids(ids), "Hello world"), (None, None)],
        "i binary, t string",
    )
    assert tuples(df.select(codec.decode("i"), unpack_ids(codec.encode("t")))) == [
        (library.decode(ids, skip_special_tokens=False), [15496, 995]),
        ("", []),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(spark, resolve_tokenizer_path(jobs.WORD_TOKENIZER))


def test_word_cache_respects_size_limit():
    cache = WordCache(max_bytes=2000)
    assert all(
        cache.remember(str(n), b"1234") == b"1234" and len(cache) < 20
        for n in range(500)
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.bpe_round_trip(spark, empty_corpus).collect() == []
