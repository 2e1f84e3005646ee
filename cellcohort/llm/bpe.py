"""Byte-level byte-pair encoding and decoding (Sennrich et al., 2016; Radford et al., 2019).

A word's adjacent pairs are stored in the leaves of a segment tree ordered by rank, then position.
The root is always the next merge, and each merge updates three leaves, so encoding is O(n log n)
even for very long words. Rows are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from cellcohort.llm.text import TOKEN_ID_DTYPE, sanitize_text
from cellcohort.llm.workers import WorkerSingleton, WordCache, make_elementwise_udf

NO_MERGE_RANK = 1 << 22

# Split only at guaranteed pre-tokenizer boundaries: after a run of Latin letters or before
# whitespace. Python treats the four ASCII separators as whitespace, but the tokenizer does not.
CHUNK_PATTERN = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\x00-\x7f])|[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
)


class BytePairCodec:
    """Encodes and decodes columns with a byte-level BPE file in the ``tokenizers`` JSON format.

    Token ids match that library's output without added special tokens, truncation or padding.
    Special token strings in the input are mapped to their ids. Ids are packed as little-endian
    unsigned 32-bit integers; use ``text.unpack_ids`` to convert them to an array.

    Null is treated as empty when encoding and decoding. Texts and words have no length limit, rank
    ties merge left to right, and duplicate rows are preserved. Only the input column is read.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        _require_byte_level(json.loads(definition))
        self._encoder = WorkerSingleton(spark, _CachedEncoder, definition)
        self._spellings = WorkerSingleton(spark, _spellings, definition)

    def encode(self, text: Column | str) -> Column:
        """Encode each text as packed token ids."""
        encoder = self._encoder
        return make_elementwise_udf(
            lambda value: encoder.get().encode(value), "binary"
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._spellings
        return make_elementwise_udf(
            lambda value: _decode(value or b"", token_bytes.get()), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the encoded ``ids`` and the ``text`` decoded from them.

        Uses one UDF because selecting both ``encode`` and its ``decode`` makes Spark encode twice.
        """
        encoder = self._encoder
        token_bytes = self._spellings

        def encode_and_decode(value: str) -> tuple[bytes, str]:
            ids = encoder.get().encode(value)
            return ids, _decode(ids, token_bytes.get())

        return make_elementwise_udf(
            encode_and_decode, "struct<ids: binary, text: string>"
        )(sanitize_text(text))


def merge_pairs(
    tokens: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Merge the leftmost lowest-rank pair into ``merged_ids[rank]`` until no merge applies."""
    n_tokens = len(tokens)
    n_leaves = 1 << (n_tokens - 1).bit_length()
    no_merge_key = NO_MERGE_RANK * n_leaves
    tokens = [*tokens, None]
    next_pos = list(range(1, n_tokens + 2))
    prev_pos = list(range(-1, n_tokens))

    # Leaves store rank * n_leaves + position for each pair; parents store their children's minimum.
    tree = [no_merge_key] * (2 * n_leaves)
    for pos in range(n_tokens - 1):
        tree[n_leaves + pos] = (
            ranks.get((tokens[pos], tokens[pos + 1]), NO_MERGE_RANK) * n_leaves + pos
        )
    for node in range(n_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_rank(pos: int, rank: int) -> None:
        node = n_leaves + pos
        min_key = rank * n_leaves + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] < no_merge_key:
        rank, pos = divmod(tree[1], n_leaves)
        left_pos = prev_pos[pos]
        removed_pos = next_pos[pos]
        right_pos = next_pos[pos] = next_pos[removed_pos]
        prev_pos[right_pos] = pos
        tokens[pos], tokens[removed_pos] = merged_ids[rank], None
        update_rank(removed_pos, NO_MERGE_RANK)
        if left_pos >= 0:
            update_rank(
                left_pos, ranks.get((tokens[left_pos], tokens[pos]), NO_MERGE_RANK)
            )
        update_rank(pos, ranks.get((tokens[pos], tokens[right_pos]), NO_MERGE_RANK))
    return [token for token in tokens if token is not None]


class _CachedEncoder(WordCache):
    """Maps text chunks to packed token ids, running BPE merges only on a cache miss."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        config = json.loads(definition)
        self._ids = vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._added = {
            t["content"]: struct.pack("<I", t["id"]) for t in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, chunk: str) -> bytes:
        ids = []
        for word, _ in self._split(chunk):
            ids += merge_pairs(
                [self._ids[byte] for byte in word], self._ranks, self._products
            )
        return self.remember(chunk, struct.pack(f"<{len(ids)}I", *ids))

    def encode(self, text: str) -> bytes:
        """Encode a full text as packed token ids."""
        return b"".join(
            self._added.get(part)
            or b"".join(map(self.__getitem__, CHUNK_PATTERN.findall(part)))
            for part in self._around_added.split(text)
        )


def _spellings(definition: str) -> np.ndarray:
    """Build an id-to-bytes lookup table, with a final empty entry for out-of-vocabulary ids."""
    # Byte-level vocabularies store printable bytes as is and remap the rest from U+0100 upwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {256 + position: byte for position, byte in enumerate(non_printable)}
    config = json.loads(definition)
    vocab = config["model"]["vocab"]
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    bytes_by_id = added_tokens | {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
        if token_id not in added_tokens
    }
    return np.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        dtype=object,
    )


def _decode(ids: bytes, token_bytes: np.ndarray) -> str:
    parts = token_bytes.take(np.frombuffer(ids, TOKEN_ID_DTYPE), mode="clip")
    return b"".join(parts.tolist()).decode(errors="replace")


def _require_byte_level(config: dict) -> None:
    """Raise ``ValueError`` for unsupported tokenizer options that would silently change the ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without normaliser or affixes, is supported."
        )
