"""Tokenize a column with any Hugging Face ``tokenizers`` tokenizer, caching token IDs per word."""

from __future__ import annotations

import re
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from cellcohort.llm.text import split_words, sanitize_text
from cellcohort.llm.workers import WorkerSingleton, WordCache, make_batch_udf

# Latin letters with an optional trailing period or comma. This matches most words.
PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def tokenize(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return packed token IDs without truncation or added special tokens. Null counts as empty."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = WorkerSingleton(spark, _CachedTokenizer, tokenizer_json)
    return make_batch_udf(lambda texts: tokenizer.get().encode(texts), "binary")(
        sanitize_text(text)
    )


class _CachedTokenizer(WordCache):
    """Tokenizer wrapper that caches token IDs per word when they do not depend on context.

    This holds if the tokenizer uses an end-of-word suffix and drops whitespace. Any other
    tokenizer bypasses the cache and encodes whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        has_end_of_word_suffix = bool(getattr(self._model, "end_of_word_suffix", None))
        self._is_wordwise = has_end_of_word_suffix and not self._encode_text(
            " \t\n\v\f\r"
        )
        self._letters = self._spell_letters() if self._is_wordwise else {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts as packed token IDs."""
        if not self._is_wordwise:
            return pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], pa.binary()
            )
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(list(map(self.__getitem__, unique_words)), pa.binary())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids.take(encoded.indices)), b""
        )

    def __missing__(self, word: str) -> bytes:
        """Encode an uncached word. Plain words skip the costly normalizer and pre-tokenizer."""
        plain_match = self._letters and PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            return self.remember(word, self._encode_text(word))
        letters, punctuation = plain_match.groups()
        if punctuation:
            return self[letters] + self[punctuation]
        tokens = self._model.tokenize(letters.translate(self._letters))
        return self.remember(word, _pack_ids([token.id for token in tokens]))

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _spell_letters(self) -> dict[int, str]:
        """Map each letter to its normalized form, or return ``{}`` if the fast path is unsafe."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not (normalizer and splitter) or any(
            PLAIN_WORD_PATTERN.fullmatch(t.content) for t in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letters = "".join(filter(PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
        normalized = "".join(char_map.values())
        return (
            char_map
            if all(
                pre_tokenize(letters + p) == [normalized, *pre_tokenize(p)]
                for p in ".,"
            )
            else {}
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
