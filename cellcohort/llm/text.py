"""Shared helpers for text, words and packed token ids."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from cellcohort.llm.workers import make_elementwise_udf

# Token ids are encoded as binary, four little-endian bytes each, the format data loaders read.
TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lower-cases A to Z and leaves other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's start offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), prefix_sums(is_word)[word_lists.offsets.to_numpy()]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of integer ``values``, followed by their total."""
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)


def unpack_ids(ids: Column | str) -> Column:
    """Decode packed token ids into an integer array; null gives an empty array."""
    return make_elementwise_udf(
        lambda packed: np.frombuffer(packed or b"", "<i4"), "array<int>"
    )(ids)
