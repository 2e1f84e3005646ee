"""Unigram scores from corpus word frequencies, as a baseline for language model scores.

The vocabulary is unbounded, so only its most frequent words are broadcast. They cover most tokens
and would otherwise be hot keys. All other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from cellcohort.functions.quoting import identifier
from cellcohort.llm.tables import stored
from cellcohort.llm.text import prefix_sums, split_words, sanitize_text
from cellcohort.llm.workers import limit_batch_size, make_batch_udf
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 32


def with_word_baseline(
    docs: DataFrame,
    training: DataFrame,
    text: str = "text",
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Texts are ASCII-lowercased, split on ASCII whitespace and given one end-of-text token. The
    score is the log10 probability under a unigram model of ``training`` with add-0.5 smoothing.
    Null counts as empty, and every row of ``docs`` is scored regardless of its other columns.
    """
    spark = docs.sparkSession
    limit_batch_size(spark)
    partial_counts = training.select(sanitize_text(text)).mapInArrow(
        _count_words, "word string, n bigint"
    )
    vocabulary = stored(aggregate(partial_counts, ["word"], "sum(n) AS n"))
    n_end_tokens = training.count()
    buckets = aggregate(
        vocabulary, ["floor(log2(n)) AS octave"], "count(*)", "sum(n)"
    ).collect()
    n_distinct = sum(row[1] for row in buckets) + (n_end_tokens > 0)
    n_tokens = sum(row[2] for row in buckets) + n_end_tokens

    broadcast_buckets = [
        cutoff
        for cutoff, *_ in buckets
        if sum(n for b, n, _ in buckets if b >= cutoff) <= broadcast_words
    ]
    frequent_words = vocabulary.filter(
        f"floor(log2(n)) >= {min(broadcast_buckets, default=64)} "
        f"AND octet_length(word) <= {MAX_BROADCAST_WORD_BYTES}"
    )
    broadcast_vocab = spark.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )
    lookup_udf = make_batch_udf(
        lambda texts: _look_up_frequent_words(texts, broadcast_vocab.value),
        "n_frequent bigint, log_counts double, rare array<string>",
    )
    row_struct = struct(
        *(identifier(name) for name in docs.columns if name != text), lit(0)
    )
    doc_stats = stored(
        docs.select(
            row_struct.alias("row"), lookup_udf(sanitize_text(text)).alias("words")
        ).selectExpr(
            "monotonically_increasing_id() AS place",
            "row",
            "words.*",
            "size(words.rare) AS n_rare",
        )
    )
    rare_word_stats = aggregate(
        join_skewed(
            doc_stats.selectExpr("place", "explode(rare) AS word"), vocabulary, ["word"]
        ),
        ["place"],
        "count(*) AS n_found",
        f"sum(log10(1 + n / {SMOOTHING}D)) AS gain",
    )
    denominator = n_tokens + SMOOTHING * (n_distinct + 1)
    result_exprs = {
        "n_tokens": "n_frequent + n_rare + 1",
        "n_known": f"n_frequent + nvl(n_found, 0) + {int(n_end_tokens > 0)}",
        "train_tokens": f"{n_tokens}L",
        "base_score": f"log_counts + n_rare * log10({SMOOTHING}D) + nvl(gain, 0) "
        f"+ {math.log10(n_end_tokens + SMOOTHING)}D "
        f"- (n_frequent + n_rare + 1) * {math.log10(denominator)}D",
    }
    passthrough_cols = [
        f"row.{identifier(name)}"
        for name in docs.columns
        if name not in (text, *result_exprs)
    ]
    return doc_stats.join(rare_word_stats, "place", "left").selectExpr(
        *passthrough_cols, *(f"{expr} AS {name}" for name, expr in result_exprs.items())
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pc.value_counts(split_words(pc.ascii_lower(batch[0]))[0])
        yield pa.record_batch(counts.flatten(), ["word", "n"])


def _look_up_frequent_words(
    texts: pa.Array, frequent_words: pa.Table
) -> pa.StructArray:
    """Return each text's number of frequent words, their summed log counts and its rare words."""
    words, offsets = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(words, frequent_words["word"])
    is_rare = indices.is_null().to_numpy(zero_copy_only=False)
    rare_offsets = prefix_sums(is_rare)[offsets]
    n_frequent = np.diff(offsets - rare_offsets)
    log_counts = np.log10(
        frequent_words["n"].to_numpy()[indices.drop_null().to_numpy()] + SMOOTHING
    )
    sums = np.bincount(
        np.repeat(np.arange(len(texts)), n_frequent), log_counts, len(texts)
    )
    rare_words = pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare))
    return pa.StructArray.from_arrays(
        [n_frequent, sums.astype(float), rare_words],
        ["n_frequent", "log_counts", "rare"],
    )
