"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in each language's reference text. The phrase
count, weighted by the bits needed to encode a phrase from that reference, estimates the
cross-entropy. The language with the lowest estimate is predicted. Classification needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, rlike, when, xxhash64

from cellcohort.llm.suffix_automaton import PhraseCounter, split_into_segments
from cellcohort.llm.text import sanitize_text
from cellcohort.llm.workers import WorkerSingleton, limit_batch_size, make_batch_udf

UNDETERMINED = "und"
SAMPLE_PASSAGES = 1000
PASSAGE_CHARS = 256
MIN_SCORE = 0.65

# Texts are split into segments that are parsed in parallel, so a long text costs no more per byte
# than a short one. Phrases can span segments, so the segment size does not affect the result.
SEGMENT_BYTES = 512
PHRASE_LENGTH_BITS = 8
LETTER_PATTERN = r"\p{L}"
LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


class LanguageIdentifier:
    """Predicts languages using one reference text per language, supplied or built by ``fit``."""

    def __init__(self, spark: SparkSession, references: Mapping[str, str]) -> None:
        self.references = dict(sorted(references.items()))
        self._parsers = WorkerSingleton(spark, _LanguageAutomata, self.references)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        sample_passages: int = SAMPLE_PASSAGES,
    ) -> LanguageIdentifier:
        """Fit a model on a sample of ``sample_passages`` passages of 256 characters.

        The sample is split evenly across languages, with at least one passage each, which bounds
        the data collected and broadcast. Passages are sampled by text hash, so row order,
        partitioning and duplicate rows do not affect the model. Rows with a null label or no
        letters are ignored, and an empty table produces a model with no languages.
        """
        spark = train_df.sparkSession
        limit_batch_size(spark)
        df = train_df.select(
            col(label_col).cast("string").alias("language"),
            sanitize_text(text_col).alias("text"),
        ).where("language IS NOT NULL")
        quota = max(
            1, sample_passages // max(1, df.select("language").distinct().count())
        )
        start = f"1 + pmod(hash(text), greatest(1, length(text) - {PASSAGE_CHARS}))"
        excerpt = expr(f"substr(text, {start}, {PASSAGE_CHARS})")
        fallback = regexp_extract(
            "text", f"(?s){LETTER_PATTERN}.{{0,{PASSAGE_CHARS - 1}}}", 0
        )
        passages = df.where(col("text").rlike(LETTER_PATTERN)).select(
            "language",
            xxhash64("text").alias("draw"),
            when(excerpt.rlike(LETTER_PATTERN), excerpt)
            .otherwise(fallback)
            .alias("passage"),
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY language ORDER BY draw, passage) AS place"
        )
        sample = (
            passages.mapInPandas(
                partial(_sample_passages, quota=quota), passages.schema
            )
            .distinct()
            .selectExpr("language", rank_expr, "passage")
            .where(f"place <= {quota}")
        )
        references: dict[str, str] = {}
        for language, _, passage in sorted(sample.collect()):
            references[language] = f"{references.get(language, '')} {passage}"
        return cls(spark, references)

    def predict(self, text_col: Column | str) -> Column:
        """Return a struct of ``language``, ``score`` and ``bits_per_byte`` for each full text.

        The score is the predicted language's softmax confidence, from 0 to 1: each extra phrase a
        language needs divides its weight by e. Ties are broken by language name. Null texts and
        texts with no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Only the text column is read, and identical texts get identical results.
        """
        parsers = self._parsers
        schema = "struct<language: string, score: double, bits_per_byte: double>"
        classify = make_batch_udf(
            lambda texts: parsers.get().classify(texts.to_pylist()), schema
        )
        return classify(
            when(rlike(text_col, lit(LETTER_PATTERN)), sanitize_text(text_col))
        )

    def keep_identified(
        self, docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows whose language score is at least ``min_score``.

        Null texts and texts with no letters are dropped. A model with no languages cannot score
        the remaining rows, so it keeps them all.
        """
        docs_with_letters = docs.where(rlike(text_col, lit(LETTER_PATTERN)))
        if not self.references:
            return docs_with_letters
        return docs_with_letters.where(self.predict(text_col)["score"] >= min_score)


def _sample_passages(
    batches: Iterator[pd.DataFrame], quota: int
) -> Iterator[pd.DataFrame]:
    """Reduce a partition to the first ``quota`` distinct passages per language, in hash order."""
    sample = None
    for batch in batches:
        merged = pd.concat([sample, batch]).drop_duplicates()
        sample = merged.sort_values(["draw", "passage"]).groupby("language").head(quota)
    if sample is not None:
        yield sample


def _letters(text: str) -> bytes:
    """Normalize to lower-case UTF-8 words surrounded by single spaces.

    All ASCII characters other than letters are treated as word separators.
    """
    return b" ".join(
        [b"", *text.lower().encode().translate(LETTERS_ONLY_TABLE).split(), b""]
    )


class _LanguageAutomata:
    """Classifies texts using one suffix automaton per language."""

    def __init__(self, references: Mapping[str, str]) -> None:
        texts = [_letters(text) for text in references.values()]
        self._languages = np.array(list(references), dtype=object)
        self._counters = [PhraseCounter(text) for text in texts]
        self._phrase_bits = np.log2([len(text) for text in texts]) + PHRASE_LENGTH_BITS

    def classify(self, texts: list[str | None]) -> pa.StructArray:
        """Return the predicted language, score and bits per byte for each text."""
        language = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        entropy = np.full(len(texts), np.nan)
        valid_indices = [i for i, text in enumerate(texts) if text]
        if valid_indices and self._counters:
            normalized = [_letters(texts[i]) for i in valid_indices]
            bits = self._count_phrases(normalized) * self._phrase_bits
            min_bits = bits.min(axis=1)
            extra_phrases = (bits - min_bits[:, None]) / self._phrase_bits.mean()
            language[valid_indices] = self._languages[bits.argmin(axis=1)]
            score[valid_indices] = 1 / np.exp(-extra_phrases).sum(axis=1)
            entropy[valid_indices] = min_bits / [len(text) for text in normalized]
        return pa.StructArray.from_arrays(
            [
                pa.array(language, pa.string()),
                score,
                pa.array(entropy, from_pandas=True),
            ],
            ["language", "score", "bits_per_byte"],
        )

    def _count_phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        segments, starts = split_into_segments(texts, SEGMENT_BYTES)
        return np.column_stack(
            [counter.count(segments, starts) for counter in self._counters]
        )
