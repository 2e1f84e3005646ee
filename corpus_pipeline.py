"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage
except the last returns rows with the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cellcohort.llm import packing, quality, simhash
from cellcohort.llm.jobs import WORD_TOKENIZER
from cellcohort.llm.language import LanguageIdentifier
from cellcohort.llm.tables import read_table, stored
from cellcohort.llm.text import resolve_tokenizer_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a labelled language.

    The same filter applies to documents with a null label.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or mostly low-quality documents."""
    return quality.clean_documents(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position, as input for ``packing.assemble_sequences``."""
    return packing.pack(
        packing.split_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory.

    Extra columns are preserved until the packing stage. An empty table produces no chunks.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
