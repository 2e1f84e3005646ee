"""Jobs that run each operator on a full table in a corpus directory and return a compact report.

A corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, struct, xxhash64

from cellcohort.llm import (
    licenses,
    packing,
    quality,
    simhash,
    url_filter,
    warc,
    warc_files,
)
from cellcohort.llm.bpe import BytePairCodec
from cellcohort.llm.context_mixing import ContextMixingModel
from cellcohort.llm.language import LanguageIdentifier
from cellcohort.llm.license_templates import CORE_NAME_TEMPLATES
from cellcohort.llm.nn_descent import NeighbourIndex
from cellcohort.llm.tables import read_table
from cellcohort.llm.text import TOKEN_ID_DTYPE, resolve_tokenizer_path, sanitize_text
from cellcohort.llm.url_filter import ALLOW, BLOCK, SiteRule
from cellcohort.llm.word_counts import with_word_baseline
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.runtime import make_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_ID_MODULUS = 20
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and a digest of each result."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        f"length(coded.ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.text, 256) AS decoded_sha256",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% so that accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("best")
    ).selectExpr(
        "doc_id",
        "held_out",
        "best.language AS lang_pred",
        "best.score",
        "best.bits_per_byte",
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes quality filtering after line-level cleaning, and why."""
    docs = read_table(spark, data_dir, "documents")
    assessments = docs.select("doc_id", quality.assess_text("text").alias("verdict"))
    return assessments.select("doc_id", "verdict.*").drop("clean_text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files in a new directory, then read back and report each capture."""
    warc_dir = output_dir or make_temp_path(spark, "warc")
    warc.write_pages(read_table(spark, data_dir, "pages"), warc_dir)
    page_id_template = "bigint(get_json_object(get({}, 0).content, '$.key'))"
    return warc.assemble_captures(warc_files.read_records(spark, warc_dir)).selectExpr(
        f"{page_id_template.format('metadata')} AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"{page_id_template.format('original.metadata')} AS refers_to",
        r"substring_index(request.http_head, '\r', 1) AS request_line",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find nearest neighbours for those whose id is a multiple of 20."""
    df = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.build(df).search(
        df.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context mixing and a word-frequency baseline, holding out 20%."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(1, of=5).alias("held_out"), "text")
    train_df = docs.filter("NOT held_out")
    model = ContextMixingModel.fit(train_df)
    partial_scores = with_word_baseline(
        docs.withColumn("model", model.start_score("text")), train_df
    )
    return model.finish_score(partial_scores, "model").selectExpr(
        "* EXCEPT (model)", "model.log10_probability AS score", "model.bits_per_byte"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document's licences, and where it mentions the MIT, Apache or GNU licence."""
    docs = read_table(spark, data_dir, "documents").select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("document"),
        sanitize_text("text").alias("text"),
    )
    core_filter = f"FILTER (WHERE template < {len(CORE_NAME_TEMPLATES)})"
    match_summary = aggregate(
        licenses.find_licenses(docs, key="document"),
        ["document"],
        f"count(*) {core_filter} AS n_base",
        f"min(first_word) {core_filter} AS first_word",
        f"max(first_word) {core_filter} AS last_word",
        f"sort_array(collect_set(label) {core_filter}) AS base_labels",
        "sort_array(collect_set(label)) AS labels",
        "max(similarity) AS score",
    )
    word_counts = docs.selectExpr(
        "document", f"{licenses.count_words('text')} AS n_words"
    )
    return join_skewed(word_counts, match_summary, ["document"], "left").selectExpr(
        "document.doc_id",
        "n_words",
        "nvl(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "nvl(score, 0) AS score",
    )


def filter_urls(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify every page's URL by the site rules, then by the ``url`` column of ``blocklist``."""
    entries = url_filter.build_site_entries(spark, SITE_RULES)
    if blocklist is not None:
        entries = entries.unionByName(url_filter.build_page_entries(blocklist))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(pages, entries)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed_url")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and report each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.split_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    ids = f"substr(ids, piece.offset * {packing.ID_BYTES} + 1, piece.length * {packing.ID_BYTES})"
    report_expr = (
        f"struct(piece.doc_id, piece.start, piece.length, crc32({ids}) AS ids_crc32, "
        "piece.doc_tokens, sequence_id, piece.offset)"
    )
    sequences = packing.pack_sequences(chunks)
    return sequences.selectExpr(f"inline(transform(pieces, piece -> {report_expr}))")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds, or false if it is null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
