from __future__ import annotations

import re
from random import Random

import pytest

from cellcohort.llm import jobs
from cellcohort.llm.license_templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from cellcohort.llm.licenses import find_licenses
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    read_shared_rows,
    write_corpus,
)
from tests.support import assert_same_rows, tuples

LICENSE_PHRASES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}


def reference_license_scan(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_name_detection_matches_reference_scan(spark, tmp_path):
    rng = Random(0)
    vocabulary = [
        "MIT",
        "license",
        "License",
        "apache",
        "General",
        "public",
        "licenses",
        "émit",
        "MİT",
    ]
    random_texts = [
        "".join(rng.choice(vocabulary) + rng.choice(" \n_-,\xa0") for _ in range(size))
        for size in range(0, 400, 10)
    ]
    texts = [
        *random_texts,
        "mit license " * 50,
        prose(1, 5000) + " General Public License",
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(texts),
        *[(None, "MIT License")] * 2,
    ]
    rows += read_shared_rows("documents", "doc_id", "text", scale="sf0.001")
    actual = jobs.scan_licenses(
        spark, write_corpus(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_license_scan(text)) for doc_id, text in rows],
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0


def test_small_edits_match_with_lower_similarity(spark):
    words = [f"w{n}" for n in range(30)]
    variants = [
        words,
        [*words[:10], "added", "words", *words[10:]],
        words[:10] + words[13:],
        [*words[:10], "changed", *words[11:]],
        words + words,
        words[:20],
        words[15:] + words[:15],
        [*words[:15], *["far"] * 20, *words[15:]],
    ]
    rows = [
        (doc_id, " ".join(["lead", "in", *variant]))
        for doc_id, variant in enumerate(variants)
    ]
    docs = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    actual = find_licenses(
        docs,
        templates=[
            LicenseTemplate("x", " ".join(words)),
            LicenseTemplate("short", "w1"),
        ],
    )
    assert_same_rows(
        actual.drop("label", "template"),
        [
            *(
                (0, 2, 31, 1.0),
                (1, 2, 33, 30 / 32),
                (2, 2, 28, 27 / 30),
                (3, 2, 31, 29 / 30),
            ),
            *((4, 2, 31, 1.0), (4, 32, 61, 1.0)),
        ],
    )


def test_bigram_adjacent_to_edit_counts_toward_similarity(spark):
    texts = [
        "This is free and unencumbered software released into public domain",
        "This is truly free and unencumbered software released into the public domain",
        "one two four five",
        "CC BY-NC 4.0",
    ]
    docs = create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )
    actual = find_licenses(
        docs, templates=[*TEMPLATES, LicenseTemplate("x", "one two three four five")]
    )
    assert_same_rows(
        actual.drop("template"),
        [
            *((0, "unlicense", 0, 9, 10 / 11), (1, "unlicense", 0, 11, 11 / 12)),
            *((2, "x", 0, 3, 0.8), (3, "cc-by-nc", 0, 2, 1.0)),
        ],
    )


def test_spurious_ngram_does_not_block_match_or_extend_span(spark):
    words = [f"w{n}" for n in range(30)]
    variants = [
        [*words[:20], "w25", "w26", *words[20:]],
        [*words[:24], *["far"] * 7, "w24", "w25"],
    ]
    docs = create_small_dataframe(
        spark, list(enumerate(map(" ".join, variants))), "doc_id long, text string"
    )
    actual = find_licenses(docs, templates=[LicenseTemplate("x", " ".join(words))])
    assert_same_rows(
        actual.drop("label", "template"), [(0, 0, 31, 30 / 32), (1, 0, 23, 0.8)]
    )


def test_notice_fragments_do_not_mask_adjacent_full_match(spark):
    words = [f"w{n}" for n in range(32)]
    variants = [
        words[2:5] + words,
        words[:3] * 2000 + words,
        words + words[-3:] * 20 + words[:3] * 20 + words,
        [*words[:16], *["added"] * 8, *words[16:]],
    ]
    docs = create_small_dataframe(
        spark, list(enumerate(map(" ".join, variants))), "doc_id long, text string"
    )
    actual = find_licenses(docs, templates=[LicenseTemplate("x", " ".join(words))])
    assert_same_rows(
        actual.drop("label", "template"),
        [
            *(
                (0, 3, 34, 1.0),
                (1, 6000, 6031, 1.0),
                (2, 0, 31, 1.0),
                (2, 152, 183, 1.0),
            ),
            (3, 0, 39, 0.8),
        ],
    )


@pytest.mark.parametrize("gram_words", [2, 3])
def test_detects_notices_reformatted_as_comments(spark, gram_words):
    rows = [
        (label, text.upper().replace(" ", "\n * ", 5))
        for label, text in NOTICE_TEMPLATES
    ]
    docs = create_small_dataframe(
        spark, [*rows, ("none", prose(1))], "name string, text string"
    )
    actual = find_licenses(docs, key="name", gram_words=gram_words).select(
        "name", "label"
    )
    assert set(tuples(actual)) == {(label, label) for label, _ in NOTICE_TEMPLATES}


def test_scan_avoids_python_udfs_and_cross_joins_and_handles_empty_input(
    spark, empty_corpus, capsys
):
    result = jobs.scan_licenses(spark, empty_corpus)
    result.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert result.collect() == []
