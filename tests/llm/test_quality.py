from __future__ import annotations

import re
from collections import Counter

from cellcohort.llm import jobs, quality
from cellcohort.llm.tables import read_table
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    read_shared_rows,
    write_corpus,
)
from tests.support import assert_same_rows, get_shared_data_dir, tuples

# Synthetic web page lines, each mapped to the rule it must fail (None if it passes).
LABELLED_LINES = {
    "Home | Products | About | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Back to top": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2020 Nobody. ALL RIGHTS RESERVED.": "boilerplate",
    "cheap best top deals": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "odd### words$$$ here. and%%% there": "punctuation",
    'She said, "It holds if a > b."': None,
    "A full sentence. And a loose end": None,
    "これは文です。": None,
    " ": None,
}


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeat_starts = [
        i for i in range(len(words) - 2) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    n_repeated_words = len({i + offset for i in repeat_starts for offset in range(3)})
    nonblank_lines = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(nonblank_lines) - len(set(nonblank_lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    half_repeated = (
        " ".join(f"w{n}" for n in [*range(15), *range(100, 130), *range(15)]) + " ."
    )
    edge_cases = [
        "a a a a",
        "a b a b a",
        prose(1, 49),
        prose(1, 50),
        half_repeated[:-2],
        "\n".join(LABELLED_LINES),
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(edge_cases),
        *read_shared_rows("documents", "doc_id", "text"),
    ]
    actual = tuples(
        jobs.assess_quality(spark, write_corpus(tmp_path, "documents", rows))
    )
    assert_same_rows(
        [row[:7] for row in actual],
        [(n, *reference_quality_metrics(text)) for n, text in rows],
    )
    assert not any(
        base_failed and kept for *_, base_failed, kept in (row[:8] for row in actual)
    )


def test_each_line_fails_expected_rule(spark):
    lines_df = create_small_dataframe(
        spark, [(line,) for line in LABELLED_LINES], "text string"
    )
    for line, assessment in lines_df.select(
        "text", quality.assess_text("text")
    ).collect():
        failed_rules = [
            rule for rule in quality.LINE_RULES if assessment[f"n_{rule}_lines"]
        ]
        assert failed_rules == [LABELLED_LINES[line]] * bool(LABELLED_LINES[line]), line
        assert assessment.clean_text == ("" if failed_rules else line)


def test_removes_low_quality_lines_and_drops_heavily_filtered_documents(
    spark, tmp_path
):
    clean_text = f"{prose(1)}\n\n\n{prose(2)}"
    menu = " | ".join(prose(3, 200).split())
    with_boilerplate = (
        f"Menu\n{clean_text}\n{clean_text.splitlines()[0]}\nPrivacy Policy."
    )
    texts = [clean_text, with_boilerplate, f"{clean_text}\n{menu}", None]
    data_dir = write_corpus(tmp_path, "documents", [*enumerate(texts), (0, clean_text)])
    docs = read_table(spark, data_dir, "documents")
    cleaned = quality.clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [(doc_id, clean_text, "extra") for doc_id in (0, 0, 1)]
    assert_same_rows(cleaned.select("doc_id", "text", "kept"), expected)


def test_filter_decisions_match_quality_labels(spark):
    labels = dict(read_shared_rows("labels", "doc_id", "quality"))
    rows = (
        jobs.assess_quality(spark, get_shared_data_dir("sf0.01"))
        .filter("NOT base_failed")
        .collect()
    )
    outcomes = {(labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels}
    assert outcomes == {(0, False), (1, True)}


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.assess_quality(spark, empty_corpus).collect() == []
