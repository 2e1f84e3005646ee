from __future__ import annotations

import pytest

import corpus_pipeline
from cellcohort.llm.tables import read_table, stored
from tests.llm.corpus import make_edge_case_documents, prose, write_corpus
from tests.support import assert_same_rows


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 400, lang), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 3)
    ]
    clean_rows.append((9, prose(9, 400), None))
    dropped_by_stage = {
        "language_id": [
            (20, " ".join(f"{n}." for n in range(99)), "aa"),
            (21, None, "aa"),
        ],
        "quality_rules": [
            (30, prose(30, 20), "aa"),
            (31, " | ".join(prose(31).split()), "aa"),
        ],
        "simhash_near_dedup": [
            (40, f"Skip to content\n{clean_rows[0][1].upper()}", "aa"),
            clean_rows[1],
        ],
        "packing": [],
    }
    remaining_rows = clean_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    data_dir = write_corpus(tmp_path, "documents", remaining_rows)
    docs = original = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = stored(stage(spark, docs, data_dir))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert_same_rows(docs.select("doc_id"), [row[:1] for row in remaining_rows])
    pipeline_output = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        pipeline_output.select("doc_id", "ids"), docs.select("doc_id", "ids")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_documents_in_isolation(
    spark, odd_corpus, name, stage
):
    output_rows = stage(
        spark, read_table(spark, odd_corpus, "documents"), odd_corpus
    ).collect()
    long_doc_ids = {
        doc_id for doc_id, text in make_edge_case_documents() if len(text or "") > 500
    }
    assert long_doc_ids <= {row.doc_id for row in output_rows}


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
