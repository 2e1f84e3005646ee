from __future__ import annotations

import pytest

from tests.llm.corpus import SCHEMAS, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), "documents", make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in SCHEMAS:
        write_corpus(corpus_dir, table_name, [])
    return str(corpus_dir)
