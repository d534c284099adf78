"""Shared corpus directory fixtures for the text operator tests."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_spam,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *(generate_spam(seed, 90) for seed in range(4)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_document_rows(texts)
    )


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")
