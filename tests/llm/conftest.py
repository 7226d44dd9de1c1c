"""Rows that every corpus operator must cope with."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Missing keys and texts, repeated rows, a long text and a column whose name an operator also uses."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(1, "A short text.", 5), (1, "A short text.", 5), (2, None, None), (3, "", 0), (None, "no key here", 1),
            (4, " \n\t ", 2), (5, long_text, 3), (6, "one", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("false")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
