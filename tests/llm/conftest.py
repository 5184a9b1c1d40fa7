"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, numbered from 0 unless ids are given."""
    def build(texts, ids=None):
        rows = [(i, text, "en", "web") for i, text in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Made-up texts of so many words from a small vocabulary."""
    def write(seed, n_words, vocabulary=400):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))
    return write
