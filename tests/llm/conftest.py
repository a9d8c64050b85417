"""Fixtures for the text operators."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, component_id string, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, with further columns named like those that operators add."""

    def build(texts):
        return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
