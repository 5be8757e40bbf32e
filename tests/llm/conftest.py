"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from triagelake.llm import bpe, frames


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory for ``(doc_id, text)`` DataFrames, with extra columns that clash with operator column names."""
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        lambda rows: frame(rows, "doc_id bigint, text string")
        .repartition(3)
        .select("*", *extra_cols)
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], bpe.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return bpe.WordTokenizer.load(tokenizer_file)
