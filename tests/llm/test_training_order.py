"""Tests for the Feistel permutation and for reading training shards with Spark and as raw files."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import EDGE_CASE_ROWS, random_words
from triagelake.llm import training_order
from triagelake.llm.training_order import (
    feistel_permute,
    read_training_shards,
    write_training_shards,
)

ROWS = [
    *((i, " ".join(random_words(i, i))) for i in range(40)),
    (50, "long " * 9000),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(feistel_permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    indices = np.arange(5000)
    slots = feistel_permute(indices, 5000, "one")
    assert abs(np.corrcoef(indices, slots)[0, 1]) < 0.05
    assert np.mean(slots == feistel_permute(indices, 5000, "other")) < 0.01
    assert list(feistel_permute(indices[77:80], 5000, "one")) == list(slots[77:80])
    assert 2**38 < feistel_permute(indices, 10**12, "one").max() < 10**12


def test_shards_contain_all_documents_and_resume_mid_shard(
    spark, corpus, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(training_order, "SLICE_BYTES", 300)
    layout = write_training_shards(
        corpus(ROWS), str(tmp_path), tokenizer, "key", 32, shard_sequences=100
    )
    files = sorted(
        tmp_path.glob("shards/*/part-*"),
        key=lambda file: int(file.parent.name.removeprefix("shard=")),
    )
    assert {file.stat().st_size for file in files[:-1]} == {
        100 * layout.record.itemsize
    }
    records = np.concatenate([np.fromfile(file, layout.record) for file in files])
    assert list(
        feistel_permute(records["sequence"], layout.n_sequences, "key")
    ) == list(range(layout.n_sequences))

    unshuffled = records[np.argsort(records["sequence"])]
    token_stream = np.concatenate(
        [record["token_ids"][: record["n_tokens"]] for record in unshuffled]
    )
    doc_ends = np.flatnonzero(token_stream == layout.separator_id)
    doc_tokens = [
        tuple(token_stream[prev_end + 1 : end])
        for prev_end, end in pairwise([-1, *doc_ends])
    ]
    expected = list(
        map(
            tuple,
            tokenizer.encode(pa.array([text or "" for _, text in ROWS])).to_pylist(),
        )
    )
    assert Counter(doc_tokens) == Counter(expected)

    resumed_rows = (
        read_training_shards(spark, str(tmp_path), from_slot=130)
        .orderBy("slot")
        .collect()
    )
    assert [(row.slot, row.sequence, row.token_ids) for row in resumed_rows] == [
        (slot, record["sequence"], record["token_ids"].tobytes())
        for slot, record in enumerate(records[130:], 130)
    ]
    assert all(
        layout.locate(row.slot) == (row.shard, row.byte_offset) for row in resumed_rows
    )
    first_doc_index = np.searchsorted(
        doc_ends, np.cumsum(unshuffled["n_tokens"]) - unshuffled["n_tokens"]
    )
    expected_docs = {
        (doc_id, token_ids) for (doc_id, _), token_ids in zip(ROWS, expected)
    }
    assert all(
        (row.doc_id, doc_tokens[first_doc_index[row.sequence]]) in expected_docs
        for row in resumed_rows
    )


def test_empty_corpus_writes_no_shards_and_overwrite_is_rejected(
    spark, corpus, tokenizer, tmp_path
):
    assert (
        write_training_shards(corpus([]), str(tmp_path), tokenizer, "key").n_sequences
        == 0
    )
    assert read_training_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException):
        write_training_shards(corpus(EDGE_CASE_ROWS), str(tmp_path), tokenizer, "key")
