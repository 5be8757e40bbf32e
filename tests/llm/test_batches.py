"""Tests for text batching within tasks, word hashing and the shared DataFrame helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import split_ascii_words
from tests.support import assert_rows, get_physical_plan, to_records
from triagelake.llm import frames
from triagelake.llm.batches import map_texts
from triagelake.llm.words import hash_ngrams, split_words


@settings(deadline=None)
@given(st.lists(st.text("a\0é \t\n\x0b\x1c\xa0", max_size=40), max_size=8))
def test_word_hashes_match_iff_bytes_match(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_ascii_words(text)]
    assert list(words.counts) == [len(split_ascii_words(text)) for text in texts]
    hashes = hash_ngrams(words, np.arange(len(expected)), 1)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_map_texts_processes_each_row_once_in_bounded_slices(corpus):
    rows = [(i, "x" * (i % 30)) for i in range(300)] + [(300, "x" * 5000)]

    def measure_slice(texts):
        lengths = list(map(len, texts.to_pylist()))
        return [lengths, [sum(lengths) - max(lengths)] * len(lengths)]

    actual = to_records(
        map_texts(corpus(rows), measure_slice, "own int, others int", slice_bytes=100)
    )
    assert sorted(row[:2] for row in actual) == [
        (doc_id, len(text)) for doc_id, text in rows
    ]
    assert max(size_excluding_longest for *_, size_excluding_longest in actual) <= 150


def test_map_texts_replaces_invalid_utf8(spark):
    # The input is deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert_rows(
        map_texts(docs, lambda texts: [texts.to_pylist()], "seen string", keep=()),
        [("a\ufffdb",)],
    )


def test_join_side_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    small_join, large_join = (
        spark.range(10**9).join(frames.materialize_join_side(spark.range(size)), "id")
        for size in (10, 100)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        small_join
    ) and "SortMergeJoin" in get_physical_plan(large_join)


def test_sample_per_group_caps_group_size_and_preserves_total_count(spark):
    df = spark.range(5000).select(
        (col("id") < 1).alias("is_rare"), (col("id") % 700).alias("value")
    )
    sample = to_records(frames.sample_per_group(df, ["is_rare"], "value", 20))
    assert [is_rare for is_rare, *_ in sorted(sample)] == [False] * 20 + [True]
    assert sum(n_rows for *_, n_rows in sample) == 5000
    assert_rows(
        frames.sample_per_group(df.repartition(5), ["is_rare"], "value", 20), sample
    )
