"""Tests for BloomFilteredLookup under each join strategy that the lookup table size can trigger."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows
from triagelake.llm import frames, shortlist


@pytest.fixture(params=["broadcast", "filtered", "crowded filter", "no filter"])
def each_plan(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    if request.param == "crowded filter":
        monkeypatch.setattr(shortlist, "BLOCK_NUMBER_BITS", 1)
    if request.param == "no filter":
        monkeypatch.setattr(shortlist, "MAX_ENTRIES_PER_BLOCK", -1)


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        n_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_every_strategy_matches_plain_join(corpus, each_plan):
    rows = [*((i, f"text {i}") for i in range(400)), *EDGE_CASE_ROWS]
    targets = [
        *rows[:400:8],
        (0, "text 0"),
        (9004, "one id, first text"),
        (9005, "a Repeated row"),
        (None, None),
    ]
    docs, entries = (
        corpus(data).withColumn("key", frames.document_key())
        for data in (rows, [*targets, (7, "absent")])
    )
    lookup = shortlist.BloomFilteredLookup(
        entries.select("key", col("doc_id").alias("entry")), "key"
    )

    expected = [(*row, entry[0]) for row in rows for entry in targets if row == entry]
    assert_rows(lookup.join(docs).select("doc_id", "text", "entry"), expected)
    for result_df, is_matched in [
        (lookup.listed(docs), True),
        (lookup.unlisted(docs), False),
    ]:
        assert sorted(result_df.columns) == sorted(docs.columns)
        assert_rows(
            result_df.select("doc_id", "text"),
            [row for row in rows if (row in targets) == is_matched],
        )


@pytest.mark.parametrize("entries", [[], [(None,)]], ids=["empty list", "null entry"])
def test_empty_or_null_only_lookup_matches_no_rows(frame, either_join, entries):
    df = frame([(1,), (None,)], "key bigint")
    lookup = shortlist.BloomFilteredLookup(frame(entries, "key bigint"), "key")
    assert lookup.listed(df).isEmpty()
    assert_rows(lookup.unlisted(df), [(1,), (None,)])


def test_large_lookup_avoids_shuffling_most_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(shortlist, "BLOCK_NUMBER_BITS", 6)
    n_entries = 12 << shortlist.BLOCK_NUMBER_BITS
    df = spark.range(50_000)
    lookup = shortlist.BloomFilteredLookup(spark.range(n_entries), "id")
    for result_df in (lookup.listed(df), lookup.unlisted(df)):
        assert (
            2 * n_entries
            <= count_shuffled_rows(result_df)
            < 2 * n_entries + 0.12 * 50_000
        )
