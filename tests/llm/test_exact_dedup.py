"""Tests that compare exact deduplication with pure-Python grouping, including under forced hash collisions."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows
from triagelake.llm import exact_dedup

LONG_TEXT = "a long text " * 50_000
ROWS = [
    *enumerate(
        [
            "Hello",
            "hello",
            "HELLO",
            "Hello",
            "hello ",
            "École",
            "école",
            "ÉCOLE",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
        ]
    ),
    (None, "Hello"),
    *((100 + i, "hot") for i in range(300)),
    *EDGE_CASE_ROWS,
]


def colliding_hash(content):
    return (length(content) % 2).cast("string").cast("binary")


def groups(ignore_ascii_case):
    rows_by_content = defaultdict(list)
    for doc_id, text in ROWS:
        content = (text or "").encode()
        rows_by_content[content.lower() if ignore_ascii_case else content].append(
            (doc_id, text)
        )
    return rows_by_content.values()


@pytest.mark.parametrize(
    ("keep", "ignore_ascii_case", "hashed"),
    [("smallest", False, exact_dedup.content_hash), ("largest", True, colliding_hash)],
)
def test_groups_duplicates_by_byte_equality(
    corpus, either_join, keep, ignore_ascii_case, hashed
):
    expected_marked, expected_deduped = [], []
    for group in groups(ignore_ascii_case):
        candidates = [row for row in group if row[0] is not None] or group
        canonical_row = {"smallest": min, "largest": max}[keep](
            candidates, key=lambda row: row[0]
        )
        expected_marked += [
            (*row, canonical_row[0], len(group), row[0] == canonical_row[0])
            for row in group
        ]
        expected_deduped.append(canonical_row)

    docs = corpus(ROWS)
    marked_df = exact_dedup.mark_exact_duplicates(docs, keep, ignore_ascii_case, hashed)
    assert_rows(
        marked_df.select("doc_id", "text", "keep_id", "group_size", "kept"),
        expected_marked,
    )
    deduped_df = exact_dedup.drop_exact_duplicates(
        docs, keep, ignore_ascii_case, hashed
    )
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), expected_deduped)


def test_tie_break_on_equal_ids_is_independent_of_row_order(frame):
    rows = [(1, "same", "first source"), (1, "same", "second source")]
    schema = "doc_id bigint, text string, source string"
    result, reversed_result = (
        exact_dedup.drop_exact_duplicates(frame(data, schema)).collect()
        for data in (rows, rows[::-1])
    )
    assert result == reversed_result and len(result) == 1


def test_empty_table(corpus):
    assert exact_dedup.mark_exact_duplicates(corpus([])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(corpus([])).isEmpty()
