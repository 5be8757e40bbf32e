"""Tests that compare winnowing-based decontamination with a brute-force n-gram search."""

import re

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, random_words, windows
from tests.support import assert_rows, to_records
from triagelake.llm import decontamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items, window_words=10):
    item_ids_by_window = {}
    for item_id, text in items:
        if words := reference_tokenize(text):
            for window in windows(words, min(len(words), window_words)):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    for doc_id, text in rows:
        hit_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(windows(reference_tokenize(text), length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_window[window] - {None}
        yield doc_id, tuple(sorted(hit_positions)), tuple(sorted(matched_item_ids))


def assert_matches_brute_force(marked_df, expected):
    rows = to_records(marked_df.select("doc_id", "hit_words", "item_ids"))
    actual = [
        (doc_id, tuple(hit_positions), tuple(item_ids))
        for doc_id, hit_positions, item_ids in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_injected_passages_short_items_and_edge_cases(
    corpus, frame, either_join
):
    item = random_words(1, 30)
    items = [
        (10, " ".join(item)),
        (10, " ".join(item)),
        (2, " ".join(item[15:])),
        (3, "Second, TEXT!"),
        (4, "la " * 12),
        (None, "row without"),
        (5, "?!"),
        (6, None),
    ]
    rows = [
        *(
            (
                offset,
                " ".join(
                    random_words(50 + offset, offset) + item[offset : offset + 10]
                ),
            )
            for offset in range(21)
        ),
        (30, " ".join(item[:9] + ["other"] + item[10:19])),
        (31, ",\n".join(item).replace("w", "W")),
        (32, "la " * 9 + "di " + "la " * 25),
        (33, " ".join(random_words(2, 60_000) + item[3:14])),
        *EDGE_CASE_ROWS,
    ]
    expected = list(brute_force_contamination(rows, items))
    assert (30, (), ()) in expected and (31, tuple(range(30)), (2, 10)) in expected

    docs = corpus(rows)
    benchmark_df = frame(items, BENCHMARK_SCHEMA)
    assert_matches_brute_force(
        decontamination.mark_contamination(docs, benchmark_df), expected
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row, (_, hits, _) in zip(rows, expected) if not hits],
    )


@pytest.mark.parametrize(
    ("window_words", "gram_words", "shortest"), [(10, 6, 7), (10, 2, 4), (7, 1, 7)]
)
def test_finds_all_matches_despite_hash_ties_in_two_word_vocabulary(
    corpus, frame, window_words, gram_words, shortest
):
    items = [
        (length, " ".join(random_words(length, length, 2)))
        for length in range(shortest, 15)
    ]
    rows = [(i, " ".join(random_words(100 + i, i, 2))) for i in range(80)]
    marked_df = decontamination.mark_contamination(
        corpus(rows), frame(items, BENCHMARK_SCHEMA), window_words, gram_words
    )
    assert_matches_brute_force(
        marked_df, list(brute_force_contamination(rows, items, window_words))
    )


def test_empty_tables(corpus, frame):
    assert decontamination.mark_contamination(
        corpus([]), frame([(1, "some words")], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert decontamination.drop_contaminated(
        corpus(EDGE_CASE_ROWS), frame([], BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
