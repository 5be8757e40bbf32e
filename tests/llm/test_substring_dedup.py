"""Tests for difference-cover substring deduplication against a brute-force index of every window."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, split_ascii_words, random_words, windows
from tests.support import to_records
from triagelake.llm.substring_dedup import DifferenceCover, remove_repeated_passages


def brute_force_dedup(rows, window_words):
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in windows(split_ascii_words(text), window_words):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_indices = split_ascii_words(text), set()
        for start, window in enumerate(windows(words, window_words)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_indices.update(range(start, start + window_words))
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(deduped_df, rows, window_words):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_ascii_words(row.text))
        for row in deduped_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, window_words), key=repr
    )


def test_detects_duplicate_passages_at_every_alignment(corpus, either_join):
    passages = [random_words(1000 + offset, 50) for offset in range(31)]
    texts = [
        *(
            random_words(offset, offset) + passage
            for offset, passage in enumerate(passages)
        ),
        *(
            random_words(100 + offset, offset)
            + [word for passage in passages for word in (*passage, f"gap{offset}")]
            for offset in range(31)
        ),
        passages[0][:49] + ["one", "short"],
        random_words(2, 60) * 3,
        random_words(3, 50_000) + passages[5] + random_words(4, 70),
        random_words(5, 9) + passages[5][20:] + random_words(4, 70),
    ]
    dup_text = " ".join(random_words(6, 80))
    id_edge_cases = [
        (500, dup_text),
        (500, dup_text),
        (501, dup_text),
        (501, "x " * 70),
        (None, dup_text),
    ]
    rows = [*enumerate(map(" ".join, texts)), *id_edge_cases, *EDGE_CASE_ROWS]
    assert_matches_brute_force(remove_repeated_passages(corpus(rows)), rows, 50)


def test_removes_dense_overlapping_duplicates_with_custom_cover(corpus):
    rows = [(i * 7 % 61, " ".join(random_words(i, i, 2))) for i in range(61)]
    assert_matches_brute_force(
        remove_repeated_passages(corpus(rows), 9, DifferenceCover(7, (1, 2, 4))),
        rows,
        9,
    )


def test_preserves_whitespace_in_remaining_text(corpus):
    rows = [(1, " a b\nc d "), (2, "Title\n\na  b c\td\nthe end\n"), (3, "x a b c d")]
    deduped_df = remove_repeated_passages(
        corpus(rows), 4, DifferenceCover(3, (0, 1)), keep=["doc_id", "n_words"]
    )
    assert sorted(to_records(deduped_df)) == [
        (1, " a b\nc d ", 4, 0, []),
        (2, "Title\n\nthe end\n", 7, 4, [{"start": 1, "end": 5}]),
        (3, "x ", 5, 4, [{"start": 1, "end": 5}]),
    ]


def test_handles_empty_input_and_rejects_invalid_cover_or_window(corpus):
    assert remove_repeated_passages(corpus([])).isEmpty()
    assert to_records(remove_repeated_passages(corpus([(1, None)]))) == [
        (1, "", 0, 0, [])
    ]
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus([]), window_words=30)
