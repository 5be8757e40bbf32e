"""Tests that compare the token-group Jaccard join with a brute-force all-pairs reference."""

import re
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    replace_random_words,
    random_words,
    windows,
)
from tests.support import assert_rows
from triagelake.llm import jaccard_join, token_groups


def brute_force_components(rows, shingle_words=5, threshold_percent=75):
    """Return each row's shingle set and the rows in its connected component."""
    shingle_sets = []
    for _, text in rows:
        words = [word.lower() for word in split_ascii_words(text)]
        shingle_sets.append(
            set(windows(words, min(len(words), shingle_words))) if words else set()
        )
    components = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and j not in components[i]
            and 100 * overlap
            >= threshold_percent * len(shingle_sets[i] | shingle_sets[j])
        ):
            merged = components[i] | components[j]
            for idx in merged:
                components[idx] = merged
    return shingle_sets, [[rows[idx] for idx in component] for component in components]


def first_row(group):
    return min(group, key=lambda row: (row[0] is None, row[0] or 0))


def assert_matches_brute_force(corpus, rows, *join_args):
    shingle_sets, groups = brute_force_components(rows, *join_args)
    expected = [
        (row[0], len(shingles), first_row(group)[0])
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]
    assert_rows(jaccard_join.near_duplicate_groups(corpus(rows), *join_args), expected)
    return {doc_id: component_id for doc_id, _, component_id in expected}


def test_thresholds_transitive_matches_boilerplate_and_edge_cases(corpus, either_join):
    base = random_words(1, 400)
    long_doc = random_words(2, 40_000)
    boilerplate = random_words(3, 60)
    texts = [
        *(random_words(4, 104)[:length] for length in (104, 79)),
        *(random_words(5, 104)[:length] for length in (104, 78)),
        *(base[start : start + 104] for start in range(280, -1, -14)),
        *(
            boilerplate + random_words(200 + suffix_length, suffix_length)
            for suffix_length in range(8, 30)
        ),
        long_doc,
        replace_random_words(long_doc, 1, 500),
        ["Too", "Short"],
        ["too\n", "short"],
        ["too", "short", "by", "far"],
        ["École"],
        ["école"],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (None, "TOO SHORT"),
        (9004, " ".join(base[:104])),
    ]
    components = assert_matches_brute_force(corpus, rows)
    assert [components[doc_id] for doc_id in (1, 3, 24, 9002)] == [0, 3, 4, 9002]


@pytest.mark.parametrize(("shingle_words", "percent"), [(5, 75), (1, 93)])
def test_clusters_spanning_many_token_groups_match_brute_force(
    corpus, monkeypatch, shingle_words, percent
):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 8)
    base = random_words(1, 200)
    dissimilar_texts = [
        replace_random_words(base, 1000 + seed, 8) for seed in range(60)
    ]
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 6) for seed in range(200)),
        *dissimilar_texts,
        *(
            replace_random_words(text, 2000 + seed, 4)
            for seed, text in enumerate(dissimilar_texts)
        ),
    ]
    components = assert_matches_brute_force(
        corpus, list(enumerate(map(" ".join, texts))), shingle_words, percent
    )
    assert 1 < len(set(components.values())) < 200


def test_star_shaped_cluster_avoids_all_pairs_comparison(corpus, monkeypatch):
    def record_row_count(*args, original_fn=token_groups._meetings):
        df = original_fn(*args)
        row_counts.append(df.count())
        return df

    row_counts, base = [], random_words(1, 200)
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 8)
    monkeypatch.setattr(token_groups, "_meetings", record_row_count)
    variants = [
        re.sub(r"edit\d+", "edit", " ".join(replace_random_words(base, seed, 5)))
        for seed in range(1600)
    ]
    groups_df = jaccard_join.near_duplicate_groups(
        corpus(list(enumerate([*variants, " ".join(base)])))
    )
    assert_rows(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(row_counts) < 20 * len(variants) / token_groups.GROUP_MEMBERS


def test_finds_sparse_matches_among_documents_with_common_tokens(corpus, monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 4)
    rows = [(seed, " ".join(random_words(seed, 14, 19))) for seed in range(400)]
    assert (
        100 < len(set(assert_matches_brute_force(corpus, rows, 1, 70).values())) < 380
    )


def test_counts_links_across_token_groups_and_duplicates(corpus, monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 8)
    rows = [
        *(
            (
                seed,
                " ".join(
                    replace_random_words(random_words(1, 200), seed % 90, seed % 9)
                ),
            )
            for seed in range(130)
        ),
        *EDGE_CASE_ROWS,
    ]
    shingle_sets, _ = brute_force_components(rows)
    link_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    assert_rows(
        jaccard_join.count_links(corpus(rows)),
        [(row[0], count) for row, count in zip(rows, link_counts)],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(corpus, either_join):
    base = random_words(1, 200)
    near_duplicates = [
        (doc_id, " ".join(replace_random_words(base, doc_id, 1)))
        for doc_id in (5, 3, 3, 4, 4)
    ]
    rows = [*near_duplicates, (None, " ".join(base)), *EDGE_CASE_ROWS]
    docs = corpus(rows)
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        list(set(map(first_row, brute_force_components(rows)[1]))),
    )


def test_empty_table(corpus):
    assert jaccard_join.near_duplicate_groups(corpus([])).isEmpty()
