"""Tests for forward-backward marginals and language identification accuracy on held-out and code-switched text."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows, to_records
from triagelake.llm import chain_crf, language_id, queries


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return language_id.train_language_model(
        queries.documents(spark, sample_tables).filter(~queries.is_held_out())
    )


@pytest.fixture(scope="module")
def unseen_words(spark, sample_tables):
    """Return words from held-out documents, grouped by language."""
    words_by_lang = {}
    for row in (
        queries.documents(spark, sample_tables)
        .filter(queries.is_held_out())
        .orderBy("doc_id")
        .collect()
    ):
        words_by_lang.setdefault(row.lang, []).extend(
            word for word in row.text.split()[20:40] if word.isalpha()
        )
    return words_by_lang


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    potentials = rng.uniform(0.1, 1, (lengths.sum(), 3))
    transitions = rng.uniform(0.1, 3, (3, 3))
    expected = np.zeros_like(potentials)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        for labels in product(range(3), repeat=end - start):
            indices = (np.arange(start, end), np.array(labels, int))
            expected[indices] += potentials[indices].prod() * np.prod(
                [transitions[pair] for pair in pairwise(labels)]
            )
    forward, backward = chain_crf.forward_backward(potentials, lengths, transitions)
    actual = forward * potentials * backward
    np.testing.assert_allclose(
        actual / actual.sum(1, keepdims=True), expected / expected.sum(1, keepdims=True)
    )


def test_accuracy_on_held_out_documents(spark, sample_tables, model):
    held_out_df = queries.documents(spark, sample_tables).filter(queries.is_held_out())
    rows = language_id.identify_languages(held_out_df, model, keep=["lang"]).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    assert all(0 < row.score <= 1 for row in rows)


def test_detects_language_boundaries_within_two_words(corpus, model, unseen_words):
    languages = ["de", "en", "es", "fr", "en"]
    text = " ".join(
        word
        for i, lang in enumerate(languages)
        for word in unseen_words[lang][30 * i : 30 * i + 30]
    )
    (row,) = language_id.identify_languages(corpus([(1, text)]), model).collect()
    assert [segment.lang for segment in row.segments] == languages
    assert [segment.end for segment in row.segments] == pytest.approx(
        [30, 60, 90, 120, 150], abs=2
    )
    assert (row.lang_pred, row.score) == ("en", pytest.approx(0.4, abs=0.03))
    assert (model.field.transitions.argmax(axis=1) == np.arange(4)).all()


def test_only_texts_without_letters_are_undetermined(corpus, model, unseen_words):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(unseen_words["fr"][:100] * 700)),
        (2, "x" * 100_000),
    ]
    actual = to_records(
        language_id.identify_languages(corpus(rows), model, keep=["text", "score"])
    )
    assert len(actual) == len(rows)
    for text, lang, confidence, score, segments in actual:
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0.25 <= score <= confidence <= 1
        else:
            assert (lang, confidence, score, segments) == ("und", 0, 0, [])


def test_filter_drops_non_alphabetic_and_unknown_language_text_but_keeps_mixed(
    corpus, model, unseen_words
):
    german, spanish = (" ".join(unseen_words[lang][:50]) for lang in ("de", "es"))
    mixed = " ".join(
        word for lang in ("de", "en", "fr") for word in unseen_words[lang][:30]
    )
    valid_rows = [(1, german), (1, german), (None, spanish), (3, mixed)]
    docs = corpus(
        [*valid_rows, (4, None), (5, "12 !"), (6, "这是 一个 没有 人 学过 的 句子")]
    )
    filtered_df = language_id.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), valid_rows)
    assert language_id.filter_by_language(docs, model, languages=["es"]).count() == 1
    assert language_id.identify_languages(corpus([]), model).isEmpty()


def test_training_ignores_lines_shared_across_languages(frame):
    def train_weights(shared_line):
        rows = [(f"{shared_line}\n{word} {word}", word) for word in ("left", "right")]
        return language_id.train_language_model(
            frame(rows, "text string, lang string")
        ).field.weights

    assert train_weights("").any() and np.array_equal(
        train_weights("All rights reserved"), train_weights("")
    )


def test_predicts_undetermined_without_usable_training_data(frame, corpus):
    unusable_df = frame(
        [("words", None), (None, "en"), ("42", "de")], "text string, lang string"
    )
    untrained_model = language_id.train_language_model(unusable_df)
    assert (
        language_id.identify_languages(corpus([(1, "words")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
