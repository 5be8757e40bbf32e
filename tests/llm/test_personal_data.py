"""Tests for PII detection: strict formats against reference regexes, and weak supervision against ground truth.

All names, addresses and numbers here are synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import to_records
from triagelake.llm import personal_data
from triagelake.llm.personal_candidates import STRICT_KINDS

PII_TEMPLATES = [
    (
        "Yesterday {} came in.",
        ["Maria Schmidt", "John Taylor", "Pierre Dubois", "Susan Walker"],
    ),
    ("It was seen by Dr. {} today.", ["Okonkwo", "Lindqvist", "Vasquez", "Tanaka"]),
    (
        "Please call {} after six.",
        ["(202) 555-0143", "415-555-0199", "020 7946 0958", "312.555.0111"],
    ),
    (
        "We moved to {} in May.",
        ["12 Harbour Street", "221 Larch Road", "9 Old Mill Lane", "40 Quarry Avenue"],
    ),
    (
        "The child was born on {} at home.",
        ["03/04/1987", "1990-11-23", "7.8.1975", "12/12/2001"],
    ),
    (
        "Her ssn is {} now.",
        ["078-05-1120", "219-09-9999", "123-45-6789", "987-65-4320"],
    ),
    (
        "Send it to {} please.",
        [
            "ann [at] a [dot] test",
            "bo(at)b.test",
            "cy [at] c.test",
            "di (at) d (dot) test",
        ],
    ),
]
NON_PII_TEMPLATES = [
    (
        "It uses the {} as before.",
        [
            "Apache License",
            "General Public License",
            "Creative Commons",
            "United Nations",
        ],
    ),
    (
        "We flew to {} last week.",
        ["Buenos Aires", "Hong Kong", "Cape Town", "Kuala Lumpur"],
    ),
    (
        "The release of {} was late.",
        ["2021-03-04", "01/02/2019", "2020-12-31", "5.6.2018"],
    ),
    (
        "Quote order {} when you write.",
        ["4000000000000001", "1234567890123", "5500000000000009", "9876543210987654"],
    ),
]


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted_digits = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(digit - 9 * (digit > 9) for digit in weighted_digits) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(corpus):
    """Train a span model, holding out the last value of each template."""
    texts = [
        template.format(value)
        for template, values in PII_TEMPLATES + NON_PII_TEMPLATES
        for value in values[:-1]
    ]
    return personal_data.train_span_model(corpus([*enumerate(texts), *EDGE_CASE_ROWS]))


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.6)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    np.testing.assert_allclose(
        personal_data.estimate_accuracies(patterns, counts), accuracies, atol=0.02
    )


def test_strict_spans_are_leftmost_valid_matches(corpus, model):
    rng = random.Random(0)
    fragments = [
        *"a b.c @ x.org . 1 25 0256 1.2. +4 - ( é🙂 _ 5550143".split(),
        " ",
        "4111 1111 1111 1111",
    ]
    rows = [
        *enumerate("".join(rng.choices(fragments, k=40)) for _ in range(600)),
        *EDGE_CASE_ROWS,
    ]
    actual = to_records(
        personal_data.find_personal_data(
            corpus(rows), model, keep=["text", "personal_data"]
        )
    )
    assert len(actual) == len(rows)
    for text, spans in actual:
        expected = find_reference_spans(text)
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans[: len(expected)]
        ] == expected
        assert not any(span["kind"] in STRICT_KINDS for span in spans[len(expected) :])
    assert {span["kind"] for _, spans in actual for span in spans} >= set(STRICT_KINDS)


def test_flags_only_pii_among_held_out_values(corpus, model):
    texts = [
        template.format(values[-1])
        for template, values in PII_TEMPLATES + NON_PII_TEMPLATES
    ]
    actual = to_records(
        personal_data.find_personal_data(
            corpus(list(enumerate(texts))), model, keep=["text"]
        )
    )
    flagged = {
        text[span["start"] : span["end"]] for text, spans in actual for span in spans
    }
    assert flagged == {values[-1] for _, values in PII_TEMPLATES}


def test_scans_long_repetitive_text_in_linear_time(corpus, model):
    fragments = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 100_000,
        "0" * 9000 + ".1.2.3",
        "Xx " * 3000,
        "z@example.org",
    ]
    (row,) = personal_data.find_personal_data(
        corpus([(1, " ; ".join(fragments))]), model
    ).collect()
    assert [span.kind for span in row.personal_data] == ["email", "ip"]


def test_empty_corpus_falls_back_to_prior_accuracies(corpus):
    untrained_model = personal_data.train_span_model(corpus([]))
    assert set(untrained_model.accuracies.values()) == {0.85}
    assert personal_data.find_personal_data(corpus([]), untrained_model).isEmpty()
