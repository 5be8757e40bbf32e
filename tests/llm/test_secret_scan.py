"""Tests for secret scanning: rules against reference regexes, and inferred formats on unseen tokens.

All credentials here are synthetic test data.
"""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import to_records
from triagelake.llm import secret_scan, spans
from triagelake.llm.state_merging import infer_automaton

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"


def tokens(seed, prefix, alphabet, length, count):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def find_reference_spans(text):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = (
        (kind, match, min_len)
        for kind, pattern, min_len in rules
        for match in re.finditer(pattern, text or "")
    )
    matched_spans = [
        (kind, *match.span())
        for kind, match, min_len in matches
        if len(match[1]) >= min_len
    ]
    return sorted(matched_spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def formats(spark, corpus):
    assignments = [
        f"token = {value}" for value in tokens(1, "acme_", ALPHANUMERIC, 24, 200)
    ]
    benign_values = [
        "internationalisation",
        "docs/2019/release-notes",
        "maximum_retry_count",
        "1234567890123456",
    ]
    docs = corpus(
        list(enumerate(assignments + benign_values + tokens(2, "", HEX, 40, 100)))
    )
    return secret_scan.learn_formats(
        secret_scan.label_with_rules(docs).union(
            secret_scan.generate_synthetic_secrets(spark)
        )
    )


def test_automaton_learns_prefix_as_chain_and_random_suffix_as_loop():
    automaton = infer_automaton(tokens(1, "key_", HEX, 30, 300))
    assert len(automaton.costs) == len("key_") + 1
    (unseen_suffix,) = tokens(2, "", HEX, 30, 1)
    assert automaton.bits("key_" + unseen_suffix) == pytest.approx(4 * 30 + 6, abs=3)
    assert (
        automaton.bits("kex_" + unseen_suffix)
        > automaton.bits("key_" + unseen_suffix) + 20
    )


def test_rule_spans_are_leftmost_matches(corpus, formats):
    rng = random.Random(0)
    fragments = [
        *"token API_KEY apikey ſecret passwd = 🙂 AKIA ABCD1234 x".split(),
        ": ",
        '"',
        " ",
        "0123abcd" * 2,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += ["token=secret: abcdefghij", "a" * 300_000 + " password=" + "z" * 300_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = to_records(
        secret_scan.find_secrets(corpus(rows), formats, keep=["text", "secrets"])
    )
    assert len(actual) == len(rows)
    for text, secrets in actual:
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in secrets
            if span["kind"] != "inferred"
        ]
        assert rule_spans == find_reference_spans(text)
    assert {span["kind"] for _, secrets in actual for span in secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_bare_tokens_without_false_positives(corpus, formats):
    secret_values = tokens(7, "acme_", ALPHANUMERIC, 24, 50) + tokens(
        8, "ghp_", ALPHANUMERIC, 36, 50
    )
    benign_values = [
        "counterrevolutionaries",
        "src/main/resources/application",
        "AbstractSingletonProxyFactoryBean",
        "release-2024-01-15-candidate2",
        "-" * 40,
        "a" * 31,
        *tokens(9, "", string.digits, 18, 30),
    ]
    docs = corpus([(0, f"see {value} here") for value in secret_values + benign_values])
    actual = to_records(secret_scan.find_secrets(docs, formats, keep=["text"]))
    flagged = {
        text[span["start"] : span["end"]]: span["format"]
        for text, secrets in actual
        for span in secrets
    }
    assert flagged == dict.fromkeys(secret_values[:50], "assign") | dict.fromkeys(
        secret_values[50:], "github_token"
    )


def test_overlapping_secrets_are_redacted_once(corpus, formats):
    docs = corpus(
        [(1, f"🙂 token={HEX * 2}; AKIA{'A1' * 8} end"), (2, "clean"), (3, None)]
    )
    scanned_df = secret_scan.find_secrets(docs, formats, keep=["doc_id", "text"])
    redacted_df = scanned_df.select("doc_id", spans.redact(col("text"), col("secrets")))
    assert sorted(to_records(redacted_df)) == [
        (1, "🙂 [assign]; [access] end"),
        (2, "clean"),
        (3, None),
    ]


def test_uses_only_rules_without_training_examples(corpus):
    empty_formats = secret_scan.learn_formats(secret_scan.label_with_rules(corpus([])))
    assert secret_scan.find_secrets(corpus([]), empty_formats).isEmpty()
    (row,) = secret_scan.find_secrets(
        corpus([(1, f"{HEX * 2} {ALPHANUMERIC}")]), empty_formats
    ).collect()
    assert [span.kind for span in row.secrets] == ["hex"]
