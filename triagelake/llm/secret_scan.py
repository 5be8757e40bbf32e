"""Detect secrets using fixed regex rules and formats learned from labelled examples.

Each kind of labelled credential is modelled as a probabilistic automaton. Every long token is scored by the
log-likelihood ratio, in bits, of its best format against the non-secret and random baselines. This detects keys without
a ``token =`` prefix while ignoring long words, paths and numbers. Scanning needs no shuffle and stores no secret values.
"""

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull

from triagelake.llm.batches import map_texts
from triagelake.llm.frames import sample_per_group
from triagelake.llm.spans import drop_contained_spans, iter_matching_texts
from triagelake.llm.state_merging import ProbabilisticAutomaton, infer_automaton

# (kind, pattern, minimum length of the capture group). The reported span covers the whole match.
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
RULE_KINDS = tuple(kind for kind, _, _ in RULES)
INFERRED = "inferred"
NON_SECRET = "ordinary"

EXAMPLES_PER_KIND = 500
MAX_KINDS = 64
MAX_EXAMPLE_CHARACTERS = 200
MIN_BITS = 14.0

_ALPHANUMERIC = string.ascii_letters + string.digits

# Publicly documented token formats: prefix, alphabet and length of the random part.
PUBLIC_FORMATS = {
    "aws_session_key": ("ASIA", string.ascii_uppercase + "234567", 16),
    "github_token": ("ghp_", _ALPHANUMERIC, 36),
    "gitlab_token": ("glpat-", _ALPHANUMERIC + "_-", 20),
    "google_api_key": ("AIza", _ALPHANUMERIC + "_-", 35),
    "npm_token": ("npm_", _ALPHANUMERIC, 36),
    "slack_bot_token": ("xoxb-", _ALPHANUMERIC + "-", 40),
    "stripe_key": ("sk_live_", _ALPHANUMERIC, 24),
}

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
_CHAR_CLASS_RUN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_WORD_LIKE_RUN_LENGTH = 5
_RANDOM_BASELINE_LENGTH = 32
_RANDOM_BASELINE_ALPHABETS = tuple(
    map(
        frozenset,
        (
            string.digits,
            string.ascii_lowercase,
            string.ascii_uppercase,
            _ALPHANUMERIC + "+/_-",
        ),
    )
)


class _Match(NamedTuple):
    start: int
    rank: int
    end: int
    value: str


@dataclass(frozen=True)
class SecretFormats:
    """An automaton and minimum example length per credential kind, plus an automaton for non-secret tokens."""

    credentials: Mapping[str, tuple[ProbabilisticAutomaton, int]]
    ordinary: ProbabilisticAutomaton

    def best(self, value: str) -> tuple[float, str | None]:
        """Return the best format's log-likelihood ratio in bits against the best non-secret baseline, and its kind."""
        costs = [
            (automaton.bits(value), kind)
            for kind, (automaton, min_length) in self.credentials.items()
            if len(value) >= min_length
        ]
        bits, kind = min(costs, default=(math.inf, None))
        return min(self.ordinary.bits(value), _random_baseline_bits(value)) - bits, kind


def label_with_rules(docs_df: DataFrame) -> DataFrame:
    """Return ``kind`` and ``value`` for every `RULES` match, plus long word-like tokens labelled `NON_SECRET`."""
    examples_df = map_texts(
        docs_df,
        _extract_examples,
        "examples array<struct<kind: string, value: string>>",
        keep=(),
    )
    return examples_df.select(inline("examples"))


def generate_synthetic_secrets(
    spark: SparkSession, examples_per_kind: int = 300
) -> DataFrame:
    """Generate synthetic ``kind`` and ``value`` rows for `PUBLIC_FORMATS`, to cover formats with no corpus labels."""
    rng = random.Random(0)
    rows = [
        {"kind": kind, "value": prefix + "".join(rng.choices(alphabet, k=length))}
        for kind, (prefix, alphabet, length) in PUBLIC_FORMATS.items()
        for _ in range(examples_per_kind)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def learn_formats(
    labelled_df: DataFrame, examples_per_kind: int = EXAMPLES_PER_KIND
) -> SecretFormats:
    """Infer a format for each ``kind`` from its ``value``s. Rows of kind `NON_SECRET` are negative examples.

    Samples up to ``examples_per_kind`` distinct values per kind and allows at most `MAX_KINDS` kinds. Nulls are ignored,
    as are values that are not printable ASCII or exceed `MAX_EXAMPLE_CHARACTERS`.
    """
    is_valid = isnotnull("kind") & col("value").rlike(
        rf"\A[!-~]{{1,{MAX_EXAMPLE_CHARACTERS}}}\z"
    )
    sample_df = sample_per_group(
        labelled_df.filter(is_valid), ["kind"], "value", examples_per_kind
    )
    examples = defaultdict(list)
    for row in sample_df.orderBy("kind", "draw").take(
        MAX_KINDS * examples_per_kind + 1
    ):
        examples[row.kind].append(row.value)
    if len(examples) > MAX_KINDS:
        raise ValueError(f"kind has more than {MAX_KINDS} values")
    non_secret_automaton = infer_automaton(examples.pop(NON_SECRET, []))
    return SecretFormats(
        {
            kind: (infer_automaton(values), min(map(len, values)))
            for kind, values in examples.items()
        },
        non_secret_automaton,
    )


def find_secrets(
    docs_df: DataFrame,
    formats: SecretFormats,
    min_bits: float = MIN_BITS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus a ``secrets`` array of spans, sorted by start offset and then `RULES` order.

    Each rule yields its leftmost non-overlapping matches. A token of 16 or more characters not contained in a match
    is added as `INFERRED`, with its ``format`` and ``bits``, if it scores at least ``min_bits``. Detection depends only
    on the text, so ids and duplicate rows do not affect it.
    """
    secrets_schema = "secrets array<struct<kind: string, start: int, end: int, format: string, bits: double>>"
    return map_texts(
        docs_df, partial(_scan_batch, formats, min_bits), secrets_schema, keep
    )


def _find_matches(texts: pa.Array) -> tuple[list[list[_Match]], list[list[_Match]]]:
    """Return each text's rule matches and the candidate tokens not contained in any of them."""
    rule_matches = [[] for _ in range(len(texts))]
    candidates = [[] for _ in range(len(texts))]
    for rank, (_, pattern, min_length) in enumerate(RULES):
        for row_index, text in iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            rule_matches[row_index] += [
                _Match(match.start(), rank, match.end(), match[1])
                for match in matches
                if len(match[1]) >= min_length
            ]
    for row_index, text in iter_matching_texts(texts, _CANDIDATE_PATTERN):
        tokens = (
            _Match(match.start(), len(RULES), match.end(), match[0])
            for match in re.finditer(_CANDIDATE_PATTERN, text)
        )
        candidates[row_index] = drop_contained_spans(tokens, rule_matches[row_index])
    return rule_matches, candidates


def _extract_examples(texts: pa.Array) -> list[list]:
    rows = [
        [(RULE_KINDS[match.rank], match.value) for match in rule_matches]
        + [
            (NON_SECRET, match.value)
            for match in candidates
            if _is_word_like(match.value)
        ]
        for rule_matches, candidates in zip(*_find_matches(texts))
    ]
    return [rows]


def _scan_batch(formats: SecretFormats, min_bits: float, texts: pa.Array) -> list[list]:
    kinds = (*RULE_KINDS, INFERRED)
    rows = []
    for rule_matches, candidates in zip(*_find_matches(texts)):
        scored = ((match, *formats.best(match.value)) for match in candidates)
        findings = [(match, None, None) for match in rule_matches] + [
            entry for entry in scored if entry[1] >= min_bits
        ]
        rows.append(
            [
                (kinds[match.rank], match.start, match.end, kind, bits)
                for match, bits, kind in sorted(findings)
            ]
        )
    return [rows]


def _is_word_like(value: str) -> bool:
    """Check that a token rarely switches between cases and digits, unlike a random one. Excluding random tokens keeps
    unlabelled secrets out of the negative examples."""
    return len(value) >= _WORD_LIKE_RUN_LENGTH * len(
        _CHAR_CLASS_RUN_PATTERN.findall(value)
    )


def _random_baseline_bits(value: str) -> float:
    """Return a token's cost in bits under uniform sampling from the smallest baseline alphabet that covers it."""
    alphabet = next(
        charset for charset in _RANDOM_BASELINE_ALPHABETS if charset.issuperset(value)
    )
    return len(value) * math.log2(
        len(alphabet) / (1 - 1 / _RANDOM_BASELINE_LENGTH)
    ) + math.log2(_RANDOM_BASELINE_LENGTH)
