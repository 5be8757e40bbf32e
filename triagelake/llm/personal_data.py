"""Detect personal data (PII) with weak supervision, following Ratner et al., "Data Programming", 2016.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's accuracy from corpus-wide agreement, giving each span a probability of being PII. These soft
labels train a logistic classifier that also uses span shape and context features. No hand-labelled data is needed.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)

from triagelake.llm.batches import enumerate_runs, map_texts
from triagelake.llm.frames import sample_per_group
from triagelake.llm.personal_candidates import CANDIDATES_TYPE, STRICT_KINDS, propose
from triagelake.llm.personal_labelers import (
    ABSTAIN,
    AGAINST,
    FOR,
    LABELERS,
    Labeler,
    lower_words,
)

SPANS_PER_PATTERN = 32
MAX_TRAINING_SPANS = 200_000
MIN_PROBABILITY = 0.5

# Priors for the log-odds that a candidate is PII and for labeler accuracy.
_PRIOR_LOG_ODDS = -1.0
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.5, 0.99)
_EM_STEPS = 200

_NUM_SURFACE_FEATURES = 4096
_DESCENT_STEPS = 300
_SURFACE_PENALTY = 2.0
_VOTE_PENALTY = 0.1


@dataclass(frozen=True)
class SpanModel:
    """The labelers with their estimated accuracies, and the classifier's weights for votes and surface features."""

    labelers: Mapping[str, Labeler]
    accuracies: Mapping[str, float]
    vote_weights: Sequence[float]
    surface_weights: Sequence[float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = from_json(lit(json.dumps(self.surface_weights)), "array<double>")
        surface_logit = aggregate(
            _extract_surface_features(span),
            lit(_PRIOR_LOG_ODDS),
            lambda acc, feature: acc + weights[feature],
        )
        weighted_votes = (
            labeler(span) * weight
            for labeler, weight in zip(self.labelers.values(), self.vote_weights)
        )
        return 1 / (1 + exp(-sum(weighted_votes, surface_logit)))


def train_span_model(
    docs: DataFrame,
    labelers: Mapping[str, Labeler] = LABELERS,
    spans_per_pattern: int = SPANS_PER_PATTERN,
) -> SpanModel:
    """Estimate labeler accuracies from all candidates in a corpus, then fit the classifier.

    Spark aggregates the candidates per pattern (a kind and a combination of votes) into counts and a hash-based sample
    of up to ``spans_per_pattern`` examples. Raises `ValueError` if the total sample exceeds `MAX_TRAINING_SPANS`.
    Duplicate rows are each counted. If there are no candidates, every labeler keeps its prior accuracy.
    """
    span = col("span")
    spans = map_texts(docs, propose, f"spans {CANDIDATES_TYPE}", keep=()).select(
        explode("spans").alias("span")
    )
    vote_array = array(*(labeler(span) for labeler in labelers.values()))
    span_features = spans.select(
        "span.kind",
        vote_array.alias("votes"),
        _extract_surface_features(span).alias("surface"),
    )
    sample = sample_per_group(
        span_features, ["kind", "votes"], "surface", spans_per_pattern
    )
    rows = sample.orderBy("kind", "votes", "draw").take(MAX_TRAINING_SPANS + 1)
    if len(rows) > MAX_TRAINING_SPANS:
        raise ValueError(
            "the labelers vote in too many patterns; lower spans_per_pattern"
        )

    votes = np.array([row.votes for row in rows], float).reshape(
        len(rows), len(labelers)
    )
    accuracies = estimate_accuracies(
        votes, np.array([row.n_rows for row in rows], float)
    )
    vote_weights, surface_weights = _fit_classifier(
        votes, [row.surface for row in rows], _log_odds(accuracies)
    )
    accuracy_by_labeler = dict(zip(labelers, accuracies.tolist()))
    return SpanModel(
        labelers, accuracy_by_labeler, vote_weights.tolist(), surface_weights.tolist()
    )


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    min_probability: float = MIN_PROBABILITY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``personal_data``, an array of detected spans, each with a ``probability``.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always included and come
    first, ordered by kind and start offset. Other candidates follow if they meet ``min_probability`` and are not
    contained in one of those spans. Strict kinds that failed validation are prefixed with ``likely_``. Results depend
    only on the text, so ids and duplicate rows have no effect.
    """

    def is_confirmed(span: Column) -> Column:
        return span.kind.isin(*STRICT_KINDS) & span.checked

    def score_span(span: Column) -> Column:
        kind_prefix = when(span.kind.isin(*STRICT_KINDS) & ~span.checked, "likely")
        fields = {
            "kind": concat_ws("_", kind_prefix, span.kind),
            "start": span.start,
            "end": span.end,
            "probability": when(is_confirmed(span), 1.0).otherwise(
                model.probability(span)
            ),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def should_include(span: Column) -> Column:
        return span.kind.isin(*STRICT_KINDS) | (span.probability >= min_probability)

    candidates = map_texts(docs, propose, f"personal_data {CANDIDATES_TYPE}", keep)
    return candidates.withColumn(
        "personal_data",
        F.filter(transform("personal_data", score_span), should_include),
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from a vote matrix and the frequency of each row.

    Uses Dawid-Skene expectation-maximisation. Rows with a single vote carry no agreement signal and are ignored.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    vote_counts = counts @ (votes != ABSTAIN)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        posterior = _sigmoid(_PRIOR_LOG_ODDS + votes @ _log_odds(accuracies))
        expected_correct = (counts * posterior) @ (votes == FOR) + (
            counts * (1 - posterior)
        ) @ (votes == AGAINST)
        accuracies = np.clip(
            (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY)
            / (vote_counts + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )
    return accuracies


def _fit_classifier(
    votes: np.ndarray,
    surface_features: Sequence[Sequence[int]],
    labeler_log_odds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression to soft labels using AdaGrad.

    Each span is trained on with and without its votes, so surface features stay predictive when the labelers abstain.
    Spans with no votes are unlabelled and do not contribute to the gradient.
    """
    targets = _sigmoid(_PRIOR_LOG_ODDS + votes @ labeler_log_odds)
    has_votes = votes.any(axis=1)
    span_indices, _ = enumerate_runs(
        np.array([len(features) for features in surface_features], np.int64)
    )
    feature_indices = np.array(
        [index for features in surface_features for index in features], np.int64
    )

    weights = np.concatenate([labeler_log_odds, np.zeros(_NUM_SURFACE_FEATURES)])
    vote_weights, surface_weights = np.split(weights, [len(labeler_log_odds)])
    squared_grad_sum = np.ones_like(weights)
    for _ in range(_DESCENT_STEPS):
        surface_logits = _PRIOR_LOG_ODDS + np.bincount(
            span_indices, surface_weights[feature_indices], len(votes)
        )
        full_error = has_votes * (
            targets - _sigmoid(surface_logits + votes @ vote_weights)
        )
        combined_error = full_error + has_votes * (targets - _sigmoid(surface_logits))
        vote_grad = full_error @ votes - _VOTE_PENALTY * (
            vote_weights - labeler_log_odds
        )
        surface_grad = (
            np.bincount(
                feature_indices, combined_error[span_indices], _NUM_SURFACE_FEATURES
            )
            - _SURFACE_PENALTY * surface_weights
        )
        gradient = np.concatenate([vote_grad, surface_grad])
        squared_grad_sum += gradient**2
        weights += 0.3 * gradient / np.sqrt(squared_grad_sum)
    return vote_weights, surface_weights.round(6)


def _extract_surface_features(span: Column) -> Column:
    """Return hashed features, namespaced by kind, for a span's shape, first four words and two preceding words."""
    shape = span.value
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, symbol)

    def hash_features(template: str, values: Column) -> Column:
        return transform(
            values,
            lambda value: pmod(
                F.hash(span.kind, lit(template), value), _NUM_SURFACE_FEATURES
            ),
        )

    return concat(
        hash_features("shape", array(shape)),
        hash_features("word", F.slice(lower_words(span.value), 1, 4)),
        hash_features("before", F.slice(reverse(lower_words(span.before)), 1, 2)),
    )


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
