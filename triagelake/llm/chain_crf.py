"""A vectorised linear-chain conditional random field (CRF) over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triagelake.llm.batches import enumerate_runs, lengths_to_offsets, to_byte_buffer

FEATURE_BITS = 18

_NGRAM_HASH_BASE = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_FEATURE = 1 << FEATURE_BITS
_WORD_BOUNDARY = ord(" ")

_EPOCHS = 3
_LEARNING_RATE = 0.2


class WordFeatures(NamedTuple):
    """Hashed features of distinct words: a (templates, characters) matrix and each word's start column."""

    features: np.ndarray
    starts: np.ndarray


class Sentences(NamedTuple):
    """A flattened batch of word sequences, with each word stored as an index into ``spellings``."""

    spellings: WordFeatures
    words: np.ndarray
    lengths: np.ndarray


def tokenize_sentences(texts: pa.Array) -> Sentences:
    """Split texts into words on ASCII whitespace, lowercase them, strip non-letters and drop empty words."""
    chunks = pc.ascii_split_whitespace(texts)
    distinct_chunks = chunks.values.dictionary_encode()
    joined, _ = to_byte_buffer(
        pc.binary_join_element_wise(
            "", distinct_chunks.dictionary.cast(pa.string()), " "
        )
    )
    characters = np.frombuffer(
        joined.tobytes().decode().lower().encode("utf-32-le"), "<u4"
    )
    characters = characters[
        np.strings.isalpha(characters.view("<U1")) | (characters == _WORD_BOUNDARY)
    ]
    starts = np.flatnonzero(characters == _WORD_BOUNDARY)

    word_ids = distinct_chunks.indices.to_numpy()
    has_letters = (np.diff(starts, append=len(characters)) > 1)[word_ids]
    lengths = np.diff(lengths_to_offsets(has_letters)[chunks.offsets.to_numpy()])
    return Sentences(
        WordFeatures(_extract_features(characters, starts), starts),
        word_ids[has_letters],
        lengths,
    )


def _extract_features(characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Extract hashed features: character 1- to 3-grams, including word boundaries, and three-letter affixes.

    The unigram for a word's leading boundary is uninformative, so its slot holds the whole-word (lexicon) feature.
    """
    padded = np.pad(characters, (0, 3), constant_values=_WORD_BOUNDARY)
    lookahead = [padded[offset : offset + len(characters)] for offset in range(4)]
    is_boundary = [shifted == _WORD_BOUNDARY for shifted in lookahead]
    ngrams = np.empty((4, len(characters)), np.uint32)
    ngrams[0] = characters
    for offset in range(1, 4):
        ngrams[offset] = ngrams[offset - 1] * _NGRAM_HASH_BASE + lookahead[offset]
    ngrams *= _HASH_MULTIPLIER
    ngrams[0, starts] = np.add.reduceat(
        np.where(is_boundary[1], 0, ngrams[2] ^ (ngrams[2] >> 15)),
        starts,
        dtype=np.uint32,
    )

    ngrams >>= 32 - FEATURE_BITS
    ngrams[2, is_boundary[1]] = _NO_FEATURE
    ngrams[3, is_boundary[1] | is_boundary[2] | ~(is_boundary[0] | is_boundary[3])] = (
        _NO_FEATURE
    )
    return ngrams


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights per (feature, label) and transition weights per pair of adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sentences: Sentences) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole sequence."""
        potentials, forward, backward = self._messages(sentences)
        return _normalize_rows(forward * potentials * backward)

    def gradients(
        self, sentences: Sentences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids and the log-likelihood gradients for their weights and for the transitions."""
        potentials, forward, backward = self._messages(sentences)
        one_hot = np.eye(len(self.transitions), dtype=np.float32)[labels]
        residuals = one_hot - _normalize_rows(forward * potentials * backward)
        features, starts = sentences.spellings
        word_grads = _sum_rows_by_group(sentences.words, residuals, len(starts))
        char_grads = np.repeat(
            word_grads, np.diff(starts, append=features.shape[1]), axis=0
        )
        feature_ids, inverse_indices = np.unique(features.ravel(), return_inverse=True)
        feature_grads = _sum_rows_by_group(
            inverse_indices, np.tile(char_grads, (len(features), 1)), len(feature_ids)
        )

        next_positions = np.flatnonzero(enumerate_runs(sentences.lengths)[1])
        transition_potentials = np.exp(self.transitions)
        left = (forward * potentials)[next_positions - 1]
        right = (backward * potentials)[next_positions]
        expected_counts = (
            (
                left
                / ((left @ transition_potentials) * right).sum(axis=1, keepdims=True)
            ).T
            @ right
            * transition_potentials
        )
        return (
            feature_ids,
            feature_grads,
            one_hot[next_positions - 1].T @ one_hot[next_positions] - expected_counts,
        )

    def _messages(
        self, sentences: Sentences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's emission potentials and its forward and backward messages."""
        features, starts = sentences.spellings
        char_scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            char_scores += self.weights.take(template, axis=0)
        scores = np.add.reduceat(char_scores, starts)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            sentences.words, axis=0
        )
        return potentials, *forward_backward(
            potentials, sentences.lengths, np.exp(self.transitions)
        )


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the scaled forward and backward messages for each position.

    Sequences are sorted by descending length and processed as one batch in both directions, so the loop runs once
    per position of the longest sequence and needs no padding.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    position, rank = enumerate_runs(batch_sizes)
    offsets = lengths_to_offsets(lengths)
    orders = (
        offsets[longest_first][rank] + position,
        offsets[longest_first + 1][rank] - 1 - position,
    )

    by_position = np.stack([potentials.take(order, axis=0) for order in orders])
    messages = np.ones_like(by_position)
    stacked_transitions = np.stack([transition_potentials, transition_potentials.T])
    row_sums = stacked_transitions.sum(axis=2, keepdims=True)
    starts = lengths_to_offsets(batch_sizes).tolist()
    for prev_start, start, end in zip(starts, starts[1:], starts[2:]):
        beliefs = (
            messages[:, prev_start : prev_start + end - start]
            * by_position[:, prev_start : prev_start + end - start]
        )
        np.divide(
            beliefs @ stacked_transitions,
            beliefs @ row_sums,
            out=messages[:, start:end],
        )

    for direction, order in enumerate(orders):
        by_position[direction, order] = messages[direction]
    return by_position[0], by_position[1]


def fit(batches: Sequence[tuple[Sentences, np.ndarray]], n_labels: int) -> ChainCrf:
    """Train a CRF on batches of sequences and word labels, maximising the conditional likelihood with AdaGrad."""
    model = ChainCrf(
        np.zeros((_NO_FEATURE + 1, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for sentences, labels in list(batches) * _EPOCHS:
        feature_ids, feature_grads, transition_grads = model.gradients(
            sentences, labels
        )
        weight_accumulator[feature_ids] += feature_grads**2
        model.weights[feature_ids] += (
            _LEARNING_RATE * feature_grads / np.sqrt(weight_accumulator[feature_ids])
        )
        model.weights[_NO_FEATURE] = 0
        transition_accumulator += transition_grads**2
        model.transitions[:] += transition_grads / np.sqrt(transition_accumulator)
    return model


def _sum_rows_by_group(
    groups: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack([np.bincount(groups, values, n_groups) for values in rows.T])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))
