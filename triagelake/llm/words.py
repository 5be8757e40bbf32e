"""Vectorized word splitting and n-gram hashing for batches of texts, using NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from triagelake.llm.batches import enumerate_runs, lengths_to_offsets, to_byte_buffer

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, a buffer of concatenated texts. Words are delimited by ASCII whitespace."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Return byte offsets per word (``starts``, ``ends``) and the ``first`` word index and word ``counts`` per text."""
    data, text_offsets = to_byte_buffer(texts)
    in_word = (data != _SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_offsets = np.searchsorted(starts, text_offsets)
    return WordSpans(
        data, text_offsets, starts, ends, word_offsets[:-1], np.diff(word_offsets)
    )


def hash_ngrams(
    words: WordSpans, starts: np.ndarray, length: np.ndarray | int, seed: int = 1
) -> np.ndarray:
    """Return a signed 64-bit hash of the n-gram of ``length`` words at each word index in ``starts``.

    Uses a polynomial rolling hash computed from prefix sums, so the cost does not depend on the n-gram length.
    Different seeds give unrelated hashes.
    """
    base = (_GOLDEN_GAMMA * (2 * seed + 1)) % 2**64
    prefix_sums = np.zeros(len(words.starts) + 1, np.uint64)
    np.cumsum(
        _hash_words(words, np.uint64(base)) * _powers(base, len(words.starts)),
        out=prefix_sums[1:],
    )
    hashes = (prefix_sums[starts + length] - prefix_sums[starts]) * _powers(
        pow(base, -1, 2**64), len(words.starts)
    )[starts]
    return mix64(hashes).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def _hash_words(words: WordSpans, salt: np.uint64) -> np.ndarray:
    """Hash each word in 8-byte chunks, salting each chunk with the number of bytes remaining in the word."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * salt
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    long_word_idx, chunk_idx = enumerate_runs(n_extra_chunks)
    word_idx = long_words[long_word_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    extra_hashes = hash_chunks(
        words.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
    )
    hashes[long_words] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
