"""Synthetic test data for the corpus operators."""

import random

CONFLICTING_COLUMN_NAMES = [
    *"count digest _digest content document _document kept keep_id Shard slot _lot n_tokens token_ids score".split(),
    *"lang_pred secrets personal_data spans span tokens start n_words item_ids winner input_0 a.b `c`".split(),
]

# Covers null and blank text, null and duplicate IDs, a duplicate row, boundary IDs and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, "a row without an id"),
    (None, None),
    (9004, "one id, first text"),
    (9004, "one id, second text"),
    (9005, "a Repeated row"),
    (9005, "a Repeated row"),
    (-(2**63) + 1, "nul\0 byte, no\xa0break, ÀÉ İstanbul ΟΔΟΣ 漢字 🙂"),
    (2**63 - 1, "?! 123"),
]


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words, some of them longer than eight bytes."""
    rng = random.Random(seed)
    return [
        f"w{word_id}" + "é" * (word_id % 7)
        for word_id in rng.choices(range(vocab_size), k=length)
    ]


def replace_random_words(words: list[str], seed: int, n_replacements: int) -> list[str]:
    """Return a copy of ``words`` with ``n_replacements`` randomly chosen words replaced."""
    indices = set(random.Random(seed).sample(range(len(words)), n_replacements))
    return [f"edit{seed}x{i}" if i in indices else word for i, word in enumerate(words)]


def split_ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def windows(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
