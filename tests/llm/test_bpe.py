"""Tests that compare the BPE automaton with the ``tokenizers`` library and with sequentially applied merges."""

import json
import random
import sys
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows
from triagelake.llm import bpe
from triagelake.llm.bpe_automaton import byte_symbols, compile_merges

EDGE_CASE_TEXTS = [
    "It's  I'LL we'd've ''s 'S !'s",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>́",
    "é ́ ΣΑΣ ǅ ẞ İ ﬁ ½ ٣ x\x1cy\x85z w​",
    "a" * 1000,
    "ha" * 301 + "!" * 333,
]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_on_sample_documents_and_edge_cases(
    tokenizer, library, tiny_tables
):
    texts = pq.read_table(f"{tiny_tables}/documents.parquet")["text"].to_pylist()
    long_word = "".join(filter(str.isalpha, "".join(texts[:20])))
    assert_matches_reference_tokenizer(
        tokenizer, library, [*texts, *EDGE_CASE_TEXTS, long_word]
    )


def test_matches_reference_on_unicode_range_and_full_vocabulary(tokenizer, library):
    chars = [
        chr(codepoint)
        for codepoint in range(min(sys.maxunicode, 0x1FFFF))
        if not 0xD800 <= codepoint < 0xE000
    ]
    char_texts = [
        " ".join(f"a{char}1{char}!" for char in batch) for batch in batched(chars, 16)
    ]
    tokens = [token.removesuffix("</w>") for token in sorted(library.get_vocab())]
    random.Random(0).shuffle(tokens)
    assert_matches_reference_tokenizer(
        tokenizer, library, [*char_texts, *tokens, *map("".join, batched(tokens, 3))]
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab 'stl<|>1É\n"), max_size=6))
def test_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 3 * seed:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    automaton = compile_merges(
        {token: i for i, token in enumerate(byte_symbols() + tokens[2:])}, merges, ""
    )

    def apply_merges(word):
        bracketed = "".join(f"[{letter}]" for letter in word)
        for left, right in merges:
            bracketed = bracketed.replace(f"[{left}][{right}]", f"[{left}{right}]")
        return bracketed[1:-1].split("][")

    words = [*map("".join, product("ab", repeat=9)), "".join(rng.choices("ab", k=500))]
    assert automaton.decode(automaton.encode(pa.array(words))).to_pylist() == list(
        map(apply_merges, words)
    )


def test_encode_decode_round_trip(corpus, tokenizer, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *EDGE_CASE_ROWS,
        (100, "Quite a long text, again. " * 20_000),
    ]
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded))
    docs = corpus(rows)
    assert_rows(bpe.round_trip(docs, tokenizer), expected)
    encoded_df = bpe.encode(docs, tokenizer, keep=docs.columns)
    assert_rows(
        bpe.decode(encoded_df, tokenizer, keep=["doc_id", "n_tokens", "token_ids"]),
        expected,
    )
    assert bpe.round_trip(corpus([]), tokenizer).isEmpty()


def test_decode_skips_unknown_and_null_ids(frame, tokenizer):
    rows = [(1, np.array([10**9, 320, 49408], "<u4").tobytes()), (2, None)]
    assert_rows(
        bpe.decode(frame(rows, "doc_id bigint, token_ids binary"), tokenizer),
        [(1, "a</w>"), (2, "")],
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_file):
    with pytest.raises(ValueError, match="normalizer"):
        bpe.WordTokenizer(
            json.loads(Path(tokenizer_file).read_text()) | {"normalizer": None}
        )
