"""Text encoding and decoding with a word-level BPE tokenizer backed by a compiled automaton.

No shuffle is needed. Each task splits a few megabytes of text into words, encodes each distinct word once with the
automaton, and gathers the results. A text's ids are packed into one binary value of little-endian uint32 integers.
"""

import json
import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, normalizers, pre_tokenizers

from triagelake.llm.batches import (
    to_binary_array,
    map_texts,
    to_list_array,
    to_byte_buffer,
)
from triagelake.llm.bpe_automaton import compile_merges

WORD_TOKENIZER = "word_bpe_49k.json"

_ID_TYPE = np.dtype("<u4")
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SUPPORTED_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Cyrillic, punctuation, kana, common Han and Hangul: unchanged by NFC, with the same case and category across
# Unicode versions. Words with any other character fall back to the tokenizers package, whose tables define the format.
_STABLE_CHAR_RANGES = "!-~¡-ɏЀ-џ‐-‧、。ぁ-ゖァ-ー一-龥가-힣"

# Words never contain whitespace, so a newline is safe both as a chunk terminator and as a special-token prefix.
_DELIMITER = "\n"


class WordTokenizer:
    """A BPE tokenizer in the ``tokenizers`` JSON format that lowercases, drops whitespace and adds end-of-word markers.

    It is serialised to executors with the tasks. Its size depends on the file: about 12 MB for 50,000 tokens.
    """

    def __init__(self, description: dict) -> None:
        _check_supported(description)
        model = description["model"]
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.automaton = compile_merges(
            model["vocab"] | self.special_ids, merges, model["end_of_word_suffix"] or ""
        )
        self._words = regex.compile(f"{_DELIMITER}|{_SUPPORTED_SPLIT}")
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or _DELIMITER})"
        )

    @classmethod
    def load(cls, path: str | None = None) -> "WordTokenizer":
        """Load a tokenizer file on the driver. Defaults to `WORD_TOKENIZER` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text map to their ids, but none are added."""
        chunks = pc.ascii_split_whitespace(texts)
        distinct_chunks = chunks.values.dictionary_encode()
        words = self._split(distinct_chunks.dictionary.cast(pa.string()))
        distinct_words = words.values.dictionary_encode()
        ids_by_word = self._encode_words(distinct_words.dictionary)
        ids_by_chunk = _concatenate(
            ids_by_word.take(distinct_words.indices), words.offsets
        )
        return _concatenate(ids_by_chunk.take(distinct_chunks.indices), chunks.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to space-separated token strings, matching a tokenizer with no decoder configured."""
        return pc.binary_join(self.automaton.decode(ids), " ")

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk (a span delimited by ASCII whitespace) into normalised words."""
        needs_fallback = pc.match_substring_regex(
            chunks, f"[^{_STABLE_CHAR_RANGES}]|{self._specials.pattern}"
        )
        parts = [
            self._split_settled(chunks.filter(pc.invert(needs_fallback))),
            self._split_unusual(chunks.filter(needs_fallback)),
        ]
        if not len(parts[1]):
            return parts[0]
        return pa.concat_arrays(parts).take(
            pc.sort_indices(pc.sort_indices(needs_fallback))
        )

    def _split_settled(self, chunks: pa.Array) -> pa.ListArray:
        delimited, _ = to_byte_buffer(
            pc.binary_join_element_wise(chunks, "", _DELIMITER)
        )
        matches = pa.array(
            self._words.findall(delimited.tobytes().decode().lower(), concurrent=False),
            pa.string(),
        )
        is_word = pc.not_equal(matches, _DELIMITER).to_numpy(zero_copy_only=False)
        return to_list_array(
            matches.filter(is_word), np.append(0, np.cumsum(is_word)[~is_word])
        )

    def _split_unusual(self, chunks: pa.Array) -> pa.ListArray:
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_SUPPORTED_SPLIT), "removed", invert=True)

        def pre_tokenize(part: str) -> list[str]:
            if part in self.special_ids:
                return [_DELIMITER + part]
            return [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            ]

        words = [
            [
                word
                for part in self._specials.split(chunk)
                for word in pre_tokenize(part)
            ]
            for chunk in chunks.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        bpe_ids = self.automaton.encode(words)
        special_indices = pc.index_in(
            words,
            pa.array(
                [_DELIMITER + content for content in self.special_ids], pa.string()
            ),
        )
        if special_indices.null_count == len(words):
            return bpe_ids
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], bpe_ids.type
        )
        return pc.coalesce(special_ids.take(special_indices), bpe_ids)


def encode(
    docs: DataFrame, tokenizer: WordTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize documents, returning the ``keep`` columns plus ``n_tokens`` and ``token_ids``.

    There is no truncation or padding, and null or blank text yields no tokens. Each row is encoded independently,
    regardless of document ids or duplicates.
    """
    result_schema = "n_tokens bigint, token_ids binary"
    return map_texts(
        docs,
        lambda texts: _pack_token_ids(tokenizer.encode(texts)),
        result_schema,
        keep,
    )


def decode(
    df: DataFrame, tokenizer: WordTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``token_ids`` as ``decoded`` text. Null is empty; unknown ids are skipped."""
    packed = coalesce("token_ids", lit(b""))
    return map_texts(
        df,
        lambda ids: [_decode_packed_ids(tokenizer, ids)],
        "decoded string",
        keep,
        text=packed,
    )


def round_trip(
    docs: DataFrame, tokenizer: WordTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run `encode` then `decode` in one Python worker instead of two, returning the columns of both."""
    result_schema = "n_tokens bigint, token_ids binary, decoded string"
    return map_texts(docs, partial(_round_trip_batch, tokenizer), result_schema, keep)


def _round_trip_batch(tokenizer: WordTokenizer, texts: pa.Array) -> list[pa.Array]:
    counts, packed = _pack_token_ids(tokenizer.encode(texts))
    return [counts, packed, _decode_packed_ids(tokenizer, packed)]


def _pack_token_ids(ids: pa.ListArray) -> list[pa.Array]:
    return [
        ids.value_lengths(),
        to_binary_array(ids.values.to_numpy().astype(_ID_TYPE), ids.offsets.to_numpy()),
    ]


def _decode_packed_ids(tokenizer: WordTokenizer, packed: pa.Array) -> pa.Array:
    data, byte_offsets = to_byte_buffer(packed)
    offsets, remainders = np.divmod(byte_offsets, _ID_TYPE.itemsize)
    if remainders.any():
        raise ValueError("token_ids must hold whole 32-bit ids")
    ids = data.view(_ID_TYPE)
    has_label = np.append(
        tokenizer.automaton.labels.is_valid().to_numpy(zero_copy_only=False), False
    )
    in_vocab = has_label.take(ids, mode="clip")
    return tokenizer.decode(
        to_list_array(
            ids[in_vocab], offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        )
    )


def _concatenate(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _check_supported(description: dict) -> None:
    steps = (description["pre_tokenizer"] or {}).get("pretokenizers", [])
    split_config = {
        "type": "Split",
        "pattern": {"Regex": _SUPPORTED_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": False,
    }
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "normalizer": (description["normalizer"] or {}).get("normalizers")
        == _SUPPORTED_NORMALIZERS,
        "pre_tokenizer": len(steps) == 2
        and steps[0] == split_config
        and byte_level_config.items() <= steps[1].items(),
        "model": description["model"]["type"] == "BPE"
        and not any(map(description["model"].get, model_options)),
        "added_tokens": not any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        ),
        "decoder": description["decoder"] is None,
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"not a word-level BPE tokenizer: unsupported {', '.join(unsupported)}"
        )
