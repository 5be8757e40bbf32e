"""Compilation of BPE merges into a deterministic finite automaton (DFA) over tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
with one state that accepts every symbol, and adds a gadget for each merge of u and v in order: an arc uv with the same
target as v, and a copy of the target state of u without the arc v. In the resulting DFA every word has exactly one
path, whose arc labels are its tokens.

All arcs with the same label share a target state, and nearly all arcs exist. The tables therefore store one target per
token and, for each arc removed by a gadget, the merged token to fall back to.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from triagelake.llm.batches import lengths_to_offsets, to_list_array, to_byte_buffer

# Encoding is vectorised across words, one byte per step. The few words longer than this use a scalar loop.
_MAX_VECTORIZED_BYTES = 96

# Bytes that map to themselves in byte-level vocabularies. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA tables indexed by token id (by byte for the two symbol tables). Arc ids are ``state * len(labels) + token``."""

    labels: pa.Array
    widths: np.ndarray
    targets: np.ndarray
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    missing_arcs: pd.Index
    detours: np.ndarray

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids.

        Each byte is first tried as a token from the preceding state. While that arc is missing, its fallback merged
        token is tried from the state where that longer token starts. The first valid arc ends the path for this prefix.
        """
        data, offsets = to_byte_buffer(words)
        starts, ends = offsets[:-1], offsets[1:]
        arcs = self.inner_symbols[data]
        arcs[ends - 1] = self.final_symbols[data[ends - 1]]
        on_path = np.zeros(len(data), bool)
        is_long = ends - starts > _MAX_VECTORIZED_BYTES
        self._walk_together(arcs, on_path, starts[~is_long], ends[~is_long])
        for start, end in zip(starts[is_long], ends[is_long]):
            self._walk_alone(arcs[start:end], on_path[start:end])
        return to_list_array(arcs[on_path], lengths_to_offsets(on_path)[offsets])

    def decode(self, ids: pa.ListArray) -> pa.ListArray:
        """Map token ids to their token strings."""
        return pa.ListArray.from_arrays(ids.offsets, self.labels.take(ids.values))

    def _walk_together(
        self,
        arcs: np.ndarray,
        on_path: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        states = np.zeros(len(arcs), np.int32)
        cursor, end = starts + 1, ends
        while (active := cursor < end).any():
            cursor, end = cursor[active], end[active]
            states[cursor] = self.targets[arcs[cursor - 1]]
            positions, token_ids = cursor, arcs[cursor]
            while len(positions):
                source_states = states[positions + 1 - self.widths[token_ids]].astype(
                    np.int64
                )
                missing_indices = self.missing_arcs.get_indexer(
                    source_states * len(self.labels) + token_ids
                )
                retry_indices = np.flatnonzero(missing_indices >= 0)
                positions = positions[retry_indices]
                token_ids = self.detours[missing_indices[retry_indices]]
                arcs[positions] = token_ids
            cursor = cursor + 1

        cursor, start = ends - 1, starts
        while (active := cursor >= start).any():
            cursor, start = cursor[active], start[active]
            on_path[cursor] = True
            cursor = cursor - self.widths[arcs[cursor]]

    def _walk_alone(self, arcs: np.ndarray, on_path: np.ndarray) -> None:
        states, n_tokens = [0], len(self.labels)
        for position, token_id in enumerate(arcs.tolist()):
            while (
                arc := states[position + 1 - self.widths.item(token_id)] * n_tokens
                + token_id
            ) in self.missing_arcs:
                token_id = self.detours.item(self.missing_arcs.get_loc(arc))
            arcs[position] = token_id
            states.append(self.targets.item(token_id))
        position = len(arcs) - 1
        while position >= 0:
            on_path[position] = True
            position -= self.widths.item(arcs.item(position))


def compile_merges(
    vocabulary: Mapping[str, int],
    merges: Sequence[Sequence[str]],
    end_of_word_suffix: str,
) -> TokenAutomaton:
    """Build the automaton for a byte-level vocabulary that appends ``end_of_word_suffix`` to each word's last symbol.

    As in any trained merge list, each merge must combine two existing tokens into a new one.
    """
    vocab_size = max(vocabulary.values()) + 1
    symbols = byte_symbols()
    inner_ids, final_ids = (
        np.array([vocabulary[symbol + suffix] for symbol in symbols], np.int32)
        for suffix in ("", end_of_word_suffix)
    )
    widths = np.zeros(vocab_size, np.int32)
    targets = np.zeros(vocab_size, np.int32)
    widths[inner_ids] = widths[final_ids] = 1

    # State n is a copy of state parents[n] in which the arc removed[n] falls back to the token merged[n].
    parents, removed, merged = (np.zeros(len(merges) + 1, np.int32) for _ in range(3))
    for state, (left, right) in enumerate(merges, 1):
        left_id, right_id, token_id = (
            vocabulary[left],
            vocabulary[right],
            vocabulary[left + right],
        )
        if widths[token_id] or not (widths[left_id] and widths[right_id]):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is out of order or makes a token twice"
            )
        widths[token_id], targets[token_id] = (
            widths[left_id] + widths[right_id],
            targets[right_id],
        )
        parents[state], removed[state], merged[state] = (
            targets[left_id],
            right_id,
            token_id,
        )
        targets[left_id] = state

    id_to_label = {token_id: label for label, token_id in vocabulary.items()}
    labels = pa.array(
        [id_to_label.get(token_id) for token_id in range(vocab_size)], pa.string()
    )
    states, gadgets = _inherited_gadgets(np.unique(targets), parents)
    arcs = pd.Index(states.astype(np.int64) * vocab_size + removed[gadgets])
    is_earliest = ~arcs.duplicated(keep="last")
    return TokenAutomaton(
        labels,
        widths,
        targets,
        inner_ids,
        final_ids,
        arcs[is_earliest],
        merged[gadgets[is_earliest]],
    )


def byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(byte if byte in _PRINTABLE_BYTES else 256 + non_printable.index(byte))
        for byte in range(256)
    ]


def _inherited_gadgets(states: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return (state, gadget) pairs for each state's own gadget and those of its ancestors, newest first."""
    levels = [np.stack([states, states])[:, states > 0]]
    while levels[-1].size:
        state, gadget = levels[-1]
        levels.append(np.stack([state, parents[gadget]])[:, parents[gadget] > 0])
    return np.concatenate(levels, axis=1)
