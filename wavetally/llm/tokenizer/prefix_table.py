"""Single-pass, left-to-right byte-pair encoding (BPE).

BPE always merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on ties. A
token sequence is a valid encoding if and only if every adjacent pair, encoded in isolation, yields the same
two tokens. Each prefix therefore has a unique last token: the one that ends there and is compatible with
the last token of the preceding prefix. Token ids are recovered by backtracking through this table.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

from wavetally.llm.tokenizer.automaton import NO_TOKEN, AhoCorasickAutomaton
from wavetally.llm.tokenizer.merges import MergeTable
from wavetally.llm.tokenizer.model import NORMAL, PieceModel

# Encoding is vectorized across words, one byte per step. With fewer words left, a per-word loop is faster.
_MIN_VECTORIZED_WORDS = 8


class PrefixTableEncoder:
    """Encodes a batch of words in time linear in their length."""

    def __init__(self, model: PieceModel) -> None:
        self._merges = MergeTable(model)
        reachable = {
            text: token
            for text, token in model.ids_of(NORMAL).items()
            if self._merges.reach(token)
        }
        self._automaton = AhoCorasickAutomaton(
            {text.encode(): token for text, token in reachable.items()},
            len(model.texts),
        )
        self._byte_ids = np.array(model.byte_ids(), np.int32)
        self._lengths = np.ones(len(model.texts), np.int64)
        # The extra trailing element is a sentinel for NO_TOKEN.
        self._is_merged = np.zeros(len(model.texts) + 1, bool)
        for text, token in reachable.items():
            self._lengths[token], self._is_merged[token] = (
                len(text.encode()),
                len(text) > 1,
            )

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``content``, split into words at ``offsets``. Return token ids and their per-word offsets."""
        table = self.last_tokens(content, offsets)
        is_token_end = np.zeros(len(content), bool)
        starts, ends = offsets[:-1], offsets[1:]
        while (is_active := ends > starts).any():
            starts, ends = starts[is_active], ends[is_active]
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[table[ends - 1]]
        return table[is_token_end], np.append(0, is_token_end.cumsum())[offsets]

    def last_tokens(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of every prefix of each word, using byte fallback where no piece matches."""
        table = self._byte_ids[content]
        words = np.zeros((4, len(offsets) - 1), np.int64)
        words[0], words[1], depth = offsets[:-1], offsets[1:], 0
        while (words := words[:, words[0] < words[1]]).shape[
            1
        ] >= _MIN_VECTORIZED_WORDS:
            pos, _, states, prefixes = words
            # Compute each distinct prefix once, using one representative word, and share the result.
            prefixes[:], distinct_prefixes = pd.factorize(prefixes << 8 | content[pos])
            word_indices = np.empty(len(distinct_prefixes), np.int64)
            word_indices[prefixes] = np.arange(len(pos))
            next_states = self._automaton.step(
                states[word_indices], content[pos[word_indices]]
            )
            tokens = self._fitting(
                self._automaton.longest[next_states], table, pos[word_indices], depth
            )[prefixes]
            table[pos], states[:] = (
                np.where(tokens == NO_TOKEN, table[pos], tokens),
                next_states[prefixes],
            )
            pos += 1
            depth += 1
        for pos, stop, state, _ in words.T.tolist():
            self._finish(
                content[pos - depth : stop], table[pos - depth : stop], depth, state
            )
        return table

    def _fitting(
        self, tokens: np.ndarray, table: np.ndarray, ends: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the longest match compatible with each preceding token. Single characters need no check."""
        pending = np.flatnonzero(
            self._is_merged[tokens] & (self._lengths[tokens] <= depth)
        )
        while len(pending):
            previous_tokens = table[ends[pending] - self._lengths[tokens[pending]]]
            pending = pending[
                ~self._merges.are_compatible(previous_tokens, tokens[pending])
            ]
            tokens[pending] = self._automaton.shorter[tokens[pending]]
            pending = pending[self._is_merged[tokens[pending]]]
        return tokens

    def _finish(
        self, word: np.ndarray, table: np.ndarray, depth: int, state: int
    ) -> None:
        """Fill the remaining table entries for one word. Very long words are repetitive, so lookups are memoized."""
        step = cache(
            lambda *pair: self._automaton.step(*np.array(pair)[:, None]).item()
        )
        are_compatible = cache(
            lambda *pair: self._merges.are_compatible(*np.array(pair)[:, None]).item()
        )
        for end, byte in enumerate(word[depth:].tolist(), depth):
            state = step(state, byte)
            token = self._automaton.longest[state]
            while (
                self._is_merged[token] and (token_length := self._lengths[token]) <= end
            ):
                if are_compatible(table[end - token_length], token):
                    break
                token = self._automaton.shorter[token]
            if token != NO_TOKEN:
                table[end] = token
