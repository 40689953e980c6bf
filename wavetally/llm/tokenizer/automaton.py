"""An Aho-Corasick automaton that finds the tokens ending at each byte, vectorized across many texts."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

NO_TOKEN = -1


class AhoCorasickAutomaton:
    """Token matcher whose state is the longest suffix of the input that is a token prefix; 0 is the root.

    ``longest[state]`` is the longest token the input ends with, and ``shorter[token]`` is the next longest.
    """

    def __init__(self, vocab: Mapping[bytes, int], vocab_size: int) -> None:
        prefixes = sorted(
            {b""} | {token[: end + 1] for token in vocab for end in range(len(token))},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        failure_links, longest = [0], [NO_TOKEN]
        self.shorter = np.full(vocab_size, NO_TOKEN)
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            failure_links.append(states[suffix])
            longest.append(vocab.get(prefix, longest[states[suffix]]))
            if prefix in vocab:
                self.shorter[vocab[prefix]] = longest[states[suffix]]
        self.longest = np.array(longest)
        self._fallbacks = np.array(failure_links)
        # Edge i leads to state i + 1.
        self._edges = pd.Index(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]], np.int64
        )

    def step(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one input byte and return the resulting states."""
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = (
                self._edges.get_indexer(states << 8 | input_bytes[pending]) + 1
            )
            needs_fallback = (targets == 0) & (states != 0)
            pending = pending[needs_fallback]
            states = self._fallbacks[states[needs_fallback]]
        return next_states
