"""The BPE merge sequence of each piece, used to determine which pieces can be adjacent in an encoding.

Scores are not assumed to be unique, and a piece is not assumed to score lower than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd

from wavetally.llm.tokenizer.model import NORMAL, PieceModel


def _iter_merge_steps(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Apply BPE merges to a text, yielding the first symbol, last symbol and next merge score at each step."""
    symbols, best_score = list(text), 0.0
    while best_score > -inf:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-inf)
        yield symbols[0], symbols[-1], best_score
        if pair_scores:
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class MergeTable:
    def __init__(self, model: PieceModel) -> None:
        ids = model.ids_of(NORMAL)
        scores = {text: model.scores[token] for text, token in ids.items()}
        steps, offsets = [], [0]
        for token, text in enumerate(model.texts):
            if model.kinds[token] == NORMAL:
                steps += [
                    (ids[first], ids[last], score)
                    for first, last, score in _iter_merge_steps(text, scores)
                ]
            else:
                steps.append((token, token, -inf))
            offsets.append(len(steps))
        self._bounds = np.array(offsets)
        self._first, self._last, self._next = map(
            np.array, zip(*steps), (np.int32, np.int32, np.float32)
        )

        pair_scores = {
            ids[text[:split]] << 32 | ids[text[split:]]: score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        # The trailing -inf is a sentinel for pairs that do not form a piece (lookup index -1).
        self._joints = pd.Index(list(pair_scores), np.int64)
        self._joint_scores = np.array([*pair_scores.values(), -inf], np.float32)

    def reach(self, token: int) -> bool:
        """Return whether merging a piece's text produces that piece. Unreachable pieces are never emitted."""
        return self._first[self._bounds[token + 1] - 1] == token

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each token pair, replay both tokens' merges in order and check that none crosses their boundary."""
        pair_indices, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        left_step = self._bounds[pairs >> 32]
        right_step = self._bounds[pairs & 0xFFFFFFFF]
        compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            left_score = self._next[left_step]
            right_score = self._next[right_step]
            boundary_pair = (
                self._last[left_step].astype(np.int64) << 32 | self._first[right_step]
            )
            boundary_score = self._joint_scores[self._joints.get_indexer(boundary_pair)]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.maximum(left_score, right_score) > -inf)
            left_first = left_score >= right_score
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
            pending = pending[is_active]
        return compatible[pair_indices]
