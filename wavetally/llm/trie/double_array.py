"""A trie over small whole numbers, packed into two arrays.

See Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure", IEEE TSE 1989. The
state that follows ``state`` on ``code`` is ``BASE[state] + code``, provided that ``CHECK`` there names
``state`` as its parent. All paths are advanced together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wavetally.llm.batches import find_run_starts

ROOT = 0
ABSENT = -1

_FREE, _NO_PARENT = -2, -3
_SLOT_SEARCH_BATCH_SIZE = 32


def iter_levels(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the indices of the paths that reach it and their positions in the flat code array."""
    path_indices = np.arange(len(lengths))
    offsets = np.cumsum(lengths) - lengths
    for depth in range(lengths.max(initial=0)):
        is_active = lengths[path_indices] > depth
        path_indices = path_indices[is_active]
        offsets = offsets[is_active]
        yield path_indices, offsets + depth


class DoubleArrayTrie:
    """A trie built from paths given as concatenated zero-based ``codes`` and per-path ``lengths``."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray) -> None:
        self.base = np.zeros(len(codes) + 1, np.int64)
        self.check = np.full(len(codes) + 1, _FREE, np.int64)
        self.check[ROOT] = _NO_PARENT
        self._first_gap = self._last_fit = ROOT + 1

        n_codes = codes.max(initial=0) + 1
        states = np.full(len(lengths), ROOT, np.int64)
        for path_indices, positions in iter_levels(lengths):
            edges = np.sort(states[path_indices] * n_codes + codes[positions])
            self._insert(*np.divmod(edges[find_run_starts(edges)], n_codes))
            states[path_indices] = self.base[states[path_indices]] + codes[positions]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, code) pair, or ``ABSENT`` if there is no transition."""
        targets = self.base[states] + codes
        is_edge = (self.check.take(targets, mode="clip") == states) & (
            targets < len(self.check)
        )
        return np.where(is_edge, targets, ABSENT)

    def walk(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Traverse paths from the root and return the state after each code, or ``ABSENT`` from the first mismatch on."""
        states = np.full(len(lengths), ROOT, np.int64)
        visited = np.empty(len(codes), np.int64)
        for path_indices, positions in iter_levels(lengths):
            visited[positions] = states[path_indices] = self.step(
                states[path_indices], codes[positions]
            )
        return visited

    def _insert(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Insert one level's sorted edges, placing sibling groups first and filling the gaps with single children."""
        starts = find_run_starts(parents)
        counts = np.diff(starts, append=len(parents))
        for start, count in zip(
            starts[counts > 1].tolist(), counts[counts > 1].tolist()
        ):
            siblings = codes[start : start + count]
            base = self.base[parents[start]] = (
                self._next_fit(siblings - siblings[0]) - siblings[0]
            )
            self.check[base + siblings] = parents[start]
        single_child_edges = starts[counts == 1]
        slots = self._take_gaps(len(single_child_edges))
        self.base[parents[single_child_edges]] = slots - codes[single_child_edges]
        self.check[slots] = parents[single_child_edges]

    def _next_fit(self, offsets: np.ndarray) -> int:
        """Find the next slot where all ``offsets`` are free. Resuming from the last fit keeps the search linear."""
        while True:
            candidates = self._last_fit + np.arange(_SLOT_SEARCH_BATCH_SIZE)
            self._reserve(candidates[-1] + offsets[-1] + 1)
            candidates = candidates[self.check[candidates] == _FREE]
            valid_slots = candidates[
                (self.check[candidates[:, None] + offsets] == _FREE).all(axis=1)
            ]
            if len(valid_slots):
                self._last_fit = int(valid_slots[0])
                return self._last_fit
            self._last_fit += _SLOT_SEARCH_BATCH_SIZE

    def _take_gaps(self, count: int) -> np.ndarray:
        """Allocate the lowest ``count`` free slots."""
        window_size = count
        while True:
            self._reserve(self._first_gap + window_size)
            free_slots = (
                self._first_gap
                + np.flatnonzero(self.check[self._first_gap :][:window_size] == _FREE)[
                    :count
                ]
            )
            if len(free_slots) == count:
                self._first_gap = int(free_slots.max(initial=self._first_gap - 1)) + 1
                return free_slots
            window_size *= 2

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            padding = (0, max(size - len(self.check), len(self.check) // 4))
            self.base, self.check = np.pad(self.base, padding), np.pad(
                self.check, padding, constant_values=_FREE
            )
