"""Plan the probes for a Hamming neighbour search using the generalised pigeonhole principle.

Split the bits into ``m`` partitions, and assign them thresholds of at least -1 that sum to
``max_distance - m + 1``. Two fingerprints within ``max_distance`` then differ by no more than the
threshold in some partition. Any such allocation finds all neighbours, so each fingerprint uses the one
with the lowest estimated cost. A threshold of -1 skips a partition, such as one where the fingerprint's
value is very common. See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64

# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 100

# Maximum width of a bit field with an exact histogram.
FIELD_BITS = 16

BitPositions = tuple[int, ...]


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def build_bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def split_into_fields(partition: BitPositions) -> list[BitPositions]:
    """Split a partition into bit fields, each of which gets its own histogram."""
    return list(batched(partition, FIELD_BITS))


def _extract_bits(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))


def _count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, flips) for flips in range(threshold + 1))


def count_partitions(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger inputs favour fewer partitions."""

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        budget = max_distance + 1
        thresholds = [(budget + index) // count - 1 for index in range(count)]
        return sum(_count_probes(width, threshold) for threshold in thresholds) * (
            PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, count: int
) -> list[BitPositions]:
    """Split the bits into ``count`` partitions based on their pairwise ``cooccurrence`` counts.

    Correlated bits are grouped together. This confines skewed values to a few partitions, which
    fingerprints with those values can skip.
    """
    joint_prob = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(count, 0, -1):
        bits: list[int] = []
        for _ in range(len(unassigned) // remaining):
            best_index = (
                abs_correlation[np.ix_(unassigned, bits or unassigned)]
                .sum(axis=1)
                .argmax()
            )
            bits.append(unassigned.pop(best_index))
        partitions.append(tuple(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost thresholds by partition and query, using dynamic programming.

    ``costs[partition, threshold + 1, query]`` covers the thresholds from -1 to ``max_distance``.
    """
    n_partitions, n_budgets, n_queries = costs.shape
    min_costs, allocations = costs[0], np.zeros(costs.shape, np.int64)
    allocations[0] = np.arange(n_budgets)[:, None]
    for partition in range(1, n_partitions):
        splits = [
            costs[partition, : budget + 1] + min_costs[budget::-1]
            for budget in range(n_budgets)
        ]
        allocations[partition] = [split.argmin(axis=0) for split in splits]
        min_costs = np.array([split.min(axis=0) for split in splits])

    thresholds = np.empty((n_partitions, n_queries), np.int64)
    remaining_budget = np.full(n_queries, n_budgets - 1)
    for partition in reversed(range(n_partitions)):
        thresholds[partition] = (
            allocations[partition, remaining_budget, np.arange(n_queries)] - 1
        )
        remaining_budget -= thresholds[partition] + 1
    return thresholds


class ProbePlan:
    """Search plan built from the bit partitions and a histogram (masked values, counts) for each of their fields."""

    def __init__(
        self,
        partitions: Sequence[BitPositions],
        histograms: Mapping[BitPositions, tuple[np.ndarray, np.ndarray]],
        n_fingerprints: int,
        max_distance: int,
    ) -> None:
        self._partitions = partitions
        self._n_fingerprints = n_fingerprints
        self._distances = range(max_distance + 1)
        self._shares = {
            field: self._shares_by_distance(field, *histogram)
            for field, histogram in histograms.items()
        }

    def _shares_by_distance(
        self, field: BitPositions, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return, by distance and value, the fraction of fingerprints whose field is exactly that far from the value."""
        shares = np.zeros((len(self._distances), 1 << len(field)), np.float32)
        shares[0, _extract_bits(values, field)] = counts / max(self._n_fingerprints, 1)
        for position in range(len(field)):
            shares[1:] += shares[:-1, np.arange(shares.shape[1]) ^ (1 << position)]
        return shares

    def _costs(self, partition: BitPositions, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus verification cost by threshold and fingerprint, assuming independent fields."""
        candidates = np.zeros((len(self._distances), len(fingerprints)))
        candidates[0] = self._n_fingerprints
        for field in split_into_fields(partition):
            shares = self._shares[field][:, _extract_bits(fingerprints, field)]
            candidates = np.array(
                [
                    (candidates[: distance + 1] * shares[distance::-1]).sum(axis=0)
                    for distance in self._distances
                ]
            )
        probes = np.array(
            [
                [float(_count_probes(len(partition), distance))]
                for distance in self._distances
            ]
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                PROBE_COST * probes + candidates.cumsum(axis=0),
            ]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds for each fingerprint, with one row per partition."""
        return allocate_thresholds(
            np.array([self._costs(bits, fingerprints) for bits in self._partitions])
        )

    def entries(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of cell, fingerprint, and flags for whether it is indexed in and probes that cell.

        A cell is a bucket keyed by one partition's bits. Every fingerprint is indexed in one cell per partition.
        """
        for partition, thresholds in zip(
            self._partitions, self.thresholds(fingerprints)
        ):
            cells = fingerprints & build_bit_mask(partition)
            yield cells, fingerprints, np.ones(len(cells), bool), thresholds >= 0
            for distance in range(1, thresholds.max(initial=0) + 1):
                should_probe = thresholds >= distance
                all_true = np.ones(should_probe.sum(), bool)
                for flipped in combinations(partition, distance):
                    yield cells[should_probe] ^ build_bit_mask(flipped), fingerprints[
                        should_probe
                    ], ~all_true, all_true
