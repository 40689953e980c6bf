"""When two documents are similar, and the bounds that follow from it. All of it is in whole numbers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Similarity:
    """Similarity settings. Two shingle sets are similar if their intersection is at least ``percent`` of their union.

    ``subset_size`` is the number of rare shingles two sets must share to become a candidate pair. It affects
    performance, never the result.
    """

    shingle_words: int = 3
    percent: int = 90
    subset_size: int = 2

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.subset_size) < 1 or self.percent not in range(
            1, 101
        ):
            raise ValueError(
                "Shingles and subsets need at least one element, and percent must be from 1 to 100"
            )

    @property
    def n_witnesses(self) -> int:
        """The required prefix overlap: ``subset_size``, capped at the minimum overlap of two distinct similar sets."""
        return min(self.subset_size, -(-self.percent // max(100 - self.percent, 1)))

    def slack(self, size: str) -> str:
        """Return a SQL expression for how many shingles of a set of ``size`` may be missing from a similar set."""
        return f"(({size}) * {100 - self.percent}L div 100)"

    def reach(self, size: str, most_common: str) -> str:
        """Return a SQL expression for the maximum size of a set similar to one of ``size``.

        ``most_common`` is an upper bound on the number of shingles the two sets share.
        """
        return f"(least({size}, {most_common}) * {100 + self.percent}L div {self.percent} - {size})"

    def holds(self, n_common: str, n_union: str) -> str:
        """Return a SQL predicate that checks whether these intersection and union sizes meet the threshold."""
        return f"100 * {n_common} >= {self.percent} * {n_union}"
