"""Compute the leading eigenpairs of a symmetric matrix by tridiagonal reduction.

See Golub and Van Loan, "Matrix Computations", sections 8.3.1 and 8.4.1, and Wilkinson, "The Algebraic
Eigenvalue Problem", chapter 5. The matrix has one row per dimension, regardless of the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps

# Inverse iteration gives orthogonal eigenvectors only if the eigenvalues differ by this fraction of the norm.
CLUSTER_GAP = 1e-3

# Each iteration suppresses other clusters by about 16 orders of magnitude, so this is two more than usually needed.
INVERSE_ITERATIONS = 4

# Enough for full precision even on an eigenvalue as small as the rounding error of the largest one.
_BISECTION_ITERATIONS = 110


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix, stored as ``diagonal`` and off-diagonal (``beside``). Its norm should be near 1."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (largest absolute row sum), which bounds every eigenvalue by Gershgorin's theorem."""
        padded = np.abs(np.pad(self.beside, 1))
        return float((np.abs(self.diagonal) + padded[:-1] + padded[1:]).max())

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the negative pivots of the shifted matrix (Sturm count)."""
        pivots = np.ones_like(shifts)
        counts = np.zeros(len(shifts), int)
        for diagonal_entry, off_diagonal_squared in zip(
            self.diagonal, np.pad(self.beside**2, (1, 0))
        ):
            pivots = diagonal_entry - shifts - off_diagonal_squared / pivots
            pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorized bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.norm)
        high = np.full(count, 2 * self.norm)
        for _ in range(_BISECTION_ITERATIONS):
            mid = (low + high) / 2
            is_above = self.count_below(mid) > n_smaller
            low = np.where(is_above, low, mid)
            high = np.where(is_above, mid, high)
        return high

    def solver(self, shift: float) -> Callable[[np.ndarray], np.ndarray]:
        """LU-factorize the shifted matrix with partial pivoting and return a solver that takes a right-hand side.

        The shifted matrix is singular by design, so near-zero pivots are replaced with ``EPSILON * norm``.
        """
        min_pivot = EPSILON * self.norm
        diagonal = [*(self.diagonal - shift).tolist(), 0.0]
        off_diagonal = [*self.beside.tolist(), 0.0, 0.0]
        upper = []
        eliminations = []
        row = (diagonal[0], off_diagonal[0], 0.0)
        for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:]):
            is_swapped = abs(next_row[0]) > max(abs(row[0]), min_pivot)
            (pivot, superdiag1, superdiag2), other_row = (
                (next_row, row) if is_swapped else (row, next_row)
            )
            pivot = pivot if abs(pivot) >= min_pivot else min_pivot
            factor = other_row[0] / pivot
            upper.append((pivot, superdiag1, superdiag2))
            eliminations.append((is_swapped, factor))
            row = (
                other_row[1] - factor * superdiag1,
                other_row[2] - factor * superdiag2,
                0.0,
            )

        def solve(rhs: np.ndarray) -> np.ndarray:
            x = [*rhs.tolist(), 0.0, 0.0]
            for i, (is_swapped, factor) in enumerate(eliminations):
                if is_swapped:
                    x[i], x[i + 1] = x[i + 1], x[i]
                x[i + 1] -= factor * x[i]
            for i in reversed(range(len(upper))):
                pivot, superdiag1, superdiag2 = upper[i]
                x[i] = (x[i] - superdiag1 * x[i + 1] - superdiag2 * x[i + 2]) / pivot
            return np.array(x[:-2])

        return solve

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Compute unit eigenvectors as columns by inverse iteration. ``eigenvalues`` must be in descending order.

        After each iteration, the vector is orthogonalized against earlier vectors in its eigenvalue cluster.
        This is done twice because cancellation in the first pass can leave significant rounding error.
        """
        vectors = np.random.default_rng(0).standard_normal(
            (len(self.diagonal), len(eigenvalues))
        )
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues):
            if shift - eigenvalue > CLUSTER_GAP * self.norm:
                cluster_start = i
            # Perturb repeated shifts, which would otherwise amplify the same direction again.
            shift = min(eigenvalue, shift - 4 * EPSILON * self.norm)
            solve = self.solver(shift)
            cluster_basis = vectors[:, cluster_start:i]
            vector = vectors[:, i]
            for _ in range(INVERSE_ITERATIONS):
                vector = solve(vector)
                for _ in range(2):
                    vector -= cluster_basis @ (cluster_basis.T @ vector)
                    vector /= np.linalg.norm(vector)
            vectors[:, i] = vector
        return vectors


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Reduce a symmetric matrix to a similar tridiagonal matrix and return it with the unit Householder vectors.

    A Householder vector of length k applies only to the last k coordinates.
    """
    work, reflectors = matrix.astype(float), []
    for i in range(1, len(work) - 1):
        column, submatrix = work[i:, i - 1], work[i:, i:]
        if np.abs(column[1:]).max() < EPSILON**2:
            continue
        subdiagonal_entry = -np.copysign(np.linalg.norm(column), column[0])
        reflector = column.copy()
        reflector[0] -= subdiagonal_entry
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update = 2 * (update - (reflector @ update) * reflector)
        submatrix -= np.column_stack([reflector, update]) @ np.vstack(
            [update, reflector]
        )
        column[0] = subdiagonal_entry
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` of the largest eigenvalues and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(eigenvalues)
    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )
