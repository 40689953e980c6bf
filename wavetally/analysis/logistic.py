"""Unpenalised logistic regression on a few terms, fitted to full precision in few passes.

Newton's method needs one aggregation over all rows per iteration. Most iterations therefore run on
a small table of binned terms, leaving one or two for the full dataset. A quasi-Newton solver such
as MLlib's would need dozens of passes for the same precision.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.sql import array_of, literal
from wavetally.sources.small import fetch_rows

MAX_ITERATIONS = 100

# Stop after a step whose predicted gain in mean log-likelihood is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-13


class LogLikelihood(NamedTuple):
    """The mean log-likelihood (``height``), its gradient and its negated Hessian (``curvature``)."""

    height: float
    gradient: np.ndarray
    curvature: np.ndarray


def _log_odds(coefficients: np.ndarray) -> str:
    products = [
        f"terms[{i}] * {literal(float(value))}" for i, value in enumerate(coefficients)
    ]
    return f"({' + '.join(products)})"


def probability(coefficients: np.ndarray) -> str:
    """Build a SQL expression for the predicted probability of a true label given a row's ``terms``."""
    return f"1 / (1 + exp(-{_log_odds(coefficients)}))"


def _maximise_likelihood(
    objective: Callable[[np.ndarray], LogLikelihood], initial: np.ndarray
) -> np.ndarray:
    """Run Newton's method with step halving, taking the minimum-norm step if terms are collinear."""
    coefficients = initial
    log_likelihood = -np.inf
    step = np.zeros_like(initial)
    for _ in range(MAX_ITERATIONS):
        candidate = objective(coefficients + step)
        if candidate.height < log_likelihood - CONVERGENCE_TOLERANCE:
            step = step / 2
            continue
        coefficients = coefficients + step
        log_likelihood = candidate.height
        step = np.linalg.lstsq(candidate.curvature, candidate.gradient, rcond=1e-12)[0]
        if candidate.gradient @ step <= CONVERGENCE_TOLERANCE:
            return coefficients + step
    return coefficients


def _log_likelihood_from_cells(
    terms: np.ndarray, n: np.ndarray, n_true: np.ndarray, coefficients: np.ndarray
) -> LogLikelihood:
    log_odds = terms @ coefficients
    probs = (1 + np.tanh(log_odds / 2)) / 2
    return LogLikelihood(
        (n_true @ log_odds - n @ np.logaddexp(0, log_odds)) / n.sum(),
        terms.T @ (n_true - n * probs) / n.sum(),
        (terms.T * n * probs * (1 - probs)) @ terms / n.sum(),
    )


def _log_likelihood_from_rows(
    rows: DataFrame, coefficients: np.ndarray
) -> LogLikelihood:
    indices = range(len(coefficients))

    def second_derivative(i: int, j: int) -> str:
        return f"avg(chance * (1 - chance) * terms[{min(i, j)}] * terms[{max(i, j)}])"

    log_likelihood, gradient, neg_hessian = (
        with_columns(
            rows, log_odds=_log_odds(coefficients), chance=probability(coefficients)
        )
        .selectExpr(
            "avg(if(label, log_odds, 0) - greatest(log_odds, 0) - log1p(exp(-abs(log_odds))))",
            array_of(f"avg((int(label) - chance) * terms[{i}])" for i in indices),
            array_of(
                array_of(second_derivative(i, j) for j in indices) for i in indices
            ),
        )
        .first()
    )
    return LogLikelihood(log_likelihood, np.array(gradient), np.array(neg_hessian))


def fit(rows: DataFrame, n_terms: int) -> np.ndarray:
    """Fit maximum likelihood coefficients to materialised rows with a ``label`` and a ``terms`` array.

    The warm start bins the terms to the nearest 0.01, so they should be 0/1 indicators or of order 1.
    """
    bin_keys = aliased_columns(
        **{f"cell_{i}": f"rint(terms[{i}] * 100)" for i in range(n_terms)}
    )
    centroids = array_of(f"avg(terms[{i}])" for i in range(n_terms))
    binned = rows.groupBy(*bin_keys).agg(
        *aliased_columns(terms=centroids, n="count(*)", n_true="count_if(label)")
    )
    cells = fetch_rows(binned, "coarse cells")
    if not cells:
        return np.zeros(n_terms)
    columns = [
        np.array([cell[name] for cell in cells]) for name in ("terms", "n", "n_true")
    ]
    warm_start = _maximise_likelihood(
        partial(_log_likelihood_from_cells, *columns), np.zeros(n_terms)
    )
    return _maximise_likelihood(partial(_log_likelihood_from_rows, rows), warm_start)
