"""Logistic regression on log-scaled term counts, trained on soft (probabilistic) labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wavetally.llm.toxicity.terms import TokenizedTexts

FEATURES_TYPE = pa.list_(pa.struct({"term": pa.int32(), "value": pa.float32()}))

# L1 and L2 regularization strengths, relative to the loss summed over all training rows.
LASSO, RIDGE = 0.05, 0.05

_TRAINING_STEPS = 1_000


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def extract_features(vocabulary: pa.Array, texts: TokenizedTexts) -> pa.Array:
    """Return a sparse feature vector for each text: ``vocabulary`` indices with log-scaled term counts.

    Each count is the geometric mean of the raw and per-passage counts. A long text therefore needs more
    abusive terms than a short one to get the same score, but the number grows sublinearly with length.
    """
    term_counts = texts.count(vocabulary)
    rows, columns, counts = term_counts[:, np.argsort(term_counts[0], kind="stable")]
    values = np.log1p(np.sqrt(counts * texts.per_passage(rows, counts)))
    entries = pa.StructArray.from_arrays(
        [columns.astype(np.int32), values.astype(np.float32)], ["term", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), entries
    )


def _to_coo_arrays(features: pa.Array) -> tuple[np.ndarray, ...]:
    return features.value_parent_indices().to_numpy(), *(
        field.to_numpy() for field in features.flatten().flatten()
    )


@dataclass(frozen=True)
class LinearClassifier:
    vocabulary: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, vocabulary: pa.Array, features: pa.Array, targets: np.ndarray
    ) -> LinearClassifier:
        """Minimize the regularized cross-entropy loss using accelerated proximal gradient descent.

        Term weights are non-negative, so harmless words cannot offset abusive ones. Toxic rows are rare
        and are upweighted to balance the classes. One synthetic clean row is added, which determines the
        score when there is no training signal.
        """
        rows, columns, values = _to_coo_arrays(features)
        # Rows without terms have identical features, so collapse them into one row weighted by their count.
        nonempty_rows, rows = np.unique(rows, return_inverse=True)
        toxic = np.append(
            targets[nonempty_rows], targets.sum() - targets[nonempty_rows].sum()
        )
        clean = (
            np.append(
                np.ones(len(nonempty_rows)), len(targets) - len(nonempty_rows) + 1
            )
            - toxic
        )
        toxic[:-1] *= max(clean.sum() / max(toxic.sum(), 1), 1)
        row_weights = toxic + clean
        n_rows = len(row_weights)
        n_terms = len(vocabulary)
        rows = np.append(rows, np.arange(n_rows))
        columns = np.append(columns, np.full(n_rows, n_terms))
        values = np.append(values, np.ones(n_rows))

        is_term = np.arange(n_terms + 1) < n_terms
        curvature = (
            np.bincount(
                columns, values * (row_weights * np.bincount(rows, values))[rows]
            )
            / 4
            + RIDGE
        )
        weights = lookahead = np.where(
            is_term,
            0.0,
            np.log((toxic[-1] + 0.5) / (row_weights[-1] - toxic[-1] + 0.5)),
        )
        for step in range(_TRAINING_STEPS):
            residuals = (
                row_weights * _sigmoid(np.bincount(rows, values * lookahead[columns]))
                - toxic
            )
            gradient = np.bincount(columns, values * residuals[rows]) + is_term * (
                LASSO + RIDGE * lookahead
            )
            new_weights = np.maximum(
                lookahead - gradient / curvature, np.where(is_term, 0, -np.inf)
            )
            weights, lookahead = new_weights, new_weights + step / (step + 3) * (
                new_weights - weights
            )
        is_nonzero = weights[:-1] > 0
        return cls(
            vocabulary.filter(pa.array(is_nonzero)),
            weights[:-1][is_nonzero],
            float(weights[-1]),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _to_coo_arrays(
            extract_features(self.vocabulary, TokenizedTexts(texts))
        )
        return pa.array(
            _sigmoid(
                self.bias
                + np.bincount(rows, values * self.weights[columns], len(texts))
            )
        )
