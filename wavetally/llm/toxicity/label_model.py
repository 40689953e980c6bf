"""A generative label model of voter outputs, conditioned on a text's latent class.

Each vote depends on the class and on at most one other vote. These dependencies form a forest selected
by conditional mutual information, which avoids double-counting correlated voters. The model is fitted
to the counts of distinct vote patterns using expectation-maximization (EM).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wavetally.llm.toxicity.voters import ABSTAIN, CLEAN, TOXIC

_N_VOTE_VALUES = len((CLEAN, ABSTAIN, TOXIC))
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters and voter statistics.

    ``tables[voter, class, parent's vote, vote]`` holds the conditional vote probabilities, and ``parents``
    holds each voter's parent index, or -1 for none. ``accuracies`` gives each voter's accuracy excluding
    abstentions, and ``correlations`` gives pairwise voter correlations after controlling for the class.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes.

        Rows with no toxic vote get probability 0. This constraint ensures that the latent class represents
        toxicity rather than some other property the voters happen to distinguish.
        """
        likelihoods = self.tables[
            np.arange(len(self.parents)),
            :,
            _get_parent_votes(votes, self.parents),
            votes,
        ]
        log_clean, log_toxic = np.log(likelihoods).sum(axis=1).T + np.log(
            [[1 - self.prior], [self.prior]]
        )
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic)) * (
            votes == TOXIC
        ).any(axis=1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of ``votes`` weighted by ``counts``. ``labels`` holds each row's class, or NaN.

    All rows may be unlabelled. The first fit assumes conditionally independent voters. Its posteriors are
    used to learn the dependencies between voters, and the model is then refitted with that structure.
    """
    n_toxic, n_clean = ((votes == vote).sum(axis=1) for vote in (TOXIC, CLEAN))
    posteriors = np.where(
        np.isnan(labels), n_toxic / np.maximum(n_toxic + n_clean, 1), labels
    )
    _, posteriors = _run_em(
        votes, counts, labels, posteriors, np.full(votes.shape[1], -1)
    )
    parents = _choose_parents(_compute_joint_counts(votes, counts, posteriors))
    return _run_em(votes, counts, labels, posteriors, parents)[0]


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    posteriors: np.ndarray,
    parents: np.ndarray,
) -> tuple[LabelModel, np.ndarray]:
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(
            _compute_joint_counts(votes, counts, posteriors), parents
        )
        previous = posteriors
        posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
        if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
            break
    return model, posteriors


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _compute_joint_counts(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Return expected text counts, indexed by ``[class, voter_a, vote_a, voter_b, vote_b]``."""
    n_voters = votes.shape[1]
    one_hot = np.eye(_N_VOTE_VALUES)[votes].reshape(
        len(votes), n_voters * _N_VOTE_VALUES
    )
    counts_by_class = [
        (one_hot.T * (counts * class_probs)) @ one_hot
        for class_probs in (1 - posteriors, posteriors)
    ]
    return np.reshape(
        counts_by_class, (2, n_voters, _N_VOTE_VALUES, n_voters, _N_VOTE_VALUES)
    )


def _estimate_parameters(joint_counts: np.ndarray, parents: np.ndarray) -> LabelModel:
    marginals = np.einsum("cvava->vca", joint_counts)
    class_counts = marginals[0].sum(axis=1)
    # Smooth each table with one pseudo-count, distributed according to the next coarser table.
    pooled_probs = _normalize(marginals.sum(axis=1, keepdims=True) + 1 / _N_VOTE_VALUES)
    probs_by_class = _normalize(marginals + pooled_probs)[:, :, None, :]
    pair_counts = joint_counts[:, parents, :, np.arange(len(parents)), :]
    tables = _normalize(
        probs_by_class + np.where(parents[:, None, None, None] >= 0, pair_counts, 0)
    )

    correct = marginals[:, 0, CLEAN] + marginals[:, 1, TOXIC]
    wrong = marginals[:, 1, CLEAN] + marginals[:, 0, TOXIC]
    deviations = (
        np.arange(_N_VOTE_VALUES)
        - (marginals @ np.arange(_N_VOTE_VALUES) / np.maximum(class_counts, 1e-9))[
            :, :, None
        ]
    )
    covariance = np.einsum("cvawb,vca,wcb->vw", joint_counts, deviations, deviations)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        prior=float((class_counts[1] + 0.5) / (class_counts.sum() + 1)),
        parents=parents,
        tables=tables,
        accuracies=(correct + 0.5) / (correct + wrong + 1),
        correlations=covariance / np.outer(std, std),
    )


def _normalize(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _choose_parents(joint_counts: np.ndarray) -> np.ndarray:
    """Build a maximum spanning forest from edges whose log-likelihood gain exceeds their complexity penalty."""
    marginals = np.einsum("cvava->cva", joint_counts)
    class_counts = marginals[:, 0].sum(axis=1)
    expected = np.einsum(
        "cva,cwb,c->cvawb", marginals, marginals, 1 / np.maximum(class_counts, 1e-9)
    )
    gains = (joint_counts * np.log((joint_counts + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 2, 4)
    )
    degrees_of_freedom = np.maximum((marginals.sum(axis=0) > 0).sum(axis=1) - 1, 1)
    gains -= np.outer(degrees_of_freedom, degrees_of_freedom) * np.log(
        max(class_counts.sum(), 2)
    )

    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), bool)
    while is_unvisited.any():
        voter = np.where(is_unvisited, best_gains, -1).argmax()
        is_unvisited[voter] = False
        is_better = is_unvisited & (gains[voter] > best_gains)
        parents[is_better], best_gains[is_better] = voter, gains[voter, is_better]
    return parents
