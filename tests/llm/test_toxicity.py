"""Test the label model on simulated labelling functions, and the classifier on unlabelled documents.

All abusive text in this module is synthetic test data.
"""

from __future__ import annotations

import random
from itertools import batched, compress, product

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wavetally.errors import TooLargeError
from wavetally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from wavetally.llm.toxicity.label_model import fit_label_model
from wavetally.llm.toxicity.terms import select_predictive_terms
from wavetally.llm.toxicity.voters import ABSTAIN, CLEAN, TOXIC

LABELS_SCHEMA = "doc_id bigint, toxic int"
KNOWN_TOXIC_WORDS = ["idiot", "Moron", "scum!", "pathetic"]
SYNTHETIC_TOXIC_WORDS = ["grexling", "grexen", "«Grexa»", "grextum"]


def corpus(toxic_words, size=400):
    """Yield (doc_id, text) pairs, inserting three toxic words into every eighth document."""
    rng = random.Random(3)
    for doc_id in range(size):
        words = generate_text(doc_id, rng.randint(5, 80)).split() + rng.choices(
            toxic_words, k=3 * (doc_id % 8 == 0)
        )
        yield doc_id, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with labels for only the first half of the corpus, plus duplicate, null and unmatched rows."""
    labels = [
        *((doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)),
        (0, 1),
        (201, None),
        (None, 1),
        (-1, 1),
    ]
    documents = [
        *corpus(KNOWN_TOXIC_WORDS + SYNTHETIC_TOXIC_WORDS),
        (None, "no id"),
        (1, None),
        (1, ""),
    ]
    return fit_toxicity(
        with_conflicting_columns(table(spark, documents)),
        table(spark, labels, LABELS_SCHEMA),
        max_training_rows=300,
    )


def test_classifies_held_out_and_unseen_documents_correctly(spark, model):
    scored_df = score_toxicity(
        table(spark, corpus(KNOWN_TOXIC_WORDS + SYNTHETIC_TOXIC_WORDS, 800)).where(
            "doc_id >= 200"
        ),
        model,
    )
    misclassified = [
        doc_id
        for doc_id, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
        if predicted != (doc_id % 8 == 0)
    ]
    assert misclassified == []


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = generate_text("long", 200_000)
    rows = [(1, None), (2, ""), (None, "grexen idiot"), *[(8, "grexen idiot")] * 2]
    rows += [(4, long_text), (5, long_text + " scum moron" * 200)]
    documents_df = with_conflicting_columns(table(spark, rows), "score")
    scores = {}
    for row in collect_and_check_passthrough(score_toxicity(documents_df, model)):
        assert (
            0 <= scores.setdefault(row["text"] or "", row["score"]) == row["score"] <= 1
        )
    assert sorted(
        row["doc_id"]
        for row in collect_and_check_passthrough(drop_toxic(documents_df, model))
    ) == [1, 2, 4]


def test_weak_supervision_learns_words_unknown_to_labelling_functions(spark):
    model = fit_toxicity(
        table(spark, corpus([f"{word} blarg" for word in KNOWN_TOXIC_WORDS]))
    )
    scored_df = score_toxicity(
        table(spark, [(1, "blarg ba blarg ko blarg"), (2, generate_text(1, 50))]), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        score_toxicity(table(spark, [(1, "idiot")]), model), "predicted"
    ) == [(0,)]


def test_label_model_recovers_accuracies_without_double_counting_duplicate_votes():
    rng = np.random.default_rng(4)
    size = 40_000
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.8, 0.7]
    is_toxic = rng.random(size) < 0.3
    votes = np.column_stack(
        [
            np.where(is_toxic == (rng.random(size) < accuracy), TOXIC, CLEAN)
            for accuracy in accuracies
        ]
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    patterns, counts = np.unique(
        votes[:, [0, 1, 2, 3, 4, 5, 5]], axis=0, return_counts=True
    )

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx([*accuracies, 0.7], abs=0.02)
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert (
        model.correlations[5, 6] == pytest.approx(1)
        and abs(model.correlations[0, 1]) < 0.05
    )
    expected = 0.3 * 0.7 / (0.3 * 0.7 + 0.7 * 0.3)
    double_counted = 0.3 * 0.7**2 / (0.3 * 0.7**2 + 0.7 * 0.3**2)
    assert (
        model.posterior(np.array([[*[ABSTAIN] * 5, TOXIC, TOXIC]]))[0]
        == pytest.approx(expected, abs=0.03)
        != double_counted
    )


def reference_posteriors(label_matrix, posteriors, parents):
    """Return the label model's posteriors after one expectation-maximisation (EM) step in pure Python."""

    def joint_probability(votes, responsibilities):
        probability = (sum(responsibilities) + 0.5) / (len(label_matrix) + 1)
        for i, parent in enumerate(parents):
            vote_matches = [other[i] == votes[i] for other in label_matrix]
            parent_matches = [
                parent >= 0 and other[parent] == votes[parent] for other in label_matrix
            ]
            estimate = (sum(vote_matches) + 1 / 3) / (len(label_matrix) + 1)
            for weights in (
                responsibilities,
                [
                    weight * is_match
                    for weight, is_match in zip(responsibilities, parent_matches)
                ],
            ):
                estimate = (sum(compress(weights, vote_matches)) + estimate) / (
                    sum(weights) + 1
                )
            probability *= estimate
        return probability

    joint_probs = {
        votes: (
            joint_probability(votes, posteriors),
            joint_probability(votes, [1 - p for p in posteriors]),
        )
        for votes in set(label_matrix)
    }
    return [
        joint_probs[votes][0] / sum(joint_probs[votes]) * (TOXIC in votes)
        for votes in label_matrix
    ]


def test_fitted_label_model_is_fixed_point_of_reference_em():
    rng, label_matrix = random.Random(3), []
    for is_toxic in (rng.random() < 0.3 for _ in range(600)):
        votes = rng.choices(
            [TOXIC, ABSTAIN, CLEAN], [8, 1, 1] if is_toxic else [1, 3, 12], k=4
        )
        label_matrix.append((*votes, votes[0]))
    votes, counts = np.unique(label_matrix, axis=0, return_counts=True)
    model = fit_label_model(votes, counts, np.full(len(votes), np.nan))
    posteriors = model.posterior(np.array(label_matrix)).tolist()
    assert model.parents[4] == 0
    assert posteriors == pytest.approx(
        reference_posteriors(label_matrix, posteriors, model.parents.tolist()), abs=1e-4
    )


def test_selects_all_predictive_terms_and_raises_above_limit(spark):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    texts_df = table(
        spark,
        [(" ".join(batch), 1.0) for batch in batched(words, 50)] * 2,
        "text string, toxic double",
    )
    assert (
        select_predictive_terms(texts_df, len(words), 0.5).to_pylist() == words
        and len(words) > 25_000
    )
    with pytest.raises(TooLargeError, match="telling terms"):
        select_predictive_terms(texts_df, len(words) - 1, 0.5)
