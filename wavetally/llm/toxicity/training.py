"""Train a toxicity classifier using weak supervision and score documents with it.

1. Learn lexicon voters from any available labels and add them to the hand-written voters.
2. Apply every voter to every document and fit the label model to the vote pattern counts.
3. Train a linear classifier on the label model's posteriors, so it also learns terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.frames import unique_column_name
from wavetally.llm.batches import map_batches, map_rows, iter_column_slices
from wavetally.llm.columns import broadcast_if_small, text_or_empty
from wavetally.llm.storage import RollingCheckpoint
from wavetally.llm.toxicity.classifier import (
    FEATURES_TYPE,
    LinearClassifier,
    extract_features,
)
from wavetally.llm.toxicity.label_model import LabelModel, fit_label_model
from wavetally.llm.toxicity.terms import (
    ToxicityScorer,
    TokenizedTexts,
    select_predictive_terms,
)
from wavetally.llm.toxicity.voters import SEED_VOTERS, Voter, induce_voters
from wavetally.sources.scratch import pin
from wavetally.sources.small import collect_as_arrow, create_small_dataframe

THRESHOLD = 0.5

# Only a few of the possible vote combinations occur in practice. Exceeding this limit raises an error.
MAX_VOTE_PATTERNS = 1_000_000

_TRAINING_ROW_SCHEMA = pa.schema(
    {"draw": pa.float64(), "toxic": pa.float64(), "features": FEATURES_TYPE}
)


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model and the classifier used for scoring."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, from 0 to 1. Null is treated as an empty string."""
        valid_text = F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))
        return map_batches(valid_text, self.classifier.score, pa.float64())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Sequence[Voter] = SEED_VOTERS,
    max_terms: int = 5_000_000,
    max_training_rows: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on ``documents`` (doc_id, text) and optional ``labels`` (doc_id, toxic: 0 or 1).

    Features are derived from the text only. The lexicons and the classifier each consider every qualifying
    term, without truncation: ``max_terms`` is only a memory guard, and exceeding it raises ``TooLargeError``.
    The classifier is fitted to a hash-based sample of at most ``max_training_rows`` distinct texts. The
    lexicons use all labelled documents, and the label model uses all documents.

    The classifier only learns terms found in these documents. Out-of-vocabulary abuse scores as clean,
    even if a voter would match it, so train on the corpus you intend to score.

    Null labels and labels with no matching document are ignored, and documents without an id are unlabelled.
    Duplicate labels are averaged. If the corpus is empty or entirely clean, every text scores below the threshold.
    """
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    if labels is None:
        labels = create_small_dataframe(
            documents.sparkSession, [], "doc_id bigint, toxic int"
        )
    avg_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("double")).alias("toxic")
    )
    valid_labels = broadcast_if_small(pin(avg_labels.dropna()))
    with RollingCheckpoint() as checkpoint:
        voters = (
            *voters,
            *induce_voters(
                checkpoint.advance(texts.join(valid_labels, "doc_id")), max_terms
            ),
        )

    label_model, n_documents = _fit_label_model_on_texts(texts, valid_labels, voters)
    scorer = partial(_compute_posteriors, voters, label_model)

    # The key is uniform from 0 to 1. Filtering on it first avoids sending most of a large corpus to Python.
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    sampled = texts.where(sample_key <= max_training_rows / max(n_documents, 1)).select(
        sample_key.alias("draw"), "text"
    )
    vocabulary = select_predictive_terms(
        sampled.select("text"), max_terms, THRESHOLD, scorer
    )
    rows = map_rows(
        sampled, partial(_build_training_rows, scorer, vocabulary), _TRAINING_ROW_SCHEMA
    ).distinct()
    training_set = collect_as_arrow(
        rows.orderBy("draw").limit(max_training_rows),
        "training rows",
        max_training_rows,
    )
    features = training_set["features"].combine_chunks()
    targets = training_set["toxic"].to_numpy()
    return ToxicityModel(
        voters, label_model, LinearClassifier.fit(vocabulary, features, targets)
    )


def _fit_label_model_on_texts(
    texts: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, int]:
    """Fit the label model to the vote pattern counts of all texts. Return the model and the number of texts."""

    def compute_vote_patterns(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in _build_vote_matrix(voters, TokenizedTexts(batch))
            ],
            pa.binary(),
        )

    doc_votes = texts.select(
        "doc_id",
        map_batches(F.col("text"), compute_vote_patterns, pa.binary()).alias("votes"),
    )
    pattern_counts = (
        doc_votes.join(labels, "doc_id", "left").groupBy("votes", "toxic").count()
    )
    patterns = collect_as_arrow(pattern_counts, "vote patterns", MAX_VOTE_PATTERNS)
    patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes = np.frombuffer(b"".join(patterns["votes"].to_pylist()), np.int8).reshape(
        -1, len(voters)
    )
    counts = patterns["count"].to_numpy()
    return fit_label_model(votes, counts, patterns["toxic"].to_numpy()), int(
        counts.sum()
    )


def _build_vote_matrix(voters: Sequence[Voter], texts: TokenizedTexts) -> np.ndarray:
    return np.column_stack([voter.vote(texts) for voter in voters]).astype(np.int8)


def _compute_posteriors(
    voters: Sequence[Voter], label_model: LabelModel, texts: TokenizedTexts
) -> np.ndarray:
    return label_model.posterior(_build_vote_matrix(voters, texts))


def _build_training_rows(
    judge: ToxicityScorer, vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_column_slices(batch["text"]):
            texts = TokenizedTexts(batch["text"][row_slice])
            columns = [
                batch["draw"][row_slice],
                judge(texts),
                extract_features(vocabulary, texts),
            ]
            yield pa.record_batch(columns, _TRAINING_ROW_SCHEMA)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` column for the full ``text`` and a ``predicted`` column (1 if score >= threshold, else 0).

    Existing columns with these names are overwritten. Texts may be any length, and null is treated as empty.
    Ids are ignored, so duplicate rows get the same score. Empty input returns an empty DataFrame.
    """
    scored = documents.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    score_col = unique_column_name("score", documents)
    return (
        documents.withColumn(score_col, model.score(F.col("text")))
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
