"""Regress each test score on the attitude topic scores using ordinary least squares."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wavetally.analysis.moments import Block, Moments, Rows, analyse_complete_forms
from wavetally.analysis.scores import topic_score
from wavetally.operators.cleaning import cleaned_answer
from wavetally.operators.forms import double_array_expr
from wavetally.operators.items import Item, Questionnaire, group_into_questionnaires
from wavetally.study import Study

INTERCEPT = "intercept"

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RegressionSpec(Block):
    """The model for one test in one wave. ``places`` indexes the topic scores, then the test score."""

    test: Item
    topics: Sequence[str]


def _get_topics_and_tests(
    questionnaire: Questionnaire,
) -> tuple[dict[str, list[Item]], list[Item]]:
    attitudes = questionnaire._replace(
        items=[item for item in questionnaire.items if item.is_scored]
    )
    return attitudes.topics(), [
        item for item in questionnaire.items if item.stat_type == "score100"
    ]


def fit_least_squares(moments: Moments) -> tuple[list[float], float | None] | None:
    """Regress the last column on the others and return the coefficients (intercept last) and R squared.

    Returns ``None`` if there is no unique solution. R squared is ``None`` if the outcome is constant.
    """
    scaled_variances = moments.spreads.astype(float)
    scales = np.sqrt(scaled_variances[:-1])
    if moments.n < len(scaled_variances) or not scales.all():
        return None
    scatter = moments.scatter.astype(float)
    correlations = scatter[:-1, :-1] / np.outer(scales, scales)
    if (np.linalg.eigvalsh(correlations) < _SINGULARITY_TOLERANCE).any():
        return None
    scatter_xy = scatter[:-1, -1] if scaled_variances[-1] else np.zeros_like(scales)
    slopes = np.linalg.solve(correlations, scatter_xy / scales) / scales
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [*slopes, intercept], (
        slopes @ scatter_xy / scaled_variances[-1] if scaled_variances[-1] else None
    )


def _fit_model(model: RegressionSpec, moments: Moments) -> Rows:
    outcome_index = len(model.topics)
    terms = [
        *(model.topics[i] for i in moments.present if i != outcome_index),
        INTERCEPT,
    ]
    has_outcome = outcome_index in moments.present
    fit = fit_least_squares(moments) if has_outcome else None
    coefficients, r_squared = fit or ([None] * len(terms), None)
    return [
        {
            "indicator_id": model.test.indicator_id,
            "survey_year": model.test.survey_year,
            "term": term,
            "coefficient": coefficient,
            "n_forms": moments.n if has_outcome else 0,
            "r_squared": r_squared,
        }
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]


def score_regression(study: Study) -> DataFrame:
    """Fit one linear model per test and wave in a single pass and return the coefficients."""

    def build_select_exprs(questionnaire: Questionnaire) -> list[str]:
        topics, tests = _get_topics_and_tests(questionnaire)
        columns = [*map(topic_score, topics.values()), *map(cleaned_answer, tests)]
        return [f"{double_array_expr(columns)} AS answers"]

    items = study.items(
        ["student"], lambda item: item.is_scored or item.stat_type == "score100"
    )
    models = []
    for questionnaire in group_into_questionnaires(items):
        topics, tests = _get_topics_and_tests(questionnaire)
        for test_index, test in enumerate(tests, len(topics)):
            models.append(
                RegressionSpec(
                    questionnaire.first_slot,
                    [*range(len(topics)), test_index],
                    test,
                    list(topics),
                )
            )
    schema = """indicator_id string, survey_year int, term string, coefficient double,
        n_forms bigint, r_squared double"""
    return analyse_complete_forms(
        study.select_forms(items, build_select_exprs), models, _fit_model, schema
    )
