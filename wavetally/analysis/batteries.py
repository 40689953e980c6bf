"""Item analysis: check whether a topic's rating items (its battery) measure a single construct.

The research team uses these results to flag items as reversed or misfit, and to split
topics into subscales. Each analysis uses only the forms that are complete for a battery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from wavetally.analysis.moments import Block, Moments, Rows, analyse_complete_forms
from wavetally.analysis.scores import get_scored_items
from wavetally.config import PEOPLE
from wavetally.operators.items import Item, group_into_questionnaires
from wavetally.study import Study

# An item is considered unrelated if its absolute item-rest correlation is at most this value.
UNRELATED_THRESHOLD = 0.1

# Purification drops items until all reach this item-rest correlation, or only two remain.
GOOD_FIT_THRESHOLD = 0.3
MIN_ITEMS = 2

_ITEM_KEY_SCHEMA = (
    "indicator_id string, survey_year int, topic_code string, respondent string"
)


@dataclass(frozen=True)
class Battery(Block):
    """The items for one topic, respondent type and wave, ordered by id."""

    items: Sequence[Item]


def group_into_batteries(items: Sequence[Item]) -> list[Battery]:
    """Group ``items`` by questionnaire and topic, skipping groups smaller than ``MIN_ITEMS``."""
    return [
        Battery(
            questionnaire.first_slot,
            [questionnaire.items.index(item) for item in topic_items],
            topic_items,
        )
        for questionnaire in group_into_questionnaires(items)
        for topic_items in questionnaire.topics().values()
        if len(topic_items) >= MIN_ITEMS
    ]


def get_rating_items(study: Study) -> list[Item]:
    """Return the visible Likert items for individual respondents, including misfit items."""
    return study.items(
        PEOPLE, lambda item: item.stat_type == "likert" and not item.is_hidden
    )


def item_key(item: Item) -> dict[str, object]:
    """Return the key columns that identify an item in a result row."""
    return {
        "indicator_id": item.indicator_id,
        "survey_year": item.survey_year,
        "topic_code": item.topic_code,
        "respondent": item.respondent,
    }


def _analyse_batteries(
    study: Study,
    items: Sequence[Item],
    analyse_fn: Callable[[list[Item], Moments], Rows],
    schema: str,
) -> DataFrame:
    def analyse_answered_items(battery: Battery, moments: Moments) -> Rows:
        answered_items = [battery.items[idx] for idx in moments.present]
        return (
            analyse_fn(answered_items, moments)
            if len(answered_items) >= MIN_ITEMS
            else []
        )

    forms = study.cleaned_forms(items)
    return analyse_complete_forms(
        forms, group_into_batteries(items), analyse_answered_items, schema
    )


def _classify_correlation(correlation: float | None) -> str | None:
    if correlation is None:
        return None
    if abs(correlation) <= UNRELATED_THRESHOLD:
        return "misfit"
    return "fits" if correlation > 0 else "reverse"


def _compute_item_rest(items: list[Item], moments: Moments) -> Rows:
    correlations = moments.rest_correlations([1] * len(items)).values()
    counts = {"n_items": len(items), "n_forms": moments.n}
    return [
        {
            **item_key(item),
            **counts,
            "item_rest_r": correlation,
            "verdict": _classify_correlation(correlation),
        }
        for item, correlation in zip(items, correlations, strict=True)
    ]


def item_rest_correlation(study: Study) -> DataFrame:
    """Compute and classify each item's correlation with the sum of the others, without reverse coding."""
    schema = f"{_ITEM_KEY_SCHEMA}, n_items int, n_forms bigint, item_rest_r double, verdict string"
    return _analyse_batteries(
        study, get_rating_items(study), _compute_item_rest, schema
    )


def _compute_cronbach_alpha(items: list[Item], moments: Moments) -> Rows:
    # A score is a linear function of the answer, so only its slope affects the variance.
    slopes = np.array(
        [
            (-1 if item.is_reversed else 1) / Fraction(item.scale_max - item.scale_min)
            for item in items
        ]
    )
    item_variance_sum = moments.spreads @ slopes**2
    total_variance = moments.spread_of_sum(slopes)
    n_items = len(items)
    alpha = (
        float(Fraction(n_items, n_items - 1) * (1 - item_variance_sum / total_variance))
        if total_variance
        else None
    )
    return [
        {**item_key(items[0]), "n_items": n_items, "n_forms": moments.n, "alpha": alpha}
    ]


def scale_reliability(study: Study) -> DataFrame:
    """Compute Cronbach's alpha for the item scores averaged into each published topic score."""
    schema = """topic_code string, respondent string, survey_year int,
        n_items int, n_forms bigint, alpha double"""
    return _analyse_batteries(
        study, get_scored_items(study), _compute_cronbach_alpha, schema
    )


def _purify_scale(items: list[Item], moments: Moments) -> Rows:
    signs = [-1 if item.is_reversed else 1 for item in items]
    rows = [item_key(item) for item in items]
    for iteration in count(1):
        correlations = moments.rest_correlations(signs)
        for idx, corr in correlations.items():
            rows[idx]["item_rest_r"] = corr
        min_corr, worst_idx = min(
            (-np.inf if corr is None else corr, idx)
            for idx, corr in correlations.items()
        )
        if min_corr >= GOOD_FIT_THRESHOLD or len(correlations) <= MIN_ITEMS:
            break
        rows[worst_idx]["dropped_round"] = iteration
        signs[worst_idx] = 0
    return rows


def scale_purification(study: Study) -> DataFrame:
    """Suggest misfit items by iteratively dropping the item with the lowest item-rest correlation.

    Stops when all remaining items reach ``GOOD_FIT_THRESHOLD`` or only ``MIN_ITEMS`` remain.
    Every iteration reuses the same sums of cross-products, so the forms are scanned only once.
    """
    schema = f"{_ITEM_KEY_SCHEMA}, dropped_round int, item_rest_r double"
    return _analyse_batteries(study, get_rating_items(study), _purify_scale, schema)


def _compute_first_component(items: list[Item], moments: Moments) -> Rows:
    rows = [{**item_key(item), "n_forms": moments.n} for item in items]
    deviations = np.sqrt(moments.spreads.astype(float))
    if not deviations.all():
        return rows
    correlations = moments.scatter.astype(float) / np.outer(deviations, deviations)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    loadings = eigenvectors[:, -1] * np.sqrt(eigenvalues[-1])
    loadings *= np.sign(loadings[~np.isclose(loadings, 0, atol=1e-12)][0])
    return [
        {**row, "loading": loading, "explained_share": eigenvalues[-1] / len(items)}
        for row, loading in zip(rows, loadings, strict=True)
    ]


def topic_factor_loadings(study: Study) -> DataFrame:
    """Compute item loadings and the explained variance ratio of each battery's first principal component."""
    schema = (
        f"{_ITEM_KEY_SCHEMA}, n_forms bigint, loading double, explained_share double"
    )
    return _analyse_batteries(
        study, get_rating_items(study), _compute_first_component, schema
    )
