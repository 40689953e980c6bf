"""Link the latest two waves of each topic onto a common latent scale, even if its items changed.

Each wave is calibrated separately with a graded response model (Samejima, 1969, normal ogive).
Estimation uses the item crosstabs: thresholds from the marginals, polychoric correlations, and a
single common factor (Olsson, 1979; Takane and de Leeuw, 1987). The crosstabs are computed in one
pass over the forms, and incomplete forms still contribute their answered items.

The waves are then linked through anchor items, which appear in both waves with the same options.
The earlier wave is the reference, with mean 0 and standard deviation 1. An item inconsistent with
the other anchors shows differential item functioning, so it is flagged and excluded from the link.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from wavetally.analysis.batteries import (
    MIN_ITEMS,
    Battery,
    group_into_batteries,
    item_key,
)
from wavetally.analysis.moments import Rows, analyse_blocks
from wavetally.config import PEOPLE
from wavetally.frames import with_columns
from wavetally.operators.items import Item
from wavetally.study import Study

# Items with a lower loading carry too little information about the trait to serve as anchors.
MIN_ANCHOR_LOADING = 0.3

# Drift is flagged only if it exceeds both thresholds: one in standard deviations of the item's
# response, one in standard errors. With too few anchors, the drifting item cannot be identified.
MIN_DRIFT = 0.2
DRIFT_STANDARD_ERRORS = 3
MIN_ANCHORS_TO_COMPARE = 3

_MAX_LOADING = 0.98
_FACTOR_ITERATIONS = 200
_ANGLES = np.linspace(-1.45, 1.45, 1161)

_CALIBRATION_SCHEMA = """topic_code string, respondent string, indicator_id string, survey_year int,
    codes array<double>, n_answers bigint, loading double, cuts array<double>"""


def _estimate_thresholds(counts: np.ndarray) -> np.ndarray:
    """Estimate normal thresholds between ordered options; NaN where all answers lie on one side."""
    cumulative_probs = np.cumsum(counts)[:-1] / counts.sum()
    return np.array(
        [NormalDist().inv_cdf(p) if 0 < p < 1 else np.nan for p in cumulative_probs]
    )


def polychoric(crosstab: np.ndarray) -> float:
    """Estimate the polychoric correlation of a crosstab by maximum likelihood."""
    crosstab = crosstab[crosstab.any(axis=1)][:, crosstab.any(axis=0)]
    if min(crosstab.shape) < 2:
        return 0.0
    row_totals = crosstab.sum(axis=1)
    col_totals = crosstab.sum(axis=0)
    h = _estimate_thresholds(row_totals)[:, None]
    k = _estimate_thresholds(col_totals)[None, :]
    # The joint CDF equals its value under independence plus an integral over the arcsine of the
    # correlation (Sheppard, 1900), so one cumulative sum evaluates it across the whole grid.
    midpoints = ((_ANGLES[1:] + _ANGLES[:-1]) / 2)[:, None, None]
    density = np.exp(
        -(h**2 - 2 * h * k * np.sin(midpoints) + k**2) / (2 * np.cos(midpoints) ** 2)
    )
    increments = (
        np.pad(density, ((1, 0), (1, 1), (1, 1)))
        * (_ANGLES[1] - _ANGLES[0])
        / (2 * np.pi)
    )
    integral = np.cumsum(increments, axis=0)
    integral -= integral[len(_ANGLES) // 2]
    cell_probs = np.outer(row_totals, col_totals) / crosstab.sum() ** 2 + np.diff(
        np.diff(integral, axis=1), axis=2
    )
    log_likelihood = (crosstab * np.log(np.maximum(cell_probs, 1e-12))).sum(axis=(1, 2))
    return float(np.sin(_ANGLES[log_likelihood.argmax()]))


def fit_common_factor(correlations: np.ndarray) -> np.ndarray:
    """Estimate single-factor loadings by iterated principal axis factoring."""
    reduced = correlations.copy()
    for _ in range(_FACTOR_ITERATIONS):
        eigenvalues, eigenvectors = np.linalg.eigh(reduced)
        loadings = eigenvectors[:, -1] * np.sqrt(max(eigenvalues[-1], 0))
        loadings = np.clip(loadings, -_MAX_LOADING, _MAX_LOADING)
        np.fill_diagonal(reduced, loadings**2)
    return loadings


def _compute_crosstabs(battery: Battery, answers: np.ndarray) -> tuple[str, np.ndarray]:
    encoded_items = [
        answers[:, [i]] == np.array(item.codes) for i, item in enumerate(battery.items)
    ]
    one_hot = np.hstack(encoded_items).astype(float)
    return "options", one_hot.T @ one_hot


def _fit_battery(battery: Battery, matrices: Mapping[str, np.ndarray]) -> Rows:
    crosstabs = matrices["options"]
    counts = crosstabs.diagonal()
    ends = np.cumsum([len(item.codes) for item in battery.items])
    spans = [
        (item, slice(end - len(item.codes), end))
        for item, end in zip(battery.items, ends, strict=True)
    ]
    nonconstant_items = [
        (item, span) for item, span in spans if np.count_nonzero(counts[span]) > 1
    ]
    if len(nonconstant_items) < MIN_ITEMS:
        return []
    correlations = np.zeros((len(nonconstant_items),) * 2)
    for (i, (_, row_span)), (j, (_, col_span)) in combinations(
        enumerate(nonconstant_items), 2
    ):
        correlations[i, j] = correlations[j, i] = polychoric(
            crosstabs[row_span, col_span]
        )
    loadings = fit_common_factor(correlations)
    if loadings @ [-1 if item.is_reversed else 1 for item, _ in nonconstant_items] < 0:
        loadings = -loadings
    return [
        {
            **item_key(item),
            "codes": item.codes,
            "n_answers": int(counts[span].sum()),
            "loading": loading,
            "cuts": _estimate_thresholds(counts[span]),
        }
        for (item, span), loading in zip(nonconstant_items, loadings, strict=True)
    ]


def calibrate(forms: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Estimate each item's ``loading`` and ``cuts`` from cleaned forms, standardised within its wave."""
    return analyse_blocks(
        forms,
        group_into_batteries(items),
        _compute_crosstabs,
        _fit_battery,
        _CALIBRATION_SCHEMA,
    )


def _array_mean(array_expr: str) -> str:
    non_nan = f"filter({array_expr}, number -> NOT isnan(number))"
    return f"try_divide(aggregate({non_nan}, 0D, (total, number) -> total + number), size({non_nan}))"


def _compare_waves(calibrated: DataFrame, years: Sequence[int]) -> DataFrame:
    """Add each item's ``before`` and ``after`` calibrations, threshold shift (``lift``) and ``role``.

    Slopes and thresholds are scaled by the item's residual standard deviation, which is the same in
    both waves. ``lift`` is the mean decrease in the thresholds. For a stable item, it equals the
    slope times the increase in the latent mean.
    """
    residual_sd = "sqrt(1 - loading * loading)"
    scaled = with_columns(
        calibrated,
        slope=f"loading / {residual_sd}",
        cuts=f"transform(cuts, cut -> cut / {residual_sd})",
    )
    item_params = "struct(loading, slope, n_answers, codes, cuts)"
    paired = with_columns(
        scaled,
        **{
            period: f"max(if(survey_year = {year}, {item_params}, NULL)) OVER (PARTITION BY indicator_id)"
            for period, year in zip(("before", "after"), years, strict=True)
        },
    )
    threshold_shift = _array_mean(
        "zip_with(before.cuts, after.cuts, (old, new) -> old - new)"
    )
    return with_columns(
        paired,
        lift=threshold_shift,
        role=f"""CASE
            WHEN before IS NULL OR after IS NULL THEN 'one_wave'
            WHEN before.codes != after.codes THEN 'changed_options'
            WHEN least(abs(before.loading), abs(after.loading)) < {MIN_ANCHOR_LOADING}
                OR before.loading * after.loading < 0 OR {threshold_shift} IS NULL THEN 'weak'
            ELSE 'anchor'
        END""",
    )


def link_waves(calibrated: DataFrame, years: Sequence[int]) -> DataFrame:
    """Transform the calibrations of two years onto the earlier year's scale."""
    topic_window = "OVER (PARTITION BY topic_code, respondent)"

    def aggregate_anchors(agg_func: str, expr: str) -> str:
        return f"{agg_func}(if(role = 'anchor', {expr}, NULL)) {topic_window}"

    def drift_expr(mean_shift: str) -> str:
        return (
            f"(lift - before.slope * {mean_shift}) * sqrt(1 - pow(before.loading, 2))"
        )

    # Screen against the median, which is robust to outliers and so does not mask a drifting item.
    standard_error = "sqrt(1 / before.n_answers + 1 / after.n_answers)"
    screened = with_columns(
        _compare_waves(calibrated, years),
        role=f"""if(
            role = 'anchor' AND {aggregate_anchors('count', '1')} >= {MIN_ANCHORS_TO_COMPARE}
            AND abs({drift_expr(aggregate_anchors('median', 'lift / before.slope'))})
                > greatest({MIN_DRIFT}D, {DRIFT_STANDARD_ERRORS} * {standard_error}),
            'drifting', role)""",
    )
    information = aggregate_anchors("sum", "pow(before.slope, 2)")
    linked = with_columns(
        screened,
        n_anchors=f"int({aggregate_anchors('count', '1')} / 2)",
        rise=f"{aggregate_anchors('sum', 'before.slope * lift')} / {information}",
        stretch=f"exp({aggregate_anchors('avg', 'ln(after.slope / before.slope)')})",
    )
    with_latent_scale = with_columns(
        linked,
        latent_mean=f"if(survey_year = {years[0]}, 0D, rise)",
        latent_sd=f"if(survey_year = {years[0]}, 1D, stretch)",
    )
    return with_latent_scale.selectExpr(
        *(
            "topic_code",
            "respondent",
            "indicator_id",
            "survey_year",
            "n_answers",
            "role",
        ),
        "slope / latent_sd AS discrimination",
        f"latent_mean + latent_sd * try_divide({_array_mean('cuts')}, slope) AS difficulty",
        f"if(before.codes = after.codes, {drift_expr('rise')}, NULL) AS drift",
        "role = 'drifting' AS flagged",
        *("n_anchors", "latent_mean", "latent_sd"),
    )


def item_response_linking(study: Study) -> DataFrame:
    """Return one row per item and wave, with parameters on the topic's common scale.

    Uses every labelled ordinal item that is not marked as faulty. This includes hidden items, whose
    options changed or which appear in only one wave.

    ``role`` is ``anchor``, ``drifting`` (which sets ``flagged``), ``weak``, ``changed_options`` or
    ``one_wave``. ``drift`` is the increase in the item's response in the later wave that the trait
    does not explain. ``latent_mean`` and ``latent_sd`` describe the wave. If a topic has no
    anchors, they and the item parameters are null for the later wave.
    """
    years = study.years[-2:]
    ordinal_items = study.items(
        PEOPLE, lambda item: item.is_ordered and not item.is_faulty
    )
    items = [item for item in ordinal_items if item.codes and item.survey_year in years]
    return link_waves(calibrate(study.cleaned_forms(items), items), years)
