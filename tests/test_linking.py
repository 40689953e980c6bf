"""Tests that item response theory (IRT) linking recovers the true parameters from simulated answers."""

from __future__ import annotations

import numpy as np
import pytest

from wavetally.analysis import linking
from wavetally.operators.items import Item, group_into_questionnaires
from wavetally.queries.research import item_response_linking
from wavetally.sources.small import create_small_dataframe

YEARS = [2021, 2025]
TRAIT_DISTRIBUTIONS = {2021: (0.0, 1.0), 2025: (0.4, 1.2)}
THRESHOLDS = (-1.5, -0.5, 0.5, 1.5)

# Item name -> (slope, first-wave thresholds, second-wave thresholds).
TRUE_ITEM_PARAMS = {
    "stable_1": (1.0, THRESHOLDS, THRESHOLDS),
    "stable_2": (1.4, THRESHOLDS, THRESHOLDS),
    "stable_3": (0.8, (-1.0, 0.0, 0.3, 2.0), (-1.0, 0.0, 0.3, 2.0)),
    "turned": (-1.1, THRESHOLDS, THRESHOLDS),
    "easier": (1.0, THRESHOLDS, tuple(threshold - 0.7 for threshold in THRESHOLDS)),
    "shortened": (1.2, THRESHOLDS, (-0.5, 0.5)),
    "noise": (0.0, THRESHOLDS, THRESHOLDS),
    "added": (0.9, None, (0.0, 0.9, 1.8)),
}


@pytest.fixture(scope="module")
def linked(spark):
    rng = np.random.default_rng(8)
    item_thresholds = {
        (name, year): thresholds
        for name, (_, *thresholds_by_wave) in TRUE_ITEM_PARAMS.items()
        for year, thresholds in zip(YEARS, thresholds_by_wave, strict=True)
        if thresholds
    }
    items = [
        Item(
            "student",
            year,
            name,
            name,
            "likert",
            "T",
            codes=np.arange(len(thresholds) + 1.0).tolist(),
        )
        for (name, year), thresholds in sorted(
            item_thresholds.items(), key=lambda entry: entry[0][::-1]
        )
    ]
    forms = []
    for questionnaire in group_into_questionnaires(items):
        trait = rng.normal(*TRAIT_DISTRIBUTIONS[questionnaire.survey_year], 20_000)
        columns = []
        for item in questionnaire.items:
            response = TRUE_ITEM_PARAMS[item.indicator_id][0] * trait + rng.normal(
                size=len(trait)
            )
            columns.append(
                np.digitize(
                    response, item_thresholds[item.indicator_id, item.survey_year]
                )
            )
        answers = np.column_stack(columns).astype(object)
        answers[rng.random(answers.shape) < 0.1] = None
        forms += [
            {"first_slot": questionnaire.first_slot, "answers": row}
            for row in answers.tolist()
        ]
    calibrated = linking.calibrate(
        create_small_dataframe(spark, forms, "first_slot int, answers array<double>"),
        items,
    )
    return (
        linking.link_waves(calibrated, YEARS)
        .toPandas()
        .set_index(["survey_year", "indicator_id"])
    )


def test_assigns_expected_role_to_each_item(linked):
    second_wave = linked.loc[2025]
    assert second_wave.role.to_dict() == {
        **dict.fromkeys(["stable_1", "stable_2", "stable_3", "turned"], "anchor"),
        **{
            "easier": "drifting",
            "shortened": "changed_options",
            "noise": "weak",
            "added": "one_wave",
        },
    }
    assert list(second_wave.index[second_wave.flagged]) == ["easier"]
    assert second_wave.drift["easier"] == pytest.approx(0.7 / np.sqrt(2), abs=0.05)


def test_recovers_latent_trait_despite_item_drift(linked):
    for year, expected in TRAIT_DISTRIBUTIONS.items():
        wave = linked.loc[year].iloc[0]
        assert (wave.latent_mean, wave.latent_sd) == pytest.approx(expected, abs=0.04)


def test_changed_and_new_items_are_linked_to_common_scale(linked):
    for name in ("shortened", "added", "turned"):
        slope, _, thresholds = TRUE_ITEM_PARAMS[name]
        row = linked.loc[2025, name]
        assert (row.discrimination, row.difficulty) == pytest.approx(
            (slope, np.mean(thresholds) / slope), abs=0.07
        )


def test_excludes_constant_unanswered_and_unlabelled_items(spark, odd_folder):
    result_pdf = item_response_linking(spark, odd_folder).toPandas()
    assert not {"T_FLAT", "T_VOID", "S_BARE_RAW"} & set(result_pdf.indicator_id)
    assert set(result_pdf.query("indicator_id == 'S_JOY_05'").role) == {
        "changed_options"
    }
    assert np.isfinite(
        result_pdf.query("role == 'anchor'")[["discrimination", "difficulty"]]
    ).all(axis=None)
