"""Test scale and positive-code overrides against hand-computed results for the tiny study."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows
from wavetally import ScaleOverrides, Study, current_release
from wavetally.cli import SUCCESS, main


@pytest.fixture(scope="module")
def overridden(spark, tiny_folder, tmp_path_factory):
    output_folder = str(tmp_path_factory.mktemp("overridden"))
    off_scale_args = [
        f"--off-scale={spec}"
        for spec in ("JOY_01=5", "JOY_01=1", "FEES=70", "FIGHTS=9", "UNKNOWN=1")
    ]
    positive_code_args = [
        f"--positive-code={spec}" for spec in ("CLUB=2", "JOY_03=1", "UNKNOWN=1")
    ]
    assert (
        main(
            ["build", tiny_folder, output_folder, *off_scale_args, *positive_code_args]
        )
        == SUCCESS
    )
    return current_release(spark, output_folder)


def test_catalog_reflects_scale_overrides(overridden):
    indicators_df = overridden.read("dim_indicator").where(
        "indicator_id IN ('CLUB', 'JOY_01', 'JOY_03', 'JOY_04')"
    )
    endpoint_columns = ("scale_min", "scale_max", "scale_min_label", "scale_max_label")
    assert collect_sorted_rows(
        indicators_df, "indicator_id", *endpoint_columns, "positive_code"
    ) == [
        ("CLUB", 1, 2, "yes", "no", 2),
        ("JOY_01", 2, 4, "seldom", "often", None),
        ("JOY_03", 1, 5, "never", "always", None),
        ("JOY_04", 1, 5, "not at all", "always", None),
    ]
    labels_df = overridden.read("dim_value_label").where("indicator_id = 'JOY_01'")
    assert collect_sorted_rows(labels_df, "survey_year", "code") == [
        (year, code) for year in (2021, 2025) for code in (2, 3, 4)
    ]


def test_cleaned_forms_apply_overrides_and_empty_overrides_are_noop(tiny_study):
    study = Study(
        tiny_study.sources, overrides=ScaleOverrides(off_scale={"FEES": [70]})
    )
    forms_df = study.cleaned_forms(study.items(["parent"]))
    assert [
        answer for _, (answer,) in collect_sorted_rows(forms_df, "case_no", "answers")
    ] == [0, 0, None, None, None]
    assert (
        Study(tiny_study.sources, overrides=ScaleOverrides({"JOY_01": []}, {})).items()
        == tiny_study.items()
    )
