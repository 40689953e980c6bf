"""Test the tiny study's catalog, data cleaning and statistics against hand-calculated values."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows
from wavetally.analysis import linking, quality, scores, screening
from wavetally.analysis.panel import SchoolPanel
from wavetally.plans.microdata import read_microdata


@pytest.fixture(scope="module")
def catalog(tiny_delivery):
    rows = tiny_delivery.read("dim_indicator").collect()
    return lambda *columns: {
        row.indicator_id: tuple(row[column] for column in columns) for row in rows
    }


def test_indicator_topics_types_and_comparability(catalog):
    assert catalog(
        "topic_code", "stat_type", "comparable", "display_scope", "include_topic_mean"
    ) == {
        "JOY_01": ("T1", "likert", "Y", "series", "Y"),
        "JOY_02": ("T1", "likert", "conditional", "series", "Y"),
        "JOY_03": ("T1B", "likert", "Y", "series", "Y"),
        "JOY_04": ("T1", "likert", "Y", "series", "N"),
        "JOY_05": ("T1", "excluded", "N", "hidden", "N"),
        "JOY_06": ("T1", "likert", "N", "hidden", "N"),
        "NEW_01": ("T2", "likert", "N", "single_year", "Y"),
        "CLUB": ("T2", "binary", "Y", "series", "N"),
        "FEES": ("T2", "continuous", "conditional", "series", "N"),
        "TEST": ("T3", "score100", "Y", "series", "N"),
        "FIGHTS": ("T3", "school_rate", "conditional", "series", "N"),
    }


def test_scales_span_both_waves_and_use_latest_labels(catalog):
    scales = catalog(
        "scale_min", "scale_max", "scale_min_label", "scale_max_label", "positive_code"
    )
    assert scales["JOY_01"] == (1, 5, "not at all", "always", None)
    assert scales["JOY_05"] == (1, 7, "step 1", "step 7", None)
    assert scales["CLUB"] == (1, 2, "yes", "no", 1)
    assert scales["TEST"] == (0, 100, None, None, None)


def test_indicator_names_reverse_coding_and_data_issues(catalog):
    metadata = catalog("indicator_name", "reverse_item", "reverse_scope", "data_issue")
    assert metadata["JOY_02"] == ("Joy - is bored", "Y", "construct_mean", None)
    assert metadata["JOY_04"] == ("Joy - stray", "misfit", "none", None)
    assert metadata["JOY_06"] == ("Joy - faulty", "N", "none", "Miscoded")
    assert metadata["FEES"] == ("Other", "N", "none", "Blank or 0")
    assert (metadata["TEST"][0], metadata["FIGHTS"][0]) == ("The test", "About fights")


def test_out_of_range_values_are_nulled_without_dropping_rows(tiny_delivery):
    micro_df = read_microdata(tiny_delivery).where(
        "survey_year = 2021 AND indicator_id IN ('FEES', 'TEST')"
    )
    assert collect_sorted_rows(micro_df, "indicator_id", "respondent_id", "value") == [
        *(("FEES", "1", 0), ("FEES", "1", 0), ("FEES", "2", None), ("FEES", "3", 70)),
        *(
            ("TEST", "1", 0),
            ("TEST", "2", 100),
            ("TEST", "3", None),
            ("TEST", "4", None),
        ),
    ]


def test_region_and_enrollment_come_from_same_wave(tiny_delivery):
    columns = ("survey_year", "school_id", "region_code", "enrollment_denominator")
    assert collect_sorted_rows(read_microdata(tiny_delivery, "school"), *columns) == [
        *((2021, 1, 1, 60), (2021, 2, 2, 240)),
        *((2025, 1, 2, 120), (2025, 2, 2, None), (2025, 3, None, None)),
    ]


def test_percentages_overall_and_by_region(tiny_delivery):
    joy_df = tiny_delivery.read("fact_indicator_wave").where(
        "indicator_id = 'JOY_02' AND survey_year = 2021"
    )
    stats = collect_sorted_rows(
        joy_df, "region_code", "scaled_100", "construct_scaled_100", "top2_pct"
    )
    assert stats == [(0, 62.5, 37.5, 50), (1, 87.5, 12.5, 100), (2, 37.5, 62.5, 0)]
    club_df = tiny_delivery.read("fact_indicator_dist").where(
        "indicator_id = 'CLUB' AND survey_year = 2021"
    )
    assert collect_sorted_rows(club_df, "code", "n_valid", "pct", "option_label") == [
        (1, 1, 33.33, "yes"),
        (2, 2, 66.67, "no"),
    ]


def test_topics_average_rounded_items_and_use_worst_comparability(tiny_delivery):
    columns = (
        "topic_code",
        "survey_year",
        "n_indicators",
        "mean_scaled_100",
        "mean_n_valid",
        "comparable",
    )
    assert collect_sorted_rows(tiny_delivery.read("fact_topic_wave"), *columns) == [
        ("T1", 2021, 2, 43.75, 4, "conditional"),
        ("T1", 2025, 2, 67.71, 4, "conditional"),
        ("T1B", 2021, 1, 50, 4, "Y"),
        ("T1B", 2025, 1, 25, 3, "Y"),
        ("T2", 2025, 1, 25, 3, "N"),
    ]
    headlines = collect_sorted_rows(
        tiny_delivery.read("fact_headline"),
        "abs_delta_rank",
        "topic_code",
        "delta",
        "delta_pct",
    )
    assert headlines == [(1, "T1B", -25, -50), (2, "T1", 23.96, 54.77)]


def test_school_changes_and_variance_between_schools(tiny_study):
    changes_df = SchoolPanel(tiny_study).school_changes().where("topic_code = 'T1'")
    score_changes = collect_sorted_rows(
        changes_df, "school_id", "prev_score", "curr_score", "delta"
    )
    assert score_changes == [(1, 12.5, 43.75, 31.25), (2, 75, 100, 25)]
    # The form scores are 0 and 25 in one school, and 75 twice in the other.
    variance_df = scores.school_variance_share(
        scores.respondent_topic_scores(tiny_study)
    )
    (actual,) = collect_sorted_rows(
        variance_df.where("topic_code = 'T1' AND survey_year = 2021"),
        "icc",
        "design_effect",
    )
    assert actual == pytest.approx((12 / 13, 25 / 13))


def test_small_cell_check_uses_base_count_of_each_statistic(
    tiny_study, tiny_delivery, monkeypatch
):
    monkeypatch.setattr(quality, "MIN_ANSWERS", 2)
    cells_df = quality.small_cells(
        read_microdata(tiny_delivery), tiny_study.catalog.indicators
    )
    assert cells_df.count() == tiny_delivery.read("fact_indicator_wave").count()
    overall_df = cells_df.where(
        "region_code = 0 AND indicator_id IN ('FEES', 'FIGHTS')"
    )
    assert collect_sorted_rows(
        overall_df, "indicator_id", "survey_year", "n_valid", "n_base", "problem"
    ) == [
        ("FEES", 2021, 3, 1, "few_answers"),
        ("FEES", 2025, 0, 0, "no_answers"),
        ("FIGHTS", 2021, 2, 2, "few_schools"),
        ("FIGHTS", 2025, 3, 1, "few_answers"),
    ]


def test_linking_includes_rescaled_item_and_excludes_miscoded_item(tiny_study):
    linked_df = linking.item_response_linking(tiny_study).where(
        "survey_year = 2025 AND indicator_id > 'JOY_04'"
    )
    ((indicator_id, role, difficulty),) = collect_sorted_rows(
        linked_df, "indicator_id", "role", "difficulty"
    )
    assert (indicator_id, role) == (
        "JOY_05",
        "changed_options",
    ) and difficulty is not None


def test_screening_assigns_first_matching_verdict(tiny_study):
    screened_df = screening.screen_forms(
        screening.read_raw_forms(tiny_study), straight_run=5
    )
    assert collect_sorted_rows(
        screened_df.where("respondent = 'student'").drop("respondent", "survey_year")
    ) == [
        (1, 4, 0, 1, 100 / 150, "ok"),
        (2, 4, 0, 1, 200 / 150, "ok"),
        (3, 4, 0, 1, 2, "ok"),
        (4, 3, 1, 2, 20 / 150, "rushed"),
        (5, 5, 0, 5, None, "straight_lined"),
        (6, 5, 0, 2, None, "ok"),
        (7, 5, 0, 2, 1, "ok"),
        (8, 1, 4, 1, 1, "broken_off"),
    ]
    assert collect_sorted_rows(
        screened_df.where("verdict = 'copy'"), "respondent", "case_no"
    ) == [("parent", 2)]
