"""Tests for answer cleaning, merging duplicate school forms, and consistency between microdata and its tally."""

from __future__ import annotations

from itertools import permutations

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from wavetally.config import PEOPLE
from wavetally.operators.forms import pack_forms
from wavetally.operators.items import Item, attach_items, group_into_questionnaires
from wavetally.operators.micro import microdata, consolidate_tally, tally_microdata
from wavetally.operators.schools import (
    CONFLICT,
    MERGED,
    merge_duplicate_forms,
    conflict_counts,
)
from wavetally.sources.small import create_small_dataframe


def make_packed_forms(spark, items, rows):
    records = [
        {"case_no": case_no, "stuid": case_no, "schid": school_id, "q": q, "r": r}
        for case_no, (school_id, q, r) in enumerate(rows)
    ]
    wide_df = create_small_dataframe(
        spark, records, "case_no bigint, stuid bigint, schid bigint, q double, r double"
    )
    return pack_forms(spark, lambda *_: wide_df, group_into_questionnaires(items))


def test_unselected_checkbox_becomes_zero_and_unknown_code_becomes_null(spark):
    items = [Item("parent", 2021, "TICK", "q", "binary", codes=[1.0], fill_zero=True)]
    forms_df = make_packed_forms(
        spark, items, [(1, answer, None) for answer in (1, None, float("nan"), 7)]
    )
    cleaned_df = microdata(forms_df, items, "case_no")
    assert [
        value for _, value in collect_sorted_rows(cleaned_df, "case_no", "value")
    ] == [1, 0, 0, None]
    assert set(collect_sorted_rows(cleaned_df, "missing_fix")) == {
        ("unselected_to_zero",)
    }


def test_filter_question_nulls_answers_outside_response_base(spark):
    items = [
        Item(
            "parent",
            2021,
            "USE",
            "q",
            "likert",
            gate_var="r",
            gate_value=1.0,
            gate_text="1",
        )
    ]
    cleaned_df = microdata(
        make_packed_forms(spark, items, [(1, 4, 1), (1, 4, 2), (1, 4, None)]),
        items,
        "case_no",
    )
    note = "base_aligned(r=1)"
    expected = [(0, 4, note), (1, None, note), (2, None, note)]
    assert (
        collect_sorted_rows(cleaned_df, "case_no", "value", "missing_fix") == expected
    )


SCHOOL_FORMS = [
    [(1, 0, None), (2, 2, 3)],
    [(1, 0, 4), (3, -1, 2), (4, -1, 0)],
    [(2, 5, 3), (4, 1.5, 0)],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merging_school_forms_does_not_depend_on_order(spark, order):
    items = [Item("school", 2025, name.upper(), name, "school_count") for name in "qr"]
    forms_df = make_packed_forms(
        spark, items, [row for idx in order for row in SCHOOL_FORMS[idx]]
    )
    merged_df = microdata(merge_duplicate_forms(forms_df, items), items)
    assert collect_sorted_rows(
        merged_df, "school_id", "indicator_id", "value", "missing_fix"
    ) == [
        *[(1, "Q", 0, MERGED), (1, "R", 4, MERGED)],
        *[(2, "Q", None, CONFLICT), (2, "R", 3, MERGED)],
        *[(3, "Q", None, None), (3, "R", 2, None)],
        *[(4, "Q", None, MERGED), (4, "R", 0, MERGED)],
    ]


def test_aggregating_before_cleaning_matches_microdata_tally(study):
    items = study.items()
    assert_same_rows(
        consolidate_tally(study.tally(items)), tally_microdata(study.microdata(items))
    )


def test_form_level_cleaning_matches_cell_level_cleaning(study):
    items = study.items(PEOPLE)
    exploded_df = study.cleaned_forms(items).selectExpr(
        "*", "posexplode(answers) AS (place, value)"
    )
    form_level_df = attach_items(
        exploded_df.selectExpr("*", "first_slot + place AS slot"), items, "indicator_id"
    )
    columns = ("indicator_id", "case_no", "value")
    cell_level_df = microdata(study.forms(items), items, "case_no")
    assert_same_rows(form_level_df.select(*columns), cell_level_df.select(*columns))


def test_missing_variables_are_logged_and_skipped(study, caplog):
    assert "S_GONE" not in {item.indicator_id for item in study.items(["student"])}
    assert "A_JOY1 (S_GONE, student 2021)" in caplog.text
    assert "stuid (S_GONE, student 2025)" in caplog.text


def test_empty_item_list_returns_no_rows(study):
    assert study.tally([]).isEmpty()
    assert study.microdata([]).isEmpty()
    assert conflict_counts(study.school_forms([])).isEmpty()
