"""Test that upload impact analysis filters out unneeded rows before joining."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from wavetally.analysis import revisions
from wavetally.operators.uploads import accepted_answers, latest_answers


def test_new_wave_answers_are_excluded_from_joins(study, monkeypatch):
    uploads_df = study.sources.table("micro_uploads")
    answers_df = latest_answers(
        accepted_answers(uploads_df, study.catalog.indicators, [2021, 2025, 2026])
    )
    original_answer_lookup = revisions.answer_lookup
    joined_years = set()

    def answer_lookup_spy(df):
        joined_years.update(year for (year,) in collect_sorted_rows(df, "survey_year"))
        return original_answer_lookup(df)

    monkeypatch.setattr(revisions, "answer_lookup", answer_lookup_spy)
    assert not revisions.get_replaced_microdata(study, answers_df).isEmpty()
    assert (2026,) in collect_sorted_rows(answers_df, "survey_year")
    assert joined_years and joined_years <= set(study.years)
