"""Tests for merging uploads into stored microdata and deliveries."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_statement
from wavetally import current_release, schemas
from wavetally.operators.uploads import accepted_answers, latest_answers
from wavetally.plans import microdata
from wavetally.plans.microdata import merge_uploads, read_microdata


@pytest.fixture(scope="module")
def uploads(study):
    return study.sources.table("micro_uploads")


@pytest.fixture(scope="module")
def answers(study, uploads):
    return latest_answers(
        accepted_answers(uploads, study.catalog.indicators, [2021, 2025, 2026])
    )


def test_merge_is_atomic_and_idempotent(
    spark, study, odd_folder, answers, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    initial_release = microdata.publish_microdata(study, folder, "parquet")

    def raise_interrupted(*_tables):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(microdata, "merge_report", raise_interrupted)
        merge_uploads(answers, folder)
    assert current_release(spark, folder).tables == initial_release.tables

    expected = run_statement("merged_microdata", odd_folder).select(schemas.MICRO.names)
    for _ in range(2):
        report_df = merge_uploads(answers, folder)
        assert_same_rows(read_microdata(current_release(spark, folder)), expected)
    assert report_df.where("n_inserted > 0").isEmpty()
