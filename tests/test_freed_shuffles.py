"""Tests for shuffle file cleanup in steps whose shuffle size scales with the number of answers."""

from __future__ import annotations

import time
from contextlib import ExitStack, contextmanager

from tests.test_disk_use import list_shuffle_files
from wavetally.plans import microdata
from wavetally.plans import delivery as building
from wavetally.queries._support import latest_uploaded_answers


@contextmanager
def no_shuffle_left(spark):
    files_before = list_shuffle_files(spark)
    yield
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before


def test_stored_tally_cleans_up_shuffle_files(spark, study):
    items = study.prepare(schools=True).items()
    with no_shuffle_left(spark):
        tally = study.stored_tally(items)
    assert tally.whole.groupBy().sum("n").first()[0] == study.microdata(items).count()


def test_writing_school_tables_leaves_no_shuffle_files(
    spark, study, tmp_path, monkeypatch
):
    tables = {}
    monkeypatch.setattr(
        building,
        "write_tables",
        lambda _draft, new_tables, *_: tables.update(new_tables),
    )
    for step in ("write_microdata", "fact_tables", "write_documents"):
        monkeypatch.setattr(building, step, lambda *_, **__: {})
    building.publish_delivery(study, str(tmp_path / "delivery"))
    with no_shuffle_left(spark):
        for name in ("dim_school", "school_conflicts"):
            tables[name].write.parquet(str(tmp_path / name))


def test_shuffle_files_are_removed_once_uploads_are_materialized(
    spark, study, monkeypatch
):
    answers_df = latest_uploaded_answers(study)
    original_fetch_rows = microdata.fetch_rows
    with ExitStack() as stack:

        def check_cleanup_and_fetch(*args):
            stack.close()
            return original_fetch_rows(*args)

        monkeypatch.setattr(microdata, "fetch_rows", check_cleanup_and_fetch)
        stack.enter_context(no_shuffle_left(spark))
        with microdata.split_answers(answers_df) as uploaded:
            assert uploaded.rows.count() == answers_df.count() > 0
