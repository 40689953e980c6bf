"""Tests that large tables are written sequentially and temporary copies of their forms are deleted right after use."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tests.test_buckets import make_microdata
from wavetally import Study
from wavetally.frames import with_columns
from wavetally.operators import joins
from wavetally.operators.colocation import ColocatedLookup
from wavetally.plans import delivery as building
from wavetally.plans.microdata import (
    merge_uploads,
    publish_answers,
    publish_microdata,
    read_microdata,
)
from wavetally.queries._support import scratch_delivery
from wavetally.sources import buckets
from wavetally.sources.releases import Draft


@pytest.fixture
def copies(monkeypatch):
    """Disable registry broadcasts and record the files of each table materialized for the co-located join."""
    stored_files = []
    original_store = ColocatedLookup._store

    def store_spy(lookup, df, spec):
        stored_df = original_store(lookup, df, spec)
        stored_files.append(
            [Path(uri.removeprefix("file:")) for uri in stored_df.inputFiles()]
        )
        return stored_df

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(ColocatedLookup, "_store", store_spy)
    return stored_files


@pytest.fixture
def turns(copies, monkeypatch):
    """Treat all tables as large and record (row count, active writes, copies on disk) as each bucketed write starts."""
    snapshots = []
    active_writes = set()
    original_write = Draft.write

    def write_spy(draft, name, *args, **kwargs):
        if not kwargs.get("buckets"):
            return original_write(draft, name, *args, **kwargs)
        active_writes.add(name)
        snapshots.append(
            (kwargs["buckets"].n_rows, len(active_writes), count_copies_on_disk(copies))
        )
        original_write(draft, name, *args, **kwargs)
        active_writes.remove(name)

    monkeypatch.setattr(buckets, "FEW_ROWS", 0)
    monkeypatch.setattr(Draft, "write", write_spy)
    return snapshots


def count_copies_on_disk(copies):
    return sum(any(path.exists() for path in files) for files in copies)


def test_only_large_tables_are_written_sequentially(spark):
    events = []

    def make_write_job(n_rows):
        def write():
            events.append(n_rows)
            time.sleep(0.5)
            events.append(-n_rows)
            return n_rows

        return n_rows, write

    sizes = [10**7, 1, 10**9, 2, 10**8]
    assert buckets.schedule_writes(spark, map(make_write_job, sizes)) == sizes
    assert [event for event in events if abs(event) > 2] == [
        10**9,
        -(10**9),
        10**8,
        -(10**8),
        10**7,
        -(10**7),
    ]
    assert set(events[:3]) == {1, 2, 10**9}


def test_microdata_is_written_largest_first_and_copies_are_deleted(
    study, published, copies, turns, tmp_path
):
    with Study(study.sources).last_job() as single_use_study:
        release = publish_microdata(single_use_study, str(tmp_path))
    sizes, active_write_counts, copy_counts = map(list, zip(*turns, strict=True))
    assert sizes == sorted(sizes, reverse=True) and active_write_counts == [1] * 8
    assert copy_counts == list(range(17, 1, -2)) and count_copies_on_disk(copies) == 0
    assert_same_rows(read_microdata(release), read_microdata(published))


def test_final_build_deletes_form_copies_before_writing_next_table(
    study, published, copies, turns, monkeypatch
):
    copy_counts = []
    original_write_documents = building.write_documents

    def write_documents_spy(*args):
        copy_counts.append(count_copies_on_disk(copies))
        return original_write_documents(*args)

    monkeypatch.setattr(building, "write_documents", write_documents_spy)
    with scratch_delivery(Study(study.sources)) as delivery:
        # Each raw file is co-located exactly once, and only the registry copy is retained until the build ends.
        assert (len(copies), copy_counts, count_copies_on_disk(copies)) == (17, [1], 0)
        assert [n_copies for *_, n_copies in turns] == list(range(17, 1, -2))
        for name in ("handover_summary", "fact_indicator_wave", "school_conflicts"):
            assert_same_rows(delivery.read(name), published.read(name))


def test_colocated_copies_use_zstd_compression(spark, copies):
    lookup_df = spark.range(100).selectExpr("id AS school", "-id AS found")
    joined_df = ColocatedLookup(lookup_df, ["school"]).join(
        spark.range(500).selectExpr("id % 125 AS school")
    )
    assert joined_df.where("found IS NOT NULL").count() == 400
    assert [
        pq.read_metadata(files[0]).row_group(0).column(0).compression
        for files in copies
    ] == ["ZSTD"] * 3


def test_large_tables_are_published_and_merged_sequentially(spark, turns, tmp_path):
    base_df = with_columns(
        make_microdata(spark, 90, "id", value=1),
        survey_year="if(respondent_id < 30, 2021, 2025)",
    )
    publish_answers(base_df, str(tmp_path))
    report_df = merge_uploads(
        with_columns(base_df.where("respondent_id % 10 = 0"), value="2D"), str(tmp_path)
    )
    assert [snapshot[:2] for snapshot in turns] == [(60, 1), (30, 1), (66, 1), (33, 1)]
    assert tuple(report_df.groupBy().sum("n_updated", "n_kept").first()) == (9, 81)
