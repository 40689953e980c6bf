"""Tests that large CSV tables are compressed without changing their contents."""

from __future__ import annotations

import shutil

import pytest

from tests.support import assert_same_rows, read_csv_files, read_gzip_files
from wavetally.plans import exports
from wavetally.plans.delivery import publish_delivery
from wavetally.plans.microdata import (
    micro_table_names,
    publish_microdata,
    read_microdata,
)
from wavetally.sources.csv_tables import MAX_UNCOMPRESSED_CELLS_SETTING


@pytest.fixture(scope="module")
def large(study, published, tmp_path_factory):
    """Publish the edge-case study, forcing microdata compression for the rest of this module."""
    study.spark.conf.set(MAX_UNCOMPRESSED_CELLS_SETTING, "0")
    try:
        yield publish_delivery(study, str(tmp_path_factory.mktemp("large")))
    finally:
        study.spark.conf.unset(MAX_UNCOMPRESSED_CELLS_SETTING)


def test_gzipped_microdata_matches_uncompressed_csv(large, published):
    assert micro_table_names(large) == micro_table_names(published) != []
    for name in micro_table_names(published):
        header, rows = read_csv_files(published.folders(name)[0])
        assert read_gzip_files(large.folders(name)[0]) == (header, sorted(rows))
    assert_same_rows(read_microdata(large), read_microdata(published))
    for name in ("fact_headline", "table_list"):
        assert read_csv_files(large.folders(name)[0]) == read_csv_files(
            published.folders(name)[0]
        )


def test_large_microdata_is_compressed_when_published_standalone(
    study, large, tmp_path
):
    release = publish_microdata(study, str(tmp_path))
    for name in micro_table_names(large):
        assert read_gzip_files(release.folders(name)[0]) == read_gzip_files(
            large.folders(name)[0]
        )


def test_large_export_with_local_headers_is_compressed(study, large, tmp_path):
    export = exports.export_with_local_headers(study, str(tmp_path))
    expected_rows = [
        row
        for name in micro_table_names(large)
        for row in read_gzip_files(large.folders(name)[0])[1]
    ]
    assert read_gzip_files(export.folders(exports.ALIASED_TABLE)[0])[1] == sorted(
        expected_rows
    )
