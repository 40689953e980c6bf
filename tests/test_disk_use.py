"""Tests for a build's disk usage and cleanup of intermediate files."""

from __future__ import annotations

import gzip
import time
import zlib
from pathlib import Path
from unittest.mock import Mock

import pytest

from wavetally import current_release
from wavetally.plans import delivery as building
from wavetally.sources.buckets import BucketSpec
from wavetally.sources.csv_tables import write_csv
from wavetally.sources.releases import Draft


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_bucketed_write_cleans_up_shuffle_files(spark, tmp_path, format):
    spec = BucketSpec("person", 4, 10**7)
    draft = Draft(spark, str(tmp_path))
    files_before = list_shuffle_files(spark)
    df = spark.range(1_000).selectExpr("2025 AS wave", "id AS person")
    draft.write("people", spec.gather(df), format, buckets=spec)
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert draft.read("people").count() == 1_000


def test_microdata_compresses_better_than_fast_zlib_level(spark, tmp_path):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        *(
            "2025 AS survey_year",
            "'student' AS respondent",
            "10010000 + id div 30 * 997 AS respondent_id",
        ),
        *("concat('ST_ITEM_', id % 30) AS indicator_id", "pmod(hash(id), 5) AS value"),
    )
    write_csv(df, f"{tmp_path}/micro", expected_rows=10**9)
    (compressed,) = (part.read_bytes() for part in tmp_path.glob("micro/*.gz"))
    assert len(compressed) < 0.95 * len(zlib.compress(gzip.decompress(compressed), 3))


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_large_table_is_written_with_one_task_per_bucket(spark, tmp_path, format):
    spec = BucketSpec("person", 24, 10**7)
    draft = Draft(spark, str(tmp_path))
    forms_df = spec.gather(
        spark.range(1_000).selectExpr("2025 AS wave", "id AS person")
    )
    draft.write(
        "answers",
        forms_df.selectExpr("*", "explode(sequence(1, 30)) AS item"),
        format,
        buckets=spec,
    )
    tasks = [
        part.name.split("-")[1]
        for part in Path(draft.folders("answers")[0].removeprefix("file:")).glob(
            "part-*"
        )
    ]
    assert len(set(tasks)) == len(tasks) == spec.count
    assert draft.read("answers").count() == 30_000


def test_failed_build_removes_only_its_own_tables(
    spark, tiny_study, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "delivery")
    for n_rows in (1, 2):
        draft = Draft(spark, output_dir)
        draft.write("people", spark.range(n_rows))
        draft.publish()
    Draft(spark, output_dir).write("people", spark.range(3))
    paths_before = sorted(tmp_path.rglob("*"))

    monkeypatch.setattr(building, "fact_tables", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        building.publish_delivery(tiny_study, output_dir)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert current_release(spark, output_dir).read("people").count() == 2
