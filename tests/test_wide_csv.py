"""Test that CSV part file size stays bounded for wide tables, since a single task reads each file."""

from __future__ import annotations

from tests.support import assert_same_rows
from wavetally.sources.csv_tables import read_csv, write_csv


def test_wide_table_is_split_into_bounded_part_files(spark, tmp_path):
    wide_df = spark.range(100_001, numPartitions=1).selectExpr(
        "id", *(f"{i % 10} AS q{i}" for i in range(99))
    )
    folder = tmp_path / "table"
    write_csv(wide_df, str(folder))

    assert sorted(
        part.read_bytes().count(b"\n") - 1 for part in folder.glob("part-*")
    ) == [1, 100_000]
    assert_same_rows(
        read_csv(spark, [str(folder)], wide_df.schema).select("id", "q98"),
        wide_df.select("id", "q98"),
    )
