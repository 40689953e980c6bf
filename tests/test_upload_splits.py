"""Test that uploads are read in small partitions, keeping per-task sorts bounded at any input size."""

from __future__ import annotations

from wavetally import Sources


def test_uploads_are_scanned_in_small_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.minPartitionNum", "1")
    source_df = spark.range(1_500_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS line_id"
    )
    source_df.write.option("parquet.block.size", 2**20).parquet(
        str(tmp_path / "micro_uploads.parquet")
    )
    uploads_df = Sources.from_folder(spark, str(tmp_path)).table("micro_uploads")

    partition_counts_df = (
        uploads_df.selectExpr("spark_partition_id() AS task", "line_id")
        .groupBy("task")
        .count()
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert uploads_df.sparkSession is spark
    assert sum(partition_sizes) == 1_500_000 and max(partition_sizes) < 700_000
