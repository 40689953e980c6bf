"""Test that an activity stream micro-batch writes one file per day, regardless of the task count."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from wavetally import current_release
from wavetally.streaming import intake
from wavetally.streaming.runner import read_inbox, start


def test_batch_writes_one_file_per_day(spark, tmp_path):
    timestamp_expr = "timestamp_seconds(id % 3 * 86400)"
    lines_df = spark.range(600).selectExpr(
        "id AS line_id",
        "id % 7 AS upload_id",
        "id % 50 AS school_id",
        f"{timestamp_expr} AS exported_at",
        f"{timestamp_expr} AS received_at",
    )
    lines_df.write.parquet(f"{tmp_path}/inbox")
    stream = read_inbox(spark, f"{tmp_path}/inbox", lines_df.schema)
    start(intake.track_activity(stream, f"{tmp_path}/output")).awaitTermination()
    activity_df = current_release(spark, f"{tmp_path}/output").read("activity")
    assert (
        collect_sorted_rows(activity_df, "n_lines", "n_uploads", "n_schools")
        == [(200, 7, 50)] * 3
    )
    assert len(list(tmp_path.glob("output/senders.parquet/*/*.parquet"))) == 3
