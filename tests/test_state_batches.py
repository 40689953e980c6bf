"""Test that Python workers receive state entries in batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import StructType

from wavetally.session import backfill_session
from wavetally.streaming.state import KeyedState

BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_state_keyed_by_value():
    return KeyedState(
        StructType.fromDDL("value bigint"), lambda left, _right: left, ["value"]
    )


def test_keyed_stream_limits_arrow_batch_size_without_affecting_other_backfills(spark):
    original_batch_size = backfill_session(spark).conf.get(BATCH_SIZE_CONF)
    session = backfill_session(spark)
    session.conf.unset(BATCH_SIZE_CONF)
    changes_df = make_state_keyed_by_value().changes(
        session.readStream.format("rate").load()
    )
    assert changes_df.sparkSession.conf.get(BATCH_SIZE_CONF) == "1000"
    assert backfill_session(spark).conf.get(BATCH_SIZE_CONF) == original_batch_size


def test_duplicates_are_merged_across_small_batches():
    batch = pa.record_batch({"entry": ["a"] * 100, "lines": ['\t{"value": 1}'] * 100})
    assert [
        merged.num_rows
        for merged in make_state_keyed_by_value()._merge_batches([batch] * 150)
    ] == [1, 1]
