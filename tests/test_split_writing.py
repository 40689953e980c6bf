"""Test that uploads for three waves are written to twelve splits without a sort."""

from __future__ import annotations

from wavetally import schemas
from wavetally.frames import with_columns
from wavetally.plans.microdata import split_answers
from wavetally.session import isolated_session


def test_single_task_preserves_row_order_in_all_splits(spark):
    ids_df = isolated_session(spark).range(1_200, numPartitions=1)
    nulls_df = with_columns(
        ids_df,
        **{
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in schemas.MICRO
        },
    )
    answers_df = with_columns(
        nulls_df,
        respondent="concat('type', id % 4)",
        survey_year="int(2021 + id % 3)",
        value="double(id)",
    )
    with split_answers(answers_df) as uploaded:
        assert len(uploaded.splits) == 12
        # Spark falls back to a sort-based write once a task has this many files open.
        assert int(
            answers_df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        ) > len(uploaded.splits)
        for split in uploaded.splits.values():
            values = [row.value for row in split.rows.collect()]
            assert values == sorted(values) and len(values) == split.n_rows == 100
