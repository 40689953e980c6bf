"""Test that streaming output is independent of batching, arrival order and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, collect_sorted_rows, run_statement
from wavetally import Study, current_release, schemas
from wavetally.cli import SUCCESS, main
from wavetally.config import PEOPLE
from wavetally.operators import joins
from wavetally.plans.microdata import read_microdata
from wavetally.sources.releases import Draft, find_release
from wavetally.streaming import fieldwork, intake, jobs, replay, runner
from wavetally.streaming.answers import read_current_answers
from wavetally.streaming.state import KeyedState

YEARS = [2021, 2025, 2026]


class StreamingHarness:
    """Test helper that writes input files to an inbox folder and runs a streaming job on them."""

    def __init__(self, study, folder, job):
        self.study, self.job = study, job
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self._numbers = count()

    def send(self, table, subfolder=""):
        (self.inbox / subfolder).mkdir(parents=True, exist_ok=True)
        pq.write_table(table, self.inbox / subfolder / f"{next(self._numbers)}.parquet")

    def run(self):
        writer = jobs.build_inbox_job(
            self.job, self.study, str(self.inbox), self.output, YEARS
        )
        query = runner.start(writer)
        query.awaitTermination()
        self.progress = query.lastProgress
        return find_release(self.study.spark, self.output)

    def crash(self, monkeypatch, *, after_publishing):
        original_publish = Draft.publish

        def failing_publish(draft, **metadata):
            if after_publishing:
                original_publish(draft, **metadata)
            raise InterruptedError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            patch.setattr(Draft, "publish", failing_publish)
            self.run()


def split_randomly_in_half(folder, table_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    shuffled_indices = random.Random(4).sample(range(len(table)), len(table))
    return table.take(shuffled_indices[::2]), table.take(shuffled_indices[1::2])


@pytest.mark.parametrize(
    ("job", "statement", "read"),
    [
        ("ingest", "stream_upload_ingest", intake.intake_by_day),
        (
            "activity",
            "stream_upload_activity",
            lambda release: release.read("activity"),
        ),
        ("current-answers", "stream_current_answers", read_current_answers),
    ],
)
def test_output_is_exactly_once_after_crashes(
    study, odd_folder, tmp_path, monkeypatch, job, statement, read
):
    harness = StreamingHarness(study, tmp_path, job)
    first_half, second_half = split_randomly_in_half(odd_folder, "micro_uploads")
    harness.send(first_half)
    initial_release = harness.run()
    harness.send(second_half)
    harness.crash(monkeypatch, after_publishing=False)
    assert current_release(study.spark, harness.output).tables == initial_release.tables
    harness.crash(monkeypatch, after_publishing=True)

    expected = run_statement(statement, odd_folder)
    assert_same_rows(read(harness.run()).select(*expected.schema.names), expected)


def test_distribution_applies_corrections_and_ignores_stale_versions(study, tmp_path):
    harness = StreamingHarness(study, tmp_path, "distribution")

    def upload_and_get_distribution(line_id, day, value):
        sent_at = datetime(2026, 10, day, tzinfo=timezone.utc)
        row = {
            **{
                "line_id": line_id,
                "upload_id": line_id,
                "exported_at": sent_at,
                "received_at": sent_at,
            },
            **{
                "survey_year": 2026,
                "respondent_id": "1",
                "indicator_id": "S_JOY_01",
                "value": value,
            },
        }
        harness.send(
            pa.Table.from_pylist(
                [row], to_arrow_schema(schemas.INPUTS["micro_uploads"])
            )
        )
        return collect_sorted_rows(
            harness.run().read("distribution"), "code", "n_valid", "pct"
        )

    assert upload_and_get_distribution(1, day=10, value=2) == [(2, 1, 100)]
    assert upload_and_get_distribution(2, day=12, value=5) == [(5, 1, 100)]
    assert upload_and_get_distribution(3, day=11, value=3) == [(5, 1, 100)]
    assert upload_and_get_distribution(4, day=12, value=None) == []


def test_school_values_merge_across_batches(study, odd_folder, tmp_path, monkeypatch):
    harness = StreamingHarness(study, tmp_path, "incident-rates")
    for forms in split_randomly_in_half(odd_folder, "school_answers"):
        harness.send(forms, "school")
        harness.crash(monkeypatch, after_publishing=True)
        release = harness.run()
    expected = run_statement("school_duplicates_collapse", odd_folder).drop_columns(
        "n_forms"
    )
    assert_same_rows(
        fieldwork.read_school_values(study, release).select(*expected.schema.names),
        expected,
    )
    assert_same_rows(
        release.read("incident_rates"),
        run_statement("stream_incident_rates", odd_folder),
    )


def test_streaming_cleaning_matches_batch_microdata(
    study, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    harness = StreamingHarness(Study(study.sources), tmp_path, "cleaning")
    for half in (1, 0):
        for respondent in PEOPLE:
            harness.send(
                split_randomly_in_half(odd_folder, f"{respondent}_answers")[half],
                respondent,
            )
        harness.crash(monkeypatch, after_publishing=bool(half))
        release = harness.run()
    assert set(release.tables) == {
        f"micro_{kind}_{year}" for kind in PEOPLE for year in study.years
    }
    assert_same_rows(read_microdata(release), study.microdata(study.items(PEOPLE)))


def make_upload_table(first_line_id, respondent_ids, day, value):
    sent_at = datetime(2026, 10, day, tzinfo=timezone.utc)
    answer = {
        "exported_at": sent_at,
        "received_at": sent_at,
        "survey_year": 2026,
        "indicator_id": "S_JOY_01",
        "value": value,
    }
    rows = [
        {
            **answer,
            "line_id": line_id,
            "upload_id": day,
            "respondent_id": str(respondent_id),
        }
        for line_id, respondent_id in enumerate(respondent_ids, first_line_id)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUTS["micro_uploads"]))


def test_state_store_io_scales_with_changed_keys_for_sparse_updates(study, tmp_path):
    def get_changelog_bytes():
        return sum(
            path.stat().st_size for path in Path(harness.output).rglob("*.changelog")
        )

    harness = StreamingHarness(study, tmp_path, "distribution")
    respondent_ids = range(0, 20_000 * 10**6, 10**6)
    harness.send(make_upload_table(0, respondent_ids, day=1, value=2))
    harness.run()
    initial_bytes = get_changelog_bytes()
    harness.send(
        make_upload_table(10**6, [*respondent_ids[::20], *[0] * 5_000], day=2, value=5)
    )
    release = harness.run()

    (state_operator,) = harness.progress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (
        20_000,
        1_000,
    )
    assert state_operator.customMetrics["rocksdbGetCount"] <= 3_000
    assert state_operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert get_changelog_bytes() - initial_bytes < initial_bytes / 10
    assert release.tables.keys() == {"tally", "distribution"}
    assert collect_sorted_rows(release.read("distribution"), "code", "n_valid") == [
        (2, 19_000),
        (5, 1_000),
    ]


@pytest.mark.parametrize(
    ("job", "read"),
    [
        ("ingest", intake.intake_by_day),
        ("activity", lambda release: release.read("activity")),
    ],
)
def test_hot_key_is_deduplicated_before_state_store(study, tmp_path, job, read):
    harness = StreamingHarness(study, tmp_path, job)
    uploads = make_upload_table(0, range(20_000), day=1, value=2)
    harness.send(
        uploads.take([row_index for i in range(len(uploads)) for row_index in (i, 7)])
    )
    assert collect_sorted_rows(read(harness.run()), "n_lines") == [(20_000,)]
    (state_operator,) = harness.progress.stateOperators
    assert (
        state_operator.numRowsTotal == 20_000
        and state_operator.customMetrics["numDroppedDuplicateRows"] < 20
    )


def test_current_answers_support_change_feed_and_snapshot(spark, study, tmp_path):
    harness = StreamingHarness(study, tmp_path, "current-answers")
    for first_line_id, respondent_ids, day in ((0, [1, 2], 2), (10, [2, 3], 4)):
        harness.send(make_upload_table(first_line_id, respondent_ids, day, value=day))
        release = harness.run()
    changes = collect_sorted_rows(
        release.read("answer_changes"), "respondent_id", "value", "sign"
    )
    assert changes == [("1", 2, 1), ("2", 2, -1), ("2", 2, 1), ("2", 4, 1), ("3", 4, 1)]
    assert main(["snapshot", harness.output, f"{tmp_path}/snapshot"]) == SUCCESS
    snapshot_df = current_release(spark, f"{tmp_path}/snapshot").read(
        "micro_student_2026"
    )
    assert collect_sorted_rows(snapshot_df, "respondent_id", "value") == [
        ("1", 2),
        ("2", 4),
        ("3", 4),
    ]


def test_keyed_state_round_trips_edge_case_values(spark, tmp_path):
    schema = StructType.fromDDL(
        "owner string, name string, version bigint, amount double"
    )
    state = KeyedState(
        schema,
        lambda left, right: max(left, right, key=lambda row: row["version"]),
        ["owner"],
        ["name"],
    )
    # These synthetic keys could be confused with delimiters, nulls or each other when serialized.
    keys = [
        (None, None),
        ("null", ""),
        ("", "null"),
        ('a","b', "\t"),
        ("a", "\n\r\\"),
        ("\u2028é", "🙂"),
    ]
    amounts = [None, float("inf"), -0.0, 0.1 + 0.2, 5e-324, 1.7e308]
    latest_rows = [(*key, 2**62 + 1, amount) for key, amount in zip(keys, amounts)]
    rows = [
        dict(zip(schema.names, row))
        for row in (*latest_rows, *((*key, 2**62, 1.0) for key in keys))
    ]
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    stream = runner.read_inbox(spark, str(inbox), schema)
    for i in range(2):
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), inbox / f"{i}.parquet"
        )
        runner.start(_copy_rows(state.changes(stream), output)).awaitTermination()
    release = current_release(spark, output)
    assert set(collect_sorted_rows(state.read(release))) == set(latest_rows)
    assert collect_sorted_rows(release.read("rows"), "sign") == [(1,)] * len(keys)


def _copy_rows(stream, output):
    return runner.publish_batches(
        stream, output, lambda batch_df, draft: draft.append("rows", batch_df)
    )


def test_reads_late_arriving_file_with_old_modification_time(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    stream = runner.read_inbox(spark, str(inbox), spark.range(1).schema)
    for i, month in enumerate((11, 9)):
        pq.write_table(pa.table({"id": [i]}), inbox / f"{i}.parquet")
        mtime = datetime(2026, month, 1, tzinfo=timezone.utc).timestamp()
        os.utime(inbox / f"{i}.parquet", (mtime, mtime))
        runner.start(_copy_rows(stream, output)).awaitTermination()
    assert collect_sorted_rows(current_release(spark, output).read("rows")) == [
        (0,),
        (1,),
    ]


def test_replay_reads_multi_file_table_in_place_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path / "table")
    output = str(tmp_path / "output")
    spark.range(60, numPartitions=3).selectExpr(
        "id", "int(id % 2) AS wave"
    ).write.partitionBy("wave").parquet(location)
    tables = {"rows": replay.ReplaySource(spark.read.parquet(location), location)}
    monkeypatch.setattr(
        replay, "scratch_folder", lambda spark: pytest.fail("The table was copied")
    )
    original_publish = Draft.publish

    def fail_after_first_batch(draft, batch_id):
        if batch_id:
            raise InterruptedError("made-up crash")
        original_publish(draft, batch_id=batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Draft, "publish", fail_after_first_batch)
        replay.replay(tables, "id", lambda streams: _copy_rows(streams["rows"], output))
    assert 0 < current_release(spark, output).read("rows").count() < 60
    replay.replay(tables, "id", lambda streams: _copy_rows(streams["rows"], output))
    assert collect_sorted_rows(current_release(spark, output).read("rows")) == [
        (i, i % 2) for i in range(60)
    ]


@pytest.mark.parametrize("n_files", [1, 12])
def test_replay_stops_and_resumes_regardless_of_file_count(
    spark, tmp_path, monkeypatch, n_files
):
    location = str(tmp_path / "table")
    output = str(tmp_path / "output")
    row_counts = []
    spark.range(60, numPartitions=n_files).write.parquet(location)

    def run_and_record_row_count(writer):
        query = runner.start(writer)
        query.awaitTermination()
        row_counts.append(current_release(spark, output).read("rows").count())
        return query

    monkeypatch.setattr(replay, "start", run_and_record_row_count)
    tables = {"rows": replay.ReplaySource(spark.read.parquet(location), location)}
    replay.replay(tables, "id", lambda streams: _copy_rows(streams["rows"], output))
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2] == 60


def test_all_rows_in_state_entry_count_towards_worker_batch_size():
    state = KeyedState(
        StructType.fromDDL("name string"), lambda left, right: left, ["owner"], ["name"]
    )
    lines = [f'{i}\t{{"name": "{i}"}}' for i in range(50)]
    for n_existing, n_changes in ((49, 1), (50, 0)):
        group_state = Mock(exists=True, get=("\n".join(lines[:n_existing]),))
        (output,) = state._update(
            (), [pa.table({"lines": lines[-1:]}).to_pandas()], group_state
        )
        assert (
            len(output),
            output["lines"].count(),
            group_state.update.call_count,
        ) == (50, n_changes, n_changes)
