"""Test that a resumed backfill does not replay earlier batches."""

from __future__ import annotations

from wavetally import current_release
from wavetally.streaming import intake
from wavetally.streaming.replay import ReplaySource, replay


def test_each_batch_writes_state_snapshot_without_changelog(spark, study, tmp_path):
    lines_df = study.sources.table("micro_uploads")
    output_dir = tmp_path / "output"
    replay(
        {"lines": ReplaySource(lines_df, study.sources.location("micro_uploads"))},
        "upload_id",
        lambda streams: intake.ingest_lines(
            streams["lines"], study.catalog.indicators, study.years, str(output_dir)
        ),
    )
    release = current_release(spark, str(output_dir))
    assert (
        release.read("accepted", "quarantine").count()
        == lines_df.select("line_id").distinct().count()
    )
    assert release.notes["batch_id"] > 0 and not list(output_dir.rglob("*.changelog"))
    assert {path.name for path in output_dir.rglob("*.zip")} == {
        f"{n + 1}.zip" for n in range(release.notes["batch_id"] + 1)
    }
