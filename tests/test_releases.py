"""Test that publishing keeps one copy of each current table at a fixed path, even if a run is interrupted."""

from __future__ import annotations

import shutil
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, list_table_paths
from wavetally import current_release
from wavetally.errors import SourceError
from wavetally.sources.files import FileSystem
from wavetally.sources.releases import Draft, find_release

FIRST_RELEASE = {"dropped": [1], "grown": [1], "kept": [1], "one": [1], "two": [1]}
SECOND_RELEASE = {"grown": [1, 2], "kept": [1], "one": [2], "two": [2]}


def make_version_df(spark, version):
    return spark.range(version, version + 1, numPartitions=1).selectExpr(
        "id", "'x' AS part"
    )


def read_release_contents(release):
    return {
        name: [version for (version,) in collect_sorted_rows(release.read(name), "id")]
        for name in release.tables
    }


def read_without_manifest(root):
    """Read each table's IDs directly from Parquet, bypassing the manifest."""
    return {
        path.stem: sorted(pq.read_table(path)["id"].to_pylist())
        for path in root.glob("*.parquet")
    }


@pytest.fixture
def second(spark, tmp_path):
    """Publish a first release and return a complete draft of the second in the same folder."""
    first_draft = Draft(spark, f"{tmp_path}/tables")
    for name in FIRST_RELEASE:
        first_draft.write(
            name,
            make_version_df(spark, 1),
            partition_by=["part"] if name == "grown" else (),
        )
    assert find_release(spark, first_draft.root) is None
    previous_release = first_draft.publish(version=1)

    draft = Draft(spark, first_draft.root)
    draft.keep(previous_release, ["kept", "grown"])
    draft.append("grown", make_version_df(spark, 2), partition_by=["part"])
    for name in ("one", "two"):
        draft.write(name, make_version_df(spark, 2))
    return draft


def test_release_is_visible_only_after_publish(spark, second, tmp_path):
    root = tmp_path / "tables"
    assert read_release_contents(second) == SECOND_RELEASE
    assert read_without_manifest(root) == FIRST_RELEASE and current_release(
        spark, second.root
    ).notes == {"version": 1}

    second.publish(version=2)
    Draft(spark, second.root).write("stopped", make_version_df(spark, 3))
    assert read_without_manifest(root) == SECOND_RELEASE
    assert list_table_paths(root) == [
        "grown.parquet/part=x",
        "kept.parquet",
        "one.parquet",
        "two.parquet",
    ]
    (replaced_folder,) = tmp_path.glob("tables.history/000002-*/replaced")
    assert read_without_manifest(replaced_folder) == {
        "dropped": [1],
        "one": [1],
        "two": [1],
    }
    assert (
        read_release_contents(
            current_release(spark, str(shutil.copytree(root, tmp_path / "copy")))
        )
        == SECOND_RELEASE
    )


def test_interrupted_publish_never_mixes_versions_and_is_resumed_by_next_job(
    spark, second, tmp_path, monkeypatch
):
    root = tmp_path / "tables"
    original_move = FileSystem.move
    call_counter = count()

    def fail_every_other_move(fs, source, target):
        if next(call_counter) % 2:
            raise InterruptedError
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", fail_every_other_move)
    with pytest.raises(InterruptedError):
        second.publish(version=2)
    for n_interruptions in count(1):
        assert (
            read_release_contents(current_release(spark, second.root)) == SECOND_RELEASE
        )
        actual = read_without_manifest(root)
        assert (
            len(
                {
                    actual[name][0]
                    for name in ("dropped", "one", "two")
                    if name in actual
                }
            )
            <= 1
        )
        try:
            Draft(spark, second.root)
            break
        except InterruptedError:
            continue
    assert (
        n_interruptions > 5
        and read_without_manifest(root) == SECOND_RELEASE
        and (root / "_manifest.json").exists()
    )


def test_unmanaged_files_are_never_moved(spark, second, tmp_path):
    (tmp_path / "tables/readme.txt").write_text("Made up for the test")
    (tmp_path / "tables/theirs.parquet").write_text("Made up for the test")
    second.publish()
    third_draft = Draft(spark, f"{second.root}/")
    third_draft.write("theirs", make_version_df(spark, 3))
    with pytest.raises(SourceError, match="theirs.parquet, which no release put there"):
        third_draft.publish()
    assert (tmp_path / "tables/readme.txt").exists() and (
        tmp_path / "tables/theirs.parquet"
    ).is_file()
    assert current_release(spark, second.root).tables.keys() == SECOND_RELEASE.keys()


def test_keep_rejects_stale_table(spark, second):
    stale_release = current_release(spark, second.root)
    second.publish()
    with pytest.raises(SourceError, match="table one .* has been replaced"):
        Draft(spark, second.root).keep(stale_release, ["kept", "one"])
