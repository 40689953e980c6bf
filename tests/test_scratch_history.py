"""Test safeguards on the scratch folder cleanup that stops replaced tables accumulating across publishes."""

from __future__ import annotations

import pytest
from wavetally.sources.files import FileSystem


def test_existing_folder_is_never_deleted(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(FileExistsError), FileSystem(
        spark, str(tmp_path)
    ).passing_folder(str(tmp_path)):
        pass
    assert (tmp_path / "kept").exists()


def test_scratch_folder_must_be_inside_temporary_folder(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not inside"), fs.passing_folder(
        f"{tmp_path}/new"
    ):
        pass
    assert not (tmp_path / "new").exists()
