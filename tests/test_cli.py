"""Tests for the CLI commands and their exit codes."""

from __future__ import annotations

import shutil

import pytest

from tests.support import (
    copy_study,
    read_csv_files,
    collect_sorted_rows,
    get_sample_folder,
)
from wavetally import current_release, schemas
from wavetally.cli import BAD_INPUT, CHECK_FAILED, SUCCESS, main
from wavetally.frames import with_columns
from wavetally.sources.releases import Draft


def test_build_and_validation_commands_succeed(spark, tmp_path):
    """Run on the sample study, excluding the rules it violates and its rating item that has no scale."""
    study_dir = copy_study(
        get_sample_folder(),
        tmp_path / "study",
        decision_rules="FROM decision_rules WHERE kind NOT IN ('banned_variable', 'misfit', 'cost')",
        mapping_sheets="FROM mapping_sheets WHERE cells[1] != 'TR_DESK_01'",
    )
    output_dir = str(tmp_path / "delivery")
    assert main(["build", study_dir, output_dir, "--strict"]) == SUCCESS
    assert main(["verify", output_dir]) == SUCCESS
    assert main(["coverage", output_dir]) == SUCCESS
    assert main(["audit", study_dir, output_dir]) == SUCCESS
    assert main(["check-rules", study_dir, output_dir]) == SUCCESS


def test_failed_checks_return_failure_exit_code(spark, odd_folder, delivery):
    draft = Draft(spark, delivery.root)
    draft.keep(delivery, delivery.tables)
    draft.write(
        "fact_indicator_wave",
        with_columns(delivery.read("fact_indicator_wave"), n_valid="0L"),
        "csv",
    )
    draft.publish(**delivery.notes)
    assert main(["verify", delivery.root]) == CHECK_FAILED
    assert main(["audit", odd_folder, delivery.root]) == CHECK_FAILED
    assert main(["check-rules", odd_folder, delivery.root]) == CHECK_FAILED


def test_invalid_input_logs_reason_and_returns_bad_input(spark, tmp_path, caplog):
    assert main(["verify", str(tmp_path)]) == BAD_INPUT
    assert "Nothing has been published" in caplog.text
    assert main(["build", str(tmp_path), str(tmp_path / "delivery")]) == BAD_INPUT
    assert "Cannot read mapping_sheets" in caplog.text


def test_export_writes_codes_labels_and_a_codebook(spark, odd_folder, tmp_path):
    assert main(["export", odd_folder, str(tmp_path)]) == SUCCESS

    def read_export(subdir, name):
        return read_csv_files(
            current_release(spark, f"{tmp_path}/{subdir}").folders(name)[0]
        )

    (header, coded), (_, labelled) = (
        read_export(subdir, "registry_2021") for subdir in ("coded", "labelled")
    )
    assert header == ["ym1_db0_3", "schid"]
    labels = {"1": "city", "2": "rural"}
    assert labelled == [
        [labels.get(region, region), school] for region, school in coded
    ]
    assert ["registry", "2021", "2"] in read_export("codebook", "index")[1]


def test_catalog_and_refresh_build_delivery_from_uploads(spark, odd_folder, tmp_path):
    assert main(["catalog", odd_folder, str(tmp_path)]) == SUCCESS
    uploads_path = f"{odd_folder}/micro_uploads.parquet"
    assert (
        main(["refresh", uploads_path, str(tmp_path), "--years", "2021", "2025"])
        == SUCCESS
    )
    tables = current_release(spark, str(tmp_path)).tables
    assert "micro_student_2025" in tables and "micro_student_2026" not in tables


@pytest.mark.parametrize("options", [[], ["--no-line-breaks"]])
def test_add_waves_accepts_microdata_csv_uploads(spark, delivery, tmp_path, options):
    rows = [
        f"2026,student,1,5,{answer},,1,"
        for answer in ("S_JOY_01,2", "S_JOY_01,4", "UNKNOWN,4")
    ]
    (tmp_path / "upload.csv").write_text(
        "\r\n".join([",".join(schemas.MICRO.names), *rows]), "utf-8-sig"
    )
    assert (
        main(["add-waves", f"{tmp_path}/upload.csv", delivery.root, "--csv", *options])
        == SUCCESS
    )
    release = current_release(spark, delivery.root)
    assert collect_sorted_rows(
        release.read("micro_student_2026"), "respondent_id", "value"
    ) == [("1", 4)]
    assert collect_sorted_rows(release.read("quarantine"), "verdict") == [
        ("unknown_indicator",)
    ]


def test_stream_and_report(spark, odd_folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/micro_uploads.parquet", tmp_path / "inbox")
    folders = [odd_folder, f"{tmp_path}/inbox", f"{tmp_path}/live"]
    assert main(["stream", *folders, "--job", "activity"]) == SUCCESS
    assert current_release(spark, f"{tmp_path}/live").read("activity").count() == 3

    assert (
        main(
            [
                "report",
                "unmapped_questions",
                odd_folder,
                "--output",
                f"{tmp_path}/report",
            ]
        )
        == SUCCESS
    )
    assert read_csv_files(f"{tmp_path}/report")[1] == [
        ["student", "Area", "Calm ", "1", "20"]
    ]
