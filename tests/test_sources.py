"""Tests for input layouts and formats, CSV round trips, releases and scratch folders."""

from __future__ import annotations

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.odd_study import CROSS_RESPONDENT_ROWS, LINK_ROWS
from tests.support import (
    assert_same_rows,
    copy_study,
    get_physical_plan,
    read_csv_files,
    collect_sorted_rows,
    run_statement,
)
from wavetally import RawFile, Sources, Study, schemas, waves_of
from wavetally.analysis.coverage import preflight
from wavetally.errors import SourceError
from wavetally.operators.facts import headlines
from wavetally.operators.headers import resolve_unique_headers
from wavetally.operators.micro import consolidate_tally
from wavetally.plans.star import topic_scores
from wavetally.sources import inputs
from wavetally.sources.csv_tables import read_csv, read_header, string_schema, write_csv
from wavetally.sources.scratch import scratch_folder, get_shared_folder
from wavetally.sources.small import create_small_dataframe
from wavetally.sources.uploads import read_uploaded_csv


def make_malformed_texts():
    """Generate deliberately malformed strings from characters that can break CSV parsing."""
    rng = random.Random(3)
    return [
        "".join(rng.choices("a \t\"\\,\n\r#'é\ufeff", k=rng.randint(1, 6)))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    "headers", [["plain", "a.b (c), d"], ['first, "quoted"', "둘"], ["alone"]]
)
def test_csv_round_trip_preserves_text_and_headers(spark, tmp_path, headers):
    texts = [*make_malformed_texts(), None]
    df = create_small_dataframe(
        spark, [dict.fromkeys(headers, text) for text in texts], string_schema(headers)
    )
    folder = str(tmp_path / "table")
    write_csv(df, folder, rows_per_file=30)

    header, rows = read_csv_files(folder)
    assert header == headers == read_header(spark, folder)
    assert sorted(rows) == sorted([text or ""] * len(headers) for text in texts)
    column_names = [f"column_{i}" for i in range(len(headers))]
    assert_same_rows(
        read_csv(spark, [folder], df.schema).toDF(*column_names), df.toDF(*column_names)
    )


@pytest.mark.parametrize("headers", [["a", "b"], ["a,", "b"]])
def test_write_csv_writes_header_for_empty_table(spark, tmp_path, headers):
    write_csv(
        create_small_dataframe(spark, [], string_schema(headers)),
        str(tmp_path / "table"),
    )
    assert read_csv_files(str(tmp_path / "table")) == (headers, [])


def test_scratch_folders_use_shared_folder_and_clean_up_independently(spark):
    with scratch_folder(spark) as outer:
        with scratch_folder(spark) as inner:
            assert inner.startswith(get_shared_folder(spark))
            spark.range(1).write.parquet(f"{inner}/table")
        assert not Path(inner.removeprefix("file:")).exists()
        assert Path(outer.removeprefix("file:")).exists()


def test_shared_folder_config_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(SourceError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_source_error_identifies_missing_file(spark, study, tmp_path):
    files = [study.sources.listed("student", year) for year in study.years]
    tables = {name: study.sources.location(name) for name in schemas.INPUTS}
    with pytest.raises(SourceError, match="parent file of 2021"):
        preflight(Study(Sources(spark, files, tables)))
    with pytest.raises(SourceError, match="teacher file of 2025 at .*teacher_answers"):
        Sources.from_folder(spark, str(tmp_path)).raw_file("teacher", 2025)


def test_manifest_supports_per_wave_files_in_mixed_formats(spark, study, tmp_path):
    first_wave_df, second_wave_df = (
        study.sources.raw_file("parent", year).drop("survey_year")
        for year in study.years
    )
    write_csv(first_wave_df, f"{tmp_path}/first")
    second_wave_df.write.orc(f"{tmp_path}/second")
    files = [(2021, f"{tmp_path}/first", "csv"), (2025, f"{tmp_path}/second", "orc")]
    manifest = {
        "raw_files": [
            {
                "respondent": "parent",
                "survey_year": year,
                "location": location,
                "format": file_format,
            }
            for year, location, file_format in files
        ],
        "tables": {name: study.sources.location(name) for name in schemas.INPUTS},
    }
    (tmp_path / "study.json").write_text(json.dumps(manifest))
    manifest_study = Study(Sources.from_manifest(spark, f"{tmp_path}/study.json"))
    tallies = [
        consolidate_tally(s.tally(s.items(["parent"]), by_region=False))
        for s in (manifest_study, study)
    ]
    assert_same_rows(*tallies)


def test_small_raw_file_is_repartitioned_across_cores(
    spark, study, odd_folder, monkeypatch
):
    monkeypatch.setattr(inputs, "_BYTES_PER_TASK", 100)
    sources = Sources(spark, [RawFile("parent", 2021, f"{odd_folder}/parent_*")], {})
    repartitioned_df = sources.spread_raw_file("parent", 2021)
    assert "REPARTITION_BY_NUM" in get_physical_plan(repartitioned_df)
    assert_same_rows(repartitioned_df, study.sources.raw_file("parent", 2021))


def test_reads_workbook_from_one_csv_per_sheet(spark, odd_folder, tmp_path):
    for name, rows in {"link": LINK_ROWS, "cross": CROSS_RESPONDENT_ROWS}.items():
        with (tmp_path / f"{name}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file).writerows([["Title"], ["id", "who"], *rows])
    sheet_paths = {name: f"{tmp_path}/{name}.csv" for name in ("link", "cross")}
    files = [RawFile("student", year, "never read") for year in (2021, 2025)]
    definitions = Study(
        Sources(spark, files, {"mapping_sheets": sheet_paths})
    ).definitions
    assert_same_rows(definitions.links, run_statement("link_sheet_read", odd_folder))
    assert_same_rows(
        definitions.cross_respondent, run_statement("dim_cross_respondent", odd_folder)
    )


def test_third_wave_requires_only_additional_definitions(spark, odd_folder, tmp_path):
    """The third wave is a copy of the second, so every topic has a delta of zero.

    The ``base_align`` rules are excluded because each applies to a single year and cannot be copied.
    """
    rule_filter = "kind != 'base_align'"

    def build_three_wave_query(table):
        third_wave_query = f"SELECT * REPLACE (2029 AS survey_year) FROM {table} WHERE survey_year = 2025"
        return f"FROM {table} UNION ALL {third_wave_query}"

    tables = (
        "student_answers",
        "parent_answers",
        "teacher_answers",
        "school_answers",
        "codebook",
    )
    folder = copy_study(
        odd_folder,
        tmp_path / "study",
        mapping_sheets="SELECT * REPLACE (cells[:8] || cells[8:] AS cells) FROM mapping_sheets",
        declared_indicators="SELECT *, var_w2 AS var_w3 FROM declared_indicators",
        decision_rules=f"FROM decision_rules WHERE {rule_filter}",
        **{table: build_three_wave_query(table) for table in tables},
    )
    study = Study.from_folder(spark, folder, waves_of([2021, 2025, 2029]))
    headlines_df = headlines(topic_scores(study), study.years)
    topics = run_statement(
        "fact_topic_wave", odd_folder, {"decision_rules": rule_filter}
    ).to_pandas()
    expected = topics.dropna(subset="mean_scaled_100").query(
        "survey_year == 2025 and comparable != 'N'"
    )
    assert "var_w3" in study.catalog.indicators.columns
    assert collect_sorted_rows(
        headlines_df, "topic_code", "respondent", "curr_value", "curr_year", "delta"
    ) == sorted(
        (row.topic_code, row.respondent, row.mean_scaled_100, 2029, 0)
        for row in expected.itertuples()
    )


def test_ambiguous_localized_headers_fall_back_to_column_names():
    labels = {"a": "Same", "b": "same", "c": "D", "d": "", "e": "E"}
    assert resolve_unique_headers(list("abcdef"), labels) == [
        "a",
        "b",
        "c",
        "d",
        "E",
        "f",
    ]


@pytest.mark.parametrize(
    ("last_header", "last_cell", "line_breaks", "is_read_in_place"),
    [
        ("q1", "3", True, True),
        ("remark", '"a, ""b"""', False, True),
        ("remark", '"a\r\nb"', True, False),
        ('"q\r\n1"', "3", True, False),
    ],
)
def test_raw_csv_is_staged_as_parquet_only_if_fields_may_be_multiline(
    spark, tmp_path, setting, last_header, last_cell, line_breaks, is_read_in_place
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        f"case_no,schid,{last_header}",
        *(f"{case_no},7,{last_cell}" for case_no in range(500)),
    ]
    (tmp_path / "schools.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    raw_file = RawFile(
        "school", 2025, str(tmp_path / "schools.csv"), "csv", line_breaks
    )
    df = Sources(spark, [raw_file], {}).raw_file("school", 2025)
    assert collect_sorted_rows(df, "case_no", "schid") == [
        (case_no, 7) for case_no in range(500)
    ]
    assert len({row[2] for row in df.collect()}) == 1
    assert all(
        path.endswith(".csv" if is_read_in_place else ".parquet")
        for path in df.inputFiles()
    )
    assert len(set(df.selectExpr("spark_partition_id()").collect())) > 1


def test_uploaded_csv_preserves_row_order_across_partitions(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_counts = {"1": 300, "2": 170}
    for respondent, n_rows in row_counts.items():
        rows = [
            f"2026,student,{respondent},5,S_JOY_01,{value},,1,"
            for value in range(n_rows)
        ]
        (tmp_path / f"{respondent}.csv").write_text(
            "\r\n".join([",".join(schemas.MICRO.names), *rows]), "utf-8-sig"
        )

    unsplit_df, split_df = (
        read_uploaded_csv(spark, str(tmp_path), line_breaks=enabled)
        for enabled in (True, False)
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > len(
        row_counts
    )
    assert_same_rows(split_df.drop("line_id"), unsplit_df.drop("line_id"))
    lines = collect_sorted_rows(split_df, "line_id", "respondent_id", "value")
    assert len({line_id for line_id, _, _ in lines}) == sum(row_counts.values())
    for respondent, n_rows in row_counts.items():
        assert [
            value for _, respondent_id, value in lines if respondent_id == respondent
        ] == list(range(n_rows))
