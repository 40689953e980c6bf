"""Tests for ingesting external CSV files and verifying plain CSV folders. All test data is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
import shutil

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_files,
    collect_sorted_rows,
    list_table_paths,
)
from wavetally import RawFile, Study, schemas
from wavetally.cli import BAD_INPUT, CHECK_FAILED, SUCCESS, main
from wavetally.config import RAW_SOURCES
from wavetally.errors import SourceError
from wavetally.plans.documents import data_table_names
from wavetally.plans.ingest import ingest_raw_csv
from wavetally.plans.star import fact_tables
from wavetally.sources import foreign_csv
from wavetally.sources.inputs import raw_table_name
from wavetally.sources.uploads import read_uploaded_csv


def write_file(path, rows, encoding="utf-8", **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "wt", encoding=encoding, newline=""
    ) as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def test_multiline_records_are_preserved_across_input_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "1500")
    rng = random.Random(4)
    remarks = [
        "".join(rng.choices('a \t"\\,\n\ré\ufeff\uffff\u0301', k=rng.randint(1, 9)))
        for _ in range(400)
    ]
    remarks += ["NULL", "", "\r\n", '7,8,"looks like a record",9\n' * 200]
    rows = [
        (idx, 2**63 - 1 - idx, remark, rng.choice([None, 0.1 + 0.2, 1e-300]))
        for idx, remark in enumerate(remarks)
    ]
    first_wave_rows = [("case_no", "stuid", "remark", "q\n1"), *rows]
    files = [
        RawFile(
            "student",
            2021,
            write_file(tmp_path / "first wave.csv", first_wave_rows, "utf-8-sig"),
        ),
        RawFile("student", 2025, str(tmp_path / "second")),
    ]
    write_file(
        tmp_path / "second/a.csv",
        [("q2", "case_no"), ("NaN", "900.0"), ()],
        lineterminator="\n",
    )
    write_file(
        tmp_path / "second/b.csv.gz",
        [("case_no", "q2"), (901, 2.5)],
        quoting=csv.QUOTE_ALL,
    )

    loaded = ingest_raw_csv(spark, files, str(tmp_path / "study"))
    assert collect_sorted_rows(
        loaded.read("student_answers"),
        "case_no",
        "survey_year",
        "stuid",
        "remark",
        "q\n1",
        "q2",
    ) == [
        *(
            (case_no, 2021, student_id, remark or None, answer, None)
            for case_no, student_id, remark, answer in rows
        ),
        (900, 2025, None, None, None, None),
        (901, 2025, None, None, None, 2.5),
    ]
    assert loaded.read("teacher_answers").columns == [
        "case_no",
        "survey_year",
        "tid",
        "schid",
    ]


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ("1,2,fine\n2,3", "does not fit 3 columns in"),
        ("1,two,fine", "does not fit the type of q1 in"),
        ('1,2,"never closed\n2,3,fine', "never closed in"),
        ('1,2,a 5" disk\n2,3,fine\n3,4,a 3" disk', "does not fit its quotes in"),
        (None, "Cannot read"),
    ],
)
def test_ingest_reports_invalid_file_and_publishes_nothing(
    spark, tmp_path, body, complaint
):
    if body:
        (tmp_path / "faulty.csv").write_text(f"case_no,q1,remark\n{body}\n")
    with pytest.raises(SourceError, match=f"{complaint} .*faulty.csv"):
        ingest_raw_csv(
            spark,
            [RawFile("parent", 2025, str(tmp_path / "faulty.csv"))],
            str(tmp_path / "study"),
        )
    assert not (tmp_path / "study").exists()


def test_reingested_tables_build_facts_without_duplicates(
    spark, tiny_folder, tiny_study, tiny_delivery, tmp_path
):
    raw_tables = sorted(
        f"{raw_table_name(respondent)}.parquet" for respondent in RAW_SOURCES
    )
    study_dir = shutil.copytree(
        tiny_folder, tmp_path / "study", ignore=lambda *_: raw_tables
    )
    file_args = []
    for respondent in RAW_SOURCES:
        for year in tiny_study.years:
            raw_df = tiny_study.sources.raw_file(respondent, year).drop("survey_year")
            csv_path = write_file(
                tmp_path / f"{respondent}{year}.csv",
                [raw_df.columns, *raw_df.collect()],
            )
            file_args += ["--file", respondent, str(year), csv_path]
    for args in (file_args[:4], file_args):
        assert main(["ingest", str(study_dir), *args]) == SUCCESS
    assert list_table_paths(study_dir) == raw_tables
    facts = fact_tables(Study.from_folder(spark, str(study_dir)))
    assert_same_rows(
        facts["fact_indicator_wave"], tiny_delivery.read("fact_indicator_wave")
    )


@pytest.fixture
def plain_folder(tiny_delivery, tmp_path):
    """Return a factory that writes the tiny delivery as an external tool might.

    Its keyword arguments map a table name to a function that transforms the rows, or to None to omit the table.
    """

    def write_folder(**transforms):
        transforms = {
            "dim_wave": lambda _: [["survey_year"], ["2025.0"], ["2021.0"], ["2017.0"]],
            **transforms,
        }
        for name in data_table_names(tiny_delivery):
            header, rows = read_csv_files(tiny_delivery.folders(name)[0])
            if transform := transforms.get(name, list):
                header, *rows = transform([header, *rows])
                if name.startswith("micro_student"):
                    write_file(
                        tmp_path / f"plain/{name}.csv/one.csv",
                        [header, *rows[:5]],
                        "utf-8-sig",
                    )
                    write_file(
                        tmp_path / f"plain/{name}.csv/two.csv",
                        [row[::-1] for row in (header, *rows[5:])],
                    )
                else:
                    write_file(
                        tmp_path / f"plain/{name}.csv",
                        [row[::-1] for row in (header, *rows[::-1])],
                    )
        return str(tmp_path / "plain")

    return write_folder


def test_verify_folder_fails_on_missing_microdata(plain_folder):
    assert main(["verify-folder", plain_folder(micro_parent_2021=None)]) == CHECK_FAILED


def test_verify_folder_reports_missing_tables(plain_folder, caplog):
    assert (
        main(["verify-folder", plain_folder(dim_wave=None, fact_headline=None)])
        == BAD_INPUT
    )
    assert "no table fact_headline, dim_wave in" in caplog.text


def test_large_multiline_uploads_are_split_and_preserve_row_order(
    spark, setting, monkeypatch, tmp_path
):
    sizes = {"1": 300, "2": 170}
    notes = ["", 'said "no",\nthen yes', "\n2026,student,9,5,S_JOY_01,0,,1,\n" * 80]
    for student_id, size in sizes.items():
        base_row = {
            "survey_year": 2026,
            "respondent_id": student_id,
            "school_id": "5.0",
            "indicator_id": "S_JOY_01",
        }
        answers = [
            base_row | {"value": i, "missing_fix": notes[i % 2 + (i == 99)]}
            for i in range(size)
        ]
        rows = [
            [answer.get(name) for name in schemas.MICRO.names] for answer in answers
        ]
        write_file(
            tmp_path / f"upload {student_id}.csv",
            [schemas.MICRO.names, *rows],
            "utf-8-sig",
            lineterminator="\n",
        )

    unsplit_df = read_uploaded_csv(spark, str(tmp_path))
    setting("spark.sql.files.maxPartitionBytes", "2000")
    monkeypatch.setattr(foreign_csv, "MAX_BYTES_PER_TASK", 2000)
    split_df = read_uploaded_csv(spark, str(tmp_path))
    assert (
        unsplit_df.inputFiles()
        and not split_df.inputFiles()
        and split_df.dtypes == unsplit_df.dtypes
    )
    assert_same_rows(split_df.drop("line_id"), unsplit_df.drop("line_id"))
    lines = collect_sorted_rows(
        split_df, "line_id", "respondent_id", "school_id", "value"
    )
    assert len({line[0] for line in lines}) == len(lines)
    assert [line[1:] for line in lines] == [
        (student_id, 5, i) for student_id, size in sizes.items() for i in range(size)
    ]


def test_type_mismatch_in_large_upload_reports_file_name(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(foreign_csv, "MAX_BYTES_PER_TASK", 0)
    write_file(
        tmp_path / "late.csv",
        [schemas.MICRO.names, ["next year", *[None] * (len(schemas.MICRO) - 1)]],
    )
    with pytest.raises(SourceError, match="type of survey_year in .*late.csv"):
        read_uploaded_csv(spark, str(tmp_path))
