"""Tests for building and replacing a delivery, and for detecting injected data errors."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.odd_study import CODE_LISTS
from tests.support import (
    assert_same_rows,
    copy_study,
    read_csv_files,
    get_sample_folder,
    run_statement,
    list_table_paths,
)
from wavetally import Study, current_release, schemas
from wavetally.errors import ValidationError
from wavetally.plans import delivery as building
from wavetally.plans.documents import (
    DOCUMENTS,
    data_table_names,
    publish_delivery_documents,
)
from wavetally.plans.star import SORT_ORDERS
from wavetally.sources.releases import Draft


def read_delivery_csv(delivery, name):
    return read_csv_files(delivery.folders(name)[0])


@pytest.mark.parametrize(
    "name",
    [
        *("dim_indicator", "dim_topic", "dim_value_label", "dim_cross_respondent"),
        *("fact_indicator_dist", "fact_topic_wave", "fact_headline"),
        *("handover_summary", "unmapped_questions"),
    ],
)
def test_published_tables_match_reference_sql(published, odd_folder, name):
    assert_same_rows(published.read(name), run_statement(name, odd_folder))


def test_tables_match_declared_schema_and_sort_order(published):
    for name, schema in {**schemas.DIMENSIONS, **schemas.FACTS}.items():
        header, rows = read_delivery_csv(published, name)
        assert header == schema.names
        assert published.read(name).dtypes == [
            (f.name, f.dataType.simpleString()) for f in schema
        ]
        if name in schemas.FACTS:
            dtypes = {field.name: field.dataType.simpleString() for field in schema}
            sort_by = [
                (header.index(c), str if dtypes[c] == "string" else float)
                for c in SORT_ORDERS[name]
            ]
            sort_keys = [[parse(row[idx]) for idx, parse in sort_by] for row in rows]
            assert sort_keys == sorted(sort_keys)


def test_column_dictionary_matches_csv_contents(spark, delivery):
    dictionary = publish_delivery_documents(spark, delivery.root)[
        "column_dictionary"
    ].collect()
    entries_by_column = {
        (entry.table_name, entry.col_no): entry for entry in dictionary
    }
    for name in data_table_names(delivery):
        header, rows = read_delivery_csv(delivery, name)
        for idx, column in enumerate(header):
            values = [row[idx] for row in rows if row[idx]]
            is_numeric = all(re.fullmatch(r"-?\d+(\.\d+)?", value) for value in values)
            is_integer = (
                values
                and is_numeric
                and all(float(value).is_integer() for value in values)
            )
            entry = entries_by_column.pop((name, idx + 1))
            assert entry.column_name == column
            assert entry.data_type == (
                "integer" if is_integer else "real" if is_numeric else "text"
            )
            assert entry.nullable == ("Y" if len(values) < len(rows) else "N")
            assert entry.example in ({value[:38] for value in values} or {None})
            assert entry.local_header == CODE_LISTS["header"].get(column)
    assert not entries_by_column
    assert set(DOCUMENTS) <= current_release(spark, delivery.root).tables.keys()


def test_interrupted_rebuild_preserves_release_and_retry_replaces_it(
    spark, odd_folder, published, delivery, tmp_path, monkeypatch
):
    tables = [path.stem for path in Path(odd_folder).glob("*.parquet")]
    reorder_queries = {table: f"FROM {table} t ORDER BY hash(t)" for table in tables}
    study = Study.from_folder(
        spark, copy_study(odd_folder, tmp_path / "study", **reorder_queries)
    )
    draft = Draft(spark, delivery.root)
    draft.write("micro_pupil_1999", spark.range(1))
    previous_release = draft.publish()

    def interrupt_build(_study):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(building, "fact_tables", interrupt_build)
        building.publish_delivery(study, delivery.root)
    assert current_release(spark, delivery.root).tables == previous_release.tables

    building.publish_delivery(study, delivery.root)
    rebuilt = current_release(spark, delivery.root)
    assert rebuilt.tables.keys() == delivery.tables.keys()
    for name in data_table_names(delivery):
        assert sorted(read_delivery_csv(rebuilt, name)[1]) == sorted(
            read_delivery_csv(published, name)[1]
        ), name
    assert list_table_paths(delivery.root) == sorted(map(rebuilt.path, rebuilt.tables))
    (archived_path,) = Path(f"{delivery.root}.history").glob(
        "*/replaced/fact_headline.csv"
    )
    assert read_csv_files(archived_path) == read_delivery_csv(
        published, "fact_headline"
    )


@pytest.mark.parametrize(
    ("complaint", "fault"),
    [
        (
            "absent: q1_1",
            {"student_answers": "SELECT * EXCLUDE q1_1 FROM student_answers"},
        ),
        (
            "more than once: ST_DRIVE_01",
            {
                "mapping_sheets": """FROM mapping_sheets UNION ALL
                    SELECT sheet, 999, cells FROM mapping_sheets WHERE cells[1] = 'ST_DRIVE_01'"""
            },
        ),
        (
            "lack an id",
            {
                "school_answers": "SELECT * REPLACE (NULL::BIGINT AS schid) FROM school_answers"
            },
        ),
    ],
)
def test_strict_mode_fails_before_writing(spark, tmp_path, complaint, fault):
    study = Study.from_folder(
        spark, copy_study(get_sample_folder(), tmp_path / "study", **fault)
    )
    with pytest.raises(ValidationError, match=complaint):
        building.publish_delivery(study, str(tmp_path / "delivery"), strict=True)
    assert not (tmp_path / "delivery").exists()
