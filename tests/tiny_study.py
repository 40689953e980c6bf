"""A synthetic study of two schools and a dozen forms, small enough to verify every result by hand."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wavetally import schemas

FIVE_POINT_LABELS = {1: "never", 2: "seldom", 3: "at times", 4: "often", 5: "always"}

# Fields: indicator, respondent, question, item, source variable per wave, link grade and scale.
LINK_ROWS = [
    ("JOY_01", "student", "Joy", "likes school", "joy", "joy", "①", "5→5"),
    ("JOY_02", "student", "Joy", "is bored", "bored", "bored", "②", "5→5"),
    ("JOY_03", "student", "Joy", "has friends", "friends", "friends", "①", "5→5"),
    ("JOY_04", "student", "Joy", "stray", "joy", "joy", "①", "5→5"),
    ("JOY_05", "student", "Joy", "rescaled", "bored", "wide", "③", "5→7"),
    ("JOY_06", "student", "Joy", "faulty", "joy", "joy", "①", "5→5"),
    ("NEW_01", "student", "Other", "", "—", "friends", "④", "5→5"),
    ("CLUB", "student", "Other", "", "club", "club", "①", "2→2"),
    ("FEES", "parent", "Other", "", "fees", "fees", "①", "continuous"),
    ("LOST", "student", "Unclassified", "", "joy", "joy", "①", "5→5"),
]
LABELS = {
    **{
        ("student", year, name): FIVE_POINT_LABELS
        for year in (2021, 2025)
        for name in ("joy", "bored", "friends")
    },
    ("student", 2025, "joy"): {**FIVE_POINT_LABELS, 1: "not at all", 5: ""},
    ("student", 2025, "wide"): {code: f"step {code}" for code in range(1, 8)},
    **{("student", year, "club"): {1: "yes", 2: "no"} for year in (2021, 2025)},
    ("school", 2025, "fights"): {},
}
RULES = [
    {"kind": "reverse", "target": "JOY_02"},
    {"kind": "misfit", "target": "JOY_04"},
    {
        "kind": "topic_note",
        "target": "T1",
        "respondent": "student",
        "note": "Without JOY_04",
    },
    {
        "kind": "subscale",
        "target": "JOY",
        "first_no": 3,
        "last_no": 3,
        "topic_code": "T1B",
        "topic_name": "Peers",
    },
    {"kind": "data_issue", "target": "JOY_06", "note": "Miscoded"},
    {"kind": "cost", "target": "FEES", "note": "Blank or 0"},
    {"kind": "single_year", "target": "NEW_"},
    {"kind": "positive_word", "target": "yes"},
    {"kind": "banned_suffix", "target": "_RAW"},
    {"kind": "banned_variable", "target": "secret", "respondent": "student"},
]

# Raw table name -> (column names after case_no and survey_year, rows).
RAW_TABLES = {
    "student_answers": (
        "stuid schid duration joy bored friends club wide test",
        [
            (2021, 1, 1, 100, 1, 5, 3, 1, None, 0),
            (2021, 2, 1, 200, 2, 4, 3, 2, None, 100),
            (2021, 3, 2, 300, 4, 2, 3, 2, None, 101),
            (2021, 4, 2, 20, 5, 3, 3, None, None, -1),
            (2025, 1, 1, None, 2, 2, 2, 2, 2, 50),
            (2025, 2, 1, 0, 3, 4, 1, 1, 6, 60),
            (2025, 3, 2, 90, 5, 1, 3, 1, 1, 70),
            (2025, 4, 2, 90, 5, None, None, None, None, None),
        ],
    ),
    "parent_answers": (
        "stuid schid fees",
        [
            (2021, 1, 1, 0),
            (2021, 1, 1, 0),
            (2021, 2, 1, -9),
            (2021, 3, 2, 70),
            (2025, 1, 3, None),
        ],
    ),
    "teacher_answers": ("tid schid tenure", []),
    "school_answers": (
        "schid fights",
        [(2021, 1, 3), (2021, 2, 9), (2025, 1, 6), (2025, 2, 5), (2025, 3, 1)],
    ),
}
# Fields: year, school ID, region, and enrollment per grade and sex. The second row supersedes the first.
REGISTRY = [
    (2021, 1, 1, 99),
    (2021, 1, 1, 10),
    (2021, 2, 2, 40),
    (2025, 1, 2, 20),
    (2025, 2, 2, -1),
]


def _make_raw_table(columns: list[str], rows: list[tuple]) -> pa.Table:
    fields = [
        (name, pa.int64() if name.endswith("id") else pa.float64()) for name in columns
    ]
    schema = pa.schema([("case_no", pa.int64()), ("survey_year", pa.int32()), *fields])
    return pa.Table.from_pylist(
        [
            dict(zip(schema.names, (case_no, *row)))
            for case_no, row in enumerate(rows, 1)
        ],
        schema,
    )


def _make_definitions() -> dict[str, list[dict]]:
    def make_topic(code: str, name: str) -> dict[str, str]:
        return {
            "category_code": "C1",
            "category_name": "Life",
            "topic_code": code,
            "topic_name": name,
        }

    declared_columns = (
        "indicator_id",
        "kind",
        "respondent",
        "var_w1",
        "var_w2",
        "stat_type",
        "indicator_name",
        "comparable",
    )
    return {
        "mapping_sheets": [
            {
                "sheet": "link",
                "row_no": row_no,
                "cells": [*link[:2], "Part", "Area", *link[2:]],
            }
            for row_no, link in enumerate(LINK_ROWS, 3)
        ],
        "taxonomy": [
            {
                "respondent": respondent,
                "area": "Area",
                "question_name": name,
                **make_topic(code, name),
            }
            for respondent in ("student", "parent")
            for code, name in (("T1", "Joy"), ("T2", "Other"))
        ],
        "codebook": [
            {
                **dict(zip(("respondent", "survey_year", "source_var"), key)),
                "col_no": f"{RAW_TABLES['student_answers'][0]} fights".split().index(
                    key[2]
                ),
                "label": f"About {key[2]}",
                "value_labels": [
                    {"code": code, "label": label} for code, label in labels.items()
                ],
            }
            for key, labels in LABELS.items()
        ],
        "declared_indicators": [
            {
                **dict(zip(declared_columns, row)),
                "link_grade": "①",
                **make_topic("T3", "Figures"),
            }
            for row in (
                (
                    "TEST",
                    "score",
                    "student",
                    "test",
                    "test",
                    "score100",
                    "The test",
                    None,
                ),
                (
                    "FIGHTS",
                    "extra",
                    "school",
                    "fights",
                    "fights",
                    "school_rate",
                    None,
                    "conditional",
                ),
            )
        ],
        "decision_rules": [
            {"rule_no": rule_no, **rule} for rule_no, rule in enumerate(RULES)
        ],
        "code_lists": [
            {"list_name": name, "code": code, "label": label}
            for name, code, label in (
                ("category", "C1", "Life"),
                ("region", "1", "city"),
            )
        ],
    }


def write_tiny_study(folder: Path) -> str:
    """Write the study's tables to ``folder`` as Parquet files and return the folder path."""
    tables = {
        name: _make_raw_table(columns.split(), rows)
        for name, (columns, rows) in RAW_TABLES.items()
    }
    variables = [
        "db0_1",
        "db0_3",
        "db0_4",
        *(f"db2_{grade}{sex}" for grade in "123" for sex in "mw"),
    ]
    tables["school_registry"] = _make_raw_table(
        ["schid", *(f"ym{wave}_{name}" for wave in "12" for name in variables)],
        [
            (
                year,
                school_id,
                *[None] * len(variables) * (year == 2025),
                1,
                region,
                3,
                *[enrollment] * 6,
            )
            for year, school_id, region, enrollment in REGISTRY
        ],
    )
    for name, rows in _make_definitions().items():
        tables[name] = pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUTS[name]))
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
