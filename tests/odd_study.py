"""Generate a small synthetic study that covers as many edge cases as possible.

The definitions contain conflicts, duplicates and dangling references. The data is skewed, with a third
of the forms from one school, and the text includes quotes, line breaks and decomposed Unicode characters.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wavetally import schemas
from wavetally.config import ID_COLUMNS
from wavetally.sources.inputs import raw_table_name

NAN = float("nan")
CAFE, CAFE_DECOMPOSED = "Café", "Cafe\u0301"
SPECIAL_CHARS_ID = 'S_ODD, "one"\nline\'s ${end}'
HOT_SCHOOL_ID = 2**40
SCHOOL_IDS = list(range(1, 25))

FIVE_POINT_LABELS = {
    1: "Never",
    2: "Seldom",
    3: 'So, "so"',
    4: CAFE_DECOMPOSED,
    5: "Always",
}
FOUR_POINT_LABELS = {1: "No", 2: "", 3: None, 4: " Quite\\\n${so} "}
YES_NO_LABELS = {1: "yes", 2: "no"}

# Value labels by respondent type and question, as (first wave, second wave).
QUESTIONS = {
    "student": {
        **dict.fromkeys(
            ["joy1", "joy2", "joy3", "joy4", "calm1", "calm2"],
            (FIVE_POINT_LABELS, FIVE_POINT_LABELS),
        ),
        "joy5": (FIVE_POINT_LABELS, {**FIVE_POINT_LABELS, 5: "", 9: "No idea"}),
        "calm3": (FOUR_POINT_LABELS, None),
        "club": (YES_NO_LABELS, {1: "participate", 2: "does not participate"}),
        "same": ({3: "Only"}, {3: "Only"}),
        "bare": (None, None),
        "hurt": (None, None),
    },
    "parent": {
        **dict.fromkeys(
            ["joy1", "joy2", "use"], (FIVE_POINT_LABELS, FIVE_POINT_LABELS)
        ),
        "tick": ({1: "yes"}, {0: "blank", 1: "yes"}),
        "went": ({0.5: "half", 1: "no", -1: "no"}, YES_NO_LABELS),
        "fees": (None, None),
        "books": (None, {999: "A lot"}),
    },
    "teacher": {
        **dict.fromkeys(
            ["say1", "say2", "say3", "flat", "void", "new1", "new2"],
            (FOUR_POINT_LABELS, FOUR_POINT_LABELS),
        ),
        "hours": (None, None),
    },
    "school": {
        "fights": (None, None),
        "drills": (None, None),
        "mood": (FIVE_POINT_LABELS, FIVE_POINT_LABELS),
    },
}


def _make_link_row(
    indicator_id, respondent, question, stem, scale="5→5", grade="① same", **overrides
):
    return [
        *(indicator_id, respondent, overrides.get("section", "Life"), "Area", question),
        overrides.get("item", stem),
        overrides.get("first", f"a_{stem}"),
        overrides.get("second", f"b_{stem}"),
        *(grade, scale, None, "★", overrides.get("note"), "spare"),
    ]


LINK_ROWS = [
    _make_link_row(
        "S_JOY_01",
        "student",
        CAFE_DECOMPOSED,
        "joy1",
        note="\u3000★ reviewer to confirm\u0085",
    ),
    _make_link_row("S_JOY_02", "student", CAFE, "joy2", note=" nan ", item=None),
    _make_link_row("S_JOY_03", "student", CAFE, "joy3", note="★", grade="② close"),
    _make_link_row("S_JOY_04", "student", CAFE, "joy4", section=None),
    _make_link_row("S_JOY_05", "student", CAFE, "joy5", note='Two\nlines, "quoted"'),
    _make_link_row("S_JOY_01", "student", "Calm", "calm1"),
    _make_link_row("S_CALM_09", "student", "Calm", "calm1"),
    _make_link_row("S_CALM_100", "student", "Calm", "calm2"),
    _make_link_row("S_CALM_7", "student", "Calm", "calm3", "4→4"),
    _make_link_row("S_CALM_10", "student", "Calm", "calm3", "4→4"),
    _make_link_row("S_CLUB", "student", "Other", "club", "2→2"),
    _make_link_row(SPECIAL_CHARS_ID, "student", "Other", "club", "2→2", second="—"),
    _make_link_row("S_SAME", "student", "Other", "same"),
    _make_link_row("S_BARE_RAW", "student", "Other", "bare"),
    _make_link_row(
        "S_GONE", "student", "Other", "gone", first="A_JOY1", second="stuid"
    ),
    _make_link_row("S_RANK", "student", "Secret", "bare", "5→7", "③ other"),
    _make_link_row("S_ONCE", "student", "Secret", "joy1", None, "④ once", first=""),
    _make_link_row("S_LOST", "student", "Calm ", "calm1"),
    _make_link_row("P_JOY_01", "parent", CAFE, "joy1"),
    _make_link_row("P_JOY_02", "parent", CAFE, "joy2"),
    _make_link_row("P_USE", "parent", "Other", "use"),
    _make_link_row("P_TICK", "parent", "Other", "tick", "2→2"),
    _make_link_row("P_WENT", "parent", "Other", "went", "2→2", None),
    _make_link_row("P_FEES", "parent", "Other", "fees", "continuous"),
    _make_link_row("P_BOOKS", "parent", "Other", "books", "continuous", "③ other"),
    *(
        _make_link_row(f"T_SAY_0{item_no}", "teacher", "Calm", f"say{item_no}", "4→4")
        for item_no in (1, 2, 3)
    ),
    _make_link_row("T_VOID", "teacher", "Calm", "void", "4→4"),
    _make_link_row("T_FLAT", "teacher", "Other", "flat", "4→4"),
    _make_link_row("T_SHARED", "teacher", "Other", "say1", "4→4"),
    _make_link_row("T_NEW_HOURS", "teacher", "Other", "hours", "continuous", "open"),
    _make_link_row("H_MOOD", "school", "Calm", "mood"),
    _make_link_row("X_HEAD", "head", "Calm", "mood"),
    ["S_SHORT", "student", "Life", "Area", "Calm"],
    [None, "spacer"],
    ["", "spacer"],
    [],
]

CROSS_RESPONDENT_ROWS = [
    [
        "1",
        "kept",
        "student-parent-student",
        CAFE_DECOMPOSED,
        *[None] * 9,
        "5",
        "\u00a0★ Close ",
    ],
    ["2", "kept", "student-parent-student", CAFE],
    ["3", "kept", "teacher-school-", "Calm"],
    ["4", "broken(parent, teacher unselected)", "parent-teacher", "Other"],
    ["5", "kept ", None, None],
    ["6", "kept", None, "Calm"],
    ["7"],
    [None, "kept", "student-parent", "Other"],
]

TOPICS = {CAFE: "T1", "Calm": "T2", "Other": "T3", "Secret": "T4"}

DECLARED_INDICATORS = [
    (
        "S_TEST_A",
        "score",
        "student",
        "cc_conversion",
        "cc_conversion",
        "score100",
        "① same",
        None,
    ),
    ("S_TEST_B", "score", "student", "—", "sc_conversion", "score100", None, None),
    ("S_JOY_02", "extra", "student", None, "b_joy1", "likert", None, "Y"),
    ("S_IGNORED", "draft", "student", None, "b_joy1", "likert", None, "Y"),
    ("S_HURT", "extra", "student", "a_hurt", "b_hurt", "school_rate", None, "Y"),
    ("S_STRANGE", "extra", "student", "a_bare", "b_club", "index", None, "maybe"),
    ("P_TICKED", "extra", "parent", "a_tick", "b_tick", "binary", None, "conditional"),
    ("T_NEW_01", "extra", "teacher", "", "b_new1", "likert", None, "N"),
    ("T_NEW_02", "extra", "teacher", "a_new2", "b_new2", "likert", None, None),
    (
        "H_FIGHTS",
        "extra",
        "school",
        "a_fights",
        "b_fights",
        "school_rate",
        None,
        "conditional",
    ),
    ("H_DRILLS", "extra", "school", None, "b_drills", "school_count", None, "Y"),
    ("H_UNKNOWN", "extra", "school", "a_none", "b_none", "school_rate", None, "Y"),
]


def _make_gate_rule(respondent, year, variable, value, note=None):
    return {
        "respondent": respondent,
        "survey_year": year,
        "gate_var": variable,
        "gate_value": value,
        "note": note,
    }


RULES = [
    ("reverse", "S_JOY_02", {}),
    ("misfit", "S_JOY_02", {}),
    ("reverse", "S_JOY_03", {}),
    ("misfit", "S_JOY_05", {}),
    ("reverse", "P_JOY_02", {}),
    ("reverse", "P_USE", {}),
    ("reverse", "H_MOOD", {}),
    ("reverse", "T_NEW_01", {}),
    ("reverse", "NOBODY", {}),
    (
        "subscale",
        "S_CALM",
        {"first_no": 9, "last_no": 9, "topic_code": "T2A", "topic_name": "Old"},
    ),
    ("subscale", "S_CALM", {"first_no": 1, "last_no": 2**31 - 1, "topic_code": "T2B"}),
    (
        "subscale",
        "S_JOY",
        {"first_no": 3, "last_no": 1, "topic_code": "T9", "topic_name": "None"},
    ),
    ("subscale", "S_JOY", {"first_no": 1, "last_no": 3}),
    ("subscale", "T_SAY", {"last_no": 3, "topic_code": "T9"}),
    ("subscale", "T_NEW", {"first_no": 1, "last_no": 3, "topic_code": "T9"}),
    ("fill_zero", "a_tick", {"survey_year": 2021}),
    ("fill_zero", "a_tick", {"survey_year": 2021}),
    ("fill_zero", "b_tick", {}),
    ("fill_zero", "a_fees", {"survey_year": 2021}),
    ("base_align", "P_TICK", _make_gate_rule("parent", 2021, "a_went", 0.5, "★")),
    (
        "base_align",
        "P_USE",
        _make_gate_rule("parent", 2021, "a_went", 1.0, "Overruled"),
    ),
    (
        "base_align",
        "P_USE",
        _make_gate_rule("parent", 2025, "b_went", 1.0, "Only those who went"),
    ),
    ("base_align", "P_JOY_01", _make_gate_rule("parent", 2021, "a_went", NAN)),
    ("base_align", "S_JOY_04", _make_gate_rule("student", 2025, "schid", 1.0, "")),
    (
        "base_align",
        "S_TEST_A",
        _make_gate_rule("student", 2025, "sex", 2.0, "Unpublished"),
    ),
    ("base_align", "H_MOOD", _make_gate_rule("school", 2021, "a_drills", 1.0)),
    ("cost", "P_FEES", {"note": "Blank or 0"}),
    ("cost", "P_BOOKS", {"note": "Overruled"}),
    ("cost", "P_BOOKS", {}),
    ("cost", "T_NEW_HOURS", {}),
    ("data_issue", "P_BOOKS", {"note": "Outranked"}),
    ("data_issue", "S_CLUB", {"note": " ★ "}),
    ("data_issue", "H_DRILLS", {"note": "Not applied to declared indicators"}),
    ("conditional_base", "P_USE", {"note": "★Some only; reviewer to confirm\t"}),
    ("single_year", "T_NEW_", {}),
    ("single_year", "S_HURT", {}),
    ("positive_word", "yes", {}),
    ("positive_word", "participate", {}),
    ("topic_note", "T1", {"respondent": "student", "note": "Overruled"}),
    (
        "topic_note",
        "T1",
        {"respondent": "student", "note": 'S_JOY_05 is "out",\nsorry'},
    ),
    ("topic_note", "T1", {"respondent": "parent", "note": ""}),
    ("topic_note", "T2", {"note": "For nobody"}),
    ("banned_suffix", "_RAW", {}),
    ("banned_variable", "b_joy", {"respondent": "parent"}),
    ("banned_variable", "b_", {}),
]

CODE_LISTS = {
    "category": {"C1": "Feelings", "C2": "Renamed", "C9": ""},
    "wave": {"2025": "Second", "2029": "Planned", "02021": "Padded", "soon": "Unknown"},
    "region": {"1": "city", "2": "", "03": "padded", "0": "zero"},
    "foundation": {"1": "public's ${own}"},
    "survey": {"survey_name": 'The "Odd", Study'},
    "header": {
        "survey_year": 'Jahr, "Welle"',
        "respondent": "Value",
        "respondent_id": "Nr. `1` (neu)",
        "school_id": "Ort",
        "region_code": "ORT",
        "value": " Wert ",
        "missing_fix": "",
        "indicator_id": "INDICATOR_ID",
    },
}

REMARKS = [
    None,
    None,
    "",
    " ",
    "7",
    "-2.5",
    "1e3",
    "8\n",
    CAFE_DECOMPOSED,
    'a,"b"\r\nc\\',
    "#\u1100\u1161",
]


def _get_column_labels(respondent: str) -> dict[str, dict | None]:
    """Map a respondent type's question columns to value labels. The column prefix identifies the wave."""
    return {
        f"{prefix}_{stem}": labels
        for stem, labels_by_wave in QUESTIONS[respondent].items()
        for prefix, labels in zip("ab", labels_by_wave, strict=True)
    }


def _make_codebook() -> list[dict]:
    variables = [
        (respondent, 2021 if name.startswith("a_") else 2025, name, labels)
        for respondent in QUESTIONS
        for name, labels in _get_column_labels(respondent).items()
    ]
    variables += [
        *(("student", year, "remark", {7: "Seven"}) for year in (2021, 2025)),
        ("student", 2021, "schid", {1: "First school"}),
        ("student", 2021, "a_lost", FIVE_POINT_LABELS),
        ("parent", 2019, "remark", None),
        ("teacher", 2030, "tid", None),
        ("teacher", 2030, "b_say1", FOUR_POINT_LABELS),
        ("registry", 2021, "schid", None),
        ("registry", 2021, "ym1_db0_3", {1: "city", 2: "rural"}),
        ("head", 2025, "b_mood", FIVE_POINT_LABELS),
    ]
    invalid_options = [
        None,
        {"code": None, "label": "no code"},
        {"code": NAN, "label": "no code"},
    ]
    rows = []
    for col_no, (respondent, year, name, labels) in enumerate(variables, 1):
        options = [
            {"code": code, "label": label} for code, label in (labels or {}).items()
        ]
        overridden_options = [
            {"code": option["code"], "label": "yes, overruled"}
            for option in options[:1]
        ]
        rows.append(
            {
                "respondent": respondent,
                "survey_year": year,
                "source_var": name,
                "col_no": -col_no,
                "label": [None, f"{CAFE_DECOMPOSED} {name}"][col_no % 3 > 0],
                "value_labels": (
                    [*overridden_options, *invalid_options, *reversed(options)]
                    if labels or col_no % 2
                    else None
                ),
            }
        )
    return rows


def _make_definitions() -> dict[str, list[dict]]:
    headers = [["Title"], ["id", "who"]]
    sheets = {
        "link": headers + LINK_ROWS,
        "cross": headers + CROSS_RESPONDENT_ROWS,
        "memo": headers + LINK_ROWS[:1],
    }
    declared_fields = (
        *("indicator_id", "kind", "respondent", "var_w1", "var_w2"),
        *("stat_type", "link_grade", "comparable"),
    )
    return {
        "codebook": _make_codebook(),
        "mapping_sheets": [
            {"sheet": sheet, "row_no": row_no, "cells": cells}
            for sheet, rows in sheets.items()
            for row_no, cells in enumerate(rows, 1)
        ],
        "taxonomy": [
            {
                **{"respondent": respondent, "area": "Area", "question_name": name},
                **{"category_code": "C1", "category_name": "Feelings"},
                **{"topic_code": code, "topic_name": name},
            }
            for respondent in (*QUESTIONS, "head")
            for name, code in TOPICS.items()
        ],
        "declared_indicators": [
            {
                **dict(zip(declared_fields, row, strict=True)),
                **{"category_code": "C2", "category_name": "Counts"},
                **{"topic_code": f"D_{row[2]}", "topic_name": f"Declared {row[5]}"},
                **{"indicator_name": "A test", "caution": "★ Declared "},
            }
            for row in DECLARED_INDICATORS
        ],
        "decision_rules": [
            {"rule_no": rule_no, "kind": kind, "target": target, **details}
            for rule_no, (kind, target, details) in enumerate(RULES, 1)
        ],
        "code_lists": [
            {"list_name": name, "code": code, "label": label, "detail": f"About {code}"}
            for name, labels in CODE_LISTS.items()
            for code, label in labels.items()
        ],
    }


def _generate_answer(
    rng: random.Random, column: str, labels: dict | None, latent_trait: float
) -> float | None:
    stem = column[2:]
    if stem == "void":
        return rng.choice([None, NAN])
    if stem == "flat":
        return 4.0
    if rng.random() < 0.1:
        return rng.choice([None, None, NAN, -0.0, -1.0, 1.5, 9.0, 99.0])
    if stem in ("fees", "books", "hours"):
        return rng.choice(
            [0.0, 10.0, 10.0, 25.5, rng.randrange(10**5) / 100, 123456789.0]
        )
    if stem in ("fights", "drills", "hurt"):
        return rng.choice([0.0, 0.0, 0.0, 2.0])
    if stem == "tick":
        return rng.choice([None, 1.0])
    if stem in ("club", "went"):
        return float(rng.choice(list(labels)))
    scale_max = 4 if labels is FOUR_POINT_LABELS else 5
    mean_offset = -latent_trait if stem == "joy2" else latent_trait
    return float(min(scale_max, max(1, round(rng.gauss(3 + mean_offset, 0.9)))))


def _generate_forms(rng: random.Random, respondent: str, n_forms: int) -> pa.Table:
    rows = []
    for case_no in rng.sample(range(1, 10 * n_forms + 1), n_forms):
        latent_trait = rng.gauss(0, 1)
        row = {
            "case_no": case_no,
            "survey_year": rng.choices([2021, 2025, 2019], [10, 10, 1])[0],
            "schid": rng.choices(
                [HOT_SCHOOL_ID, 999, rng.choice(SCHOOL_IDS)], [10, 1, 19]
            )[0],
        }
        if respondent != "school":
            respondent_id = rng.choices(
                [None, 2**62 + 1, rng.randrange(-5, 300)], [1, 2, 27]
            )[0]
            row |= {
                ID_COLUMNS[respondent]: respondent_id,
                "remark": rng.choice(REMARKS),
            }
            row["schid"] = None if rng.random() < 0.03 else row["schid"]
        if respondent == "student":
            row["sex"] = rng.choices([1.0, 2.0, 9.0, NAN], [9, 9, 1, 1])[0]
            row["grade"] = rng.choices([1.0, 2.0, 3.0, None], [5, 5, 5, 1])[0]
            row["cc_conversion"] = rng.gauss(50 + 15 * latent_trait, 20)
            row["sc_conversion"] = rng.choice([0.0, 100.0, 100 / 3, NAN, 101.0, 62.5])
        for column, labels in _get_column_labels(respondent).items():
            row[column] = _generate_answer(rng, column, labels, latent_trait)
        rows.append(row)
    return _make_raw_table(rows)


def _make_raw_table(rows: list[dict]) -> pa.Table:
    types = {"survey_year": pa.int32(), "remark": pa.string(), "case_no": pa.int64()}
    types |= dict.fromkeys(ID_COLUMNS.values(), pa.int64())
    return pa.Table.from_pylist(
        rows, pa.schema([(name, types.get(name, pa.float64())) for name in rows[0]])
    )


def _registry(rng: random.Random) -> pa.Table:
    keys = [
        (year, school_id)
        for year in (2021, 2025)
        for school_id in (HOT_SCHOOL_ID, *SCHOOL_IDS[:-1], 500)
    ]
    rows = []
    for case_no, (year, school_id) in enumerate(
        [*keys, *keys[::7], (2019, 1), (2019, 1)], 1
    ):
        row = {"case_no": case_no, "survey_year": year, "schid": school_id}
        for prefix in ("ym1_", "ym2_"):
            for code_suffix in ("db0_1", "db0_3", "db0_4"):
                edge_case_codes = [None, NAN, 0.0, -1.0, 1.5, 3e9, 3.0]
                row[prefix + code_suffix] = rng.choice(
                    [1.0, 2.0] * 10 + edge_case_codes
                )
            for count_suffix in ("1m", "1w", "2m", "2w", "3m", "3w"):
                enrollment = rng.choices(
                    [float(rng.randrange(60)), None, NAN, -1.0], [97, 1, 1, 1]
                )[0]
                row[f"{prefix}db2_{count_suffix}"] = (
                    0.0 if school_id == 3 else enrollment
                )
        rows.append(row)
    return _make_raw_table(rows)


def _generate_uploads(rng: random.Random, n_lines: int) -> list[dict]:
    indicator_ids = [cells[0] for cells in LINK_ROWS if cells and cells[0]] + [
        row[0] for row in DECLARED_INDICATORS
    ]
    base_time = datetime(2026, 10, 1, tzinfo=timezone.utc)
    delays = [
        timedelta(seconds=seconds) for seconds in (-0.5, 0, 86_400, 86_400.25, 2e6)
    ]
    lines = []
    for line_id in rng.sample(range(10 * n_lines), n_lines):
        upload_id = rng.randrange(12)
        exported_at = base_time + timedelta(
            hours=upload_id // 2 * 12, microseconds=-(upload_id == 4)
        )
        edge_case_ids = [None, "", str(2**62 + 1), "007", ' a,"b"\n']
        lines.append(
            {
                "line_id": line_id,
                "upload_id": upload_id,
                "exported_at": exported_at,
                "received_at": exported_at
                + (delays[0] if upload_id > 7 else rng.choice(delays)),
                "survey_year": rng.choices(
                    [2021, 2025, 2026, 2062, None], [8, 8, 20, 1, 1]
                )[0],
                "respondent": rng.choice([None, "student", "nobody"]),
                "respondent_id": rng.choice(
                    [str(number) for number in range(1, 30)] + edge_case_ids
                ),
                "school_id": rng.choice([None, HOT_SCHOOL_ID, *SCHOOL_IDS[:3]]),
                "indicator_id": rng.choice(
                    [*indicator_ids, None, "", "s_joy_01", "S_JOY_01 "]
                ),
                "value": rng.choice(
                    [None, NAN, -1.0, -0.0, 1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 250.0]
                ),
                "missing_fix": rng.choice([None, None, "", "sender's, own"]),
                "region_code": rng.choice([None, -1, 0, 1, 1, 2, 7]),
                "enrollment_denominator": rng.choice(
                    [None, NAN, -5.0, 0.0, 0.1, 120.0]
                ),
            }
        )
    return lines + lines[:50] + lines[:1] * (n_lines // 2)


def write_edge_case_study(folder: Path, *, with_answers: bool = True) -> str:
    """Write the study as Parquet. With ``with_answers=False``, form, registry and upload tables are schema-only."""
    rng = random.Random(7)
    form_counts = {"student": 600, "parent": 450, "teacher": 150, "school": 120}
    raw_tables = {
        raw_table_name(respondent): _generate_forms(rng, respondent, n_forms)
        for respondent, n_forms in form_counts.items()
    }
    raw_tables["school_registry"] = _registry(rng)
    fixed_schema_tables = {
        **_make_definitions(),
        "micro_uploads": _generate_uploads(rng, 3_000 if with_answers else 0),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in raw_tables.items():
        pq.write_table(
            table if with_answers else table.slice(0, 0), folder / f"{name}.parquet"
        )
    for name, rows in fixed_schema_tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUTS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
