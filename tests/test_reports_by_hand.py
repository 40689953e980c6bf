"""Test metadata and coverage reports against hand-computed results for the tiny study plus a few synthetic rows."""

from __future__ import annotations

import pytest

from tests.support import copy_study, collect_sorted_rows
from wavetally.queries.registry import REPORTS

BLANK_CELLS_SQL = ", ".join(["''"] * 9)
EXTRA_ROWS = {
    "mapping_sheets": f"""
        ('link', 2, ['heading']), ('link', 20, ['', 'spacer']),
        ('link', 21, ['SHORT', 'student', NULL, 'Area', 'Café ']),
        ('link', 22, ['LOST_TOO', 'student', '', 'Area', 'Unclassified']),
        ('cross', 1, ['heading', 'kept']), ('cross', 6, [NULL, 'kept']),
        ('cross', 3, ['x', 'kept', 'student-parent', 'Joy', {BLANK_CELLS_SQL}, '5', ' ★ fine★ ']),
        ('cross', 4, ['x', 'broken(teacher unselected)', 'student-teacher', 'Joy']),
        ('cross', 5, ['x', 'Kept', 'parent-teacher'])""",
    "code_lists": """
        ('category', 'C2', 'Empty', 'teachers', 'internal'), ('foundation', '1', 'public', NULL, NULL),
        ('wave', '2025', 'Second', 'W2', NULL), ('wave', '2021', 'First', 'W1', NULL),
        ('wave', 'soon', 'Third', 'W3', NULL), ('region', '02', 'padded', NULL, NULL)""",
    "school_answers": "(6, 2025, 1, 6), (7, 2025, 2, 4), (8, 2025, 2, 5)",
}


@pytest.fixture(scope="module")
def report(spark, tiny_folder, tmp_path_factory):
    table_queries = {
        table: f"FROM {table} UNION ALL VALUES {rows}"
        for table, rows in EXTRA_ROWS.items()
    }
    folder = copy_study(
        tiny_folder, tmp_path_factory.mktemp("extended") / "study", **table_queries
    )
    return lambda name, *columns, where="true": collect_sorted_rows(
        REPORTS[name](spark, folder).where(where), *columns
    )


def test_codebook_read(report):
    assert report(
        "codebook_read", where="survey_year = 2025 AND source_var IN ('fights', 'joy')"
    ) == [
        ("school", 2025, "fights", "About fights", None, None),
        ("student", 2025, "joy", "About joy", 1, "not at all"),
        ("student", 2025, "joy", "About joy", 2, "seldom"),
        ("student", 2025, "joy", "About joy", 3, "at times"),
        ("student", 2025, "joy", "About joy", 4, "often"),
        ("student", 2025, "joy", "About joy", 5, ""),
    ]


def test_link_sheet_read(report):
    rows = report("link_sheet_read")
    assert [row[0] for row in rows] == [*range(3, 13), 21, 22]
    assert rows[6] == (
        9,
        "NEW_01",
        "student",
        "Part",
        "Area",
        "Other",
        "",
        "—",
        "friends",
        "④",
        "5→5",
        "",
        "",
        "",
    )
    assert rows[10] == (21, "SHORT", "student", "", "Area", "Café ", *[""] * 8)


def test_unmapped_questions(report):
    assert report("unmapped_questions") == [
        ("student", "Area", "Café ", 1, 21),
        ("student", "Area", "Unclassified", 2, 12),
    ]


def test_cross_respondent_pairs(report):
    assert report("dim_cross_respondent") == [
        ("parent-teacher", None, "N", "Kept", None, None),
        ("student-parent", "Joy", "Y", None, "5", "fine"),
        ("student-teacher", "Joy", "N", "teacher not asked", None, None),
    ]


def test_code_dimensions(report):
    assert report("code_dimensions") == [
        ("dim_category", "C1", "Life", None, None, "provisional"),
        ("dim_category", "C2", "Empty", "teachers", None, "provisional"),
        ("dim_region", "1", "city", None, None, None),
        ("dim_wave", "2021", "First", "W1", 1, None),
        ("dim_wave", "2025", "Second", "W2", 2, None),
    ]


def test_dim_school_flags_respondent_coverage(report):
    assert report("dim_school") == [
        (2021, 1, 1, 1, 3, "city", "public", None, "Y", "Y", "N", "Y", 60),
        (2021, 2, 2, 1, 3, None, "public", None, "Y", "Y", "N", "Y", 240),
        (2025, 1, 2, 1, 3, None, "public", None, "Y", "N", "N", "Y", 120),
        (2025, 2, 2, 1, 3, None, "public", None, "Y", "N", "N", "Y", None),
    ]


def test_school_conflict_counts(report):
    assert report("school_conflict_counts") == [
        (2021, 2, 2, 0, 0, 0),
        (2025, 6, 3, 2, 1, 1),
    ]


def test_respondent_counts(report):
    assert report("respondent_counts") == [
        *(("parent", 2021, 3, 2, 4), ("parent", 2025, 1, 1, 1)),
        *(("school", 2021, 2, 2, 2), ("school", 2025, 3, 3, 3)),
        *(("student", 2021, 4, 2, 4 * 8), ("student", 2025, 4, 2, 4 * 9)),
    ]


def test_category_counts(report):
    assert report("category_counts") == [
        ("C1", "Life", None, 11),
        ("C2", "Empty", "teachers", 0),
    ]


def test_handover_summary(report):
    expected = {
        **{
            "n_dim_tables": 8,
            "n_fact_tables": 5,
            "n_micro_tables": 6,
            "n_micro_rows": 78,
        },
        **{
            "n_indicators": 11,
            "n_comparable": 5,
            "n_conditional": 3,
            "n_not_comparable": 3,
        },
        **{
            "n_categories": 2,
            "n_visible_categories": 1,
            "n_visible_topics": 4,
            "n_pairs": 3,
            "n_valid_pairs": 1,
        },
        # Ten indicators have two regions in 2021. In 2025, ten have one region and the parent indicator has none.
        **{"n_fact_rows": 10 * 3 + 10 * 2 + 1, "n_fact_topics": 3, "n_headlines": 2},
    }
    assert report("handover_summary", *expected) == [tuple(expected.values())]


def test_value_labels_are_wave_specific(report):
    assert report(
        "dim_value_label",
        where="code IN (1, 5, 7) AND indicator_id IN ('JOY_01', 'JOY_05', 'NEW_01')",
    ) == [
        *(("JOY_01", 2021, 1, "never"), ("JOY_01", 2021, 5, "always")),
        *(("JOY_01", 2025, 1, "not at all"), ("JOY_01", 2025, 5, None)),
        *(("JOY_05", 2021, 1, "never"), ("JOY_05", 2021, 5, "always")),
        *(
            ("JOY_05", 2025, 1, "step 1"),
            ("JOY_05", 2025, 5, "step 5"),
            ("JOY_05", 2025, 7, "step 7"),
        ),
        *(("NEW_01", 2025, 1, "never"), ("NEW_01", 2025, 5, "always")),
    ]


def test_visible_topics(report):
    assert report("dim_topic") == [
        ("C1", "Life", "T1", "Joy", "student"),
        ("C1", "Life", "T1B", "Peers", "student"),
        ("C1", "Life", "T2", "Other", "parent"),
        ("C1", "Life", "T2", "Other", "student"),
        ("C1", "Life", "T3", "Figures", "school"),
        ("C1", "Life", "T3", "Figures", "student"),
    ]


def test_quality_matrix(report):
    metric_columns = [
        f"{metric}_{year}"
        for year in (2021, 2025)
        for metric in ("n_valid", "n_missing", "mean")
    ]
    assert report("quality_matrix", "indicator_id", *metric_columns) == [
        ("CLUB", 3, 1, 1.6667, 3, 1, 1.3333),
        ("FEES", 3, 1, 23.3333, 0, 1, None),
        ("FIGHTS", 2, 0, 6, 2, 1, 3.5),
        ("JOY_01", 4, 0, 3, 4, 0, 3.75),
        ("JOY_02", 4, 0, 3.5, 3, 1, 2.3333),
        ("JOY_03", 4, 0, 3, 3, 1, 2),
        ("JOY_04", 4, 0, 3, 4, 0, 3.75),
        ("JOY_05", 4, 0, 3.5, 3, 1, 3),
        ("JOY_06", 4, 0, 3, 4, 0, 3.75),
        ("NEW_01", None, None, None, 3, 1, 2),
        ("TEST", 2, 2, 50, 3, 1, 60),
    ]


def test_exclusion_report(report):
    assert report(
        "exclusion_report", "indicator_id", "link_grade", "data_issue", "reason"
    ) == [
        ("JOY_05", "③", None, "measured_differently"),
        ("JOY_06", "①", "Miscoded", "data_issue"),
        ("NEW_01", "④", None, "one_wave_only"),
    ]


def test_codebook_profile(report):
    options = "1)not at all / 2)seldom / 3)at times / 4)often / 5)"
    assert report(
        "codebook_profile",
        where="survey_year = 2025 AND source_var IN ('club', 'fights', 'joy')",
    ) == [
        (
            "school",
            2025,
            "fights",
            "About fights",
            "continuous",
            None,
            None,
            6,
            0,
            1,
            6,
            4.5,
        ),
        (
            "student",
            2025,
            "club",
            "About club",
            "categorical",
            2,
            "1)yes / 2)no",
            3,
            1,
            1,
            2,
            1.333,
        ),
        (
            "student",
            2025,
            "joy",
            "About joy",
            "categorical",
            5,
            options,
            4,
            0,
            2,
            5,
            3.75,
        ),
    ]


def test_unique_key_check_reports_duplicates(report):
    assert report("unique_key_check") == [
        ("micro", "FEES", 2021, "1", 2, 1),
        ("registry", None, 2021, "1", 2, None),
    ]
