"""Tests for the handover documentation provided to dashboard developers and analysts."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from wavetally.plans.documents import data_table_names, table_definitions


def test_table_definitions_include_sizes_purposes_and_relationships(tiny_delivery):
    definitions_df = table_definitions(tiny_delivery)
    subset_df = definitions_df.where(
        "table_name IN ('micro_parent_2021', 'fact_headline', 'dim_region')"
    )
    assert collect_sorted_rows(subset_df.drop("title", "purpose", "used_for")) == [
        ("dim_region", "dimension", 1, 2, None, None, None),
        (
            "fact_headline",
            "fact",
            2,
            17,
            "dim_topic",
            "category_code + topic_code + respondent",
            "N:1",
        ),
        ("micro_parent_2021", "micro", 4, 9, "dim_indicator", "indicator_id", "N:1"),
        (
            "micro_parent_2021",
            "micro",
            4,
            9,
            "dim_school",
            "survey_year + school_id",
            "N:1",
        ),
    ]
    rows = definitions_df.collect()
    assert len({row.title for row in rows}) == len(data_table_names(tiny_delivery))
    assert all(
        row.purpose and bool(row.used_for) == bool(row.parent_table) for row in rows
    )
