"""Test that a child table with multiple parents is aggregated separately for each foreign key."""

from __future__ import annotations

from tests.support import assert_same_rows
from wavetally.operators.checks import (
    RELATIONSHIPS,
    check_relationships,
    count_by_foreign_key,
)


def test_answers_are_counted_separately_by_indicator_and_school(spark):
    relationships = [rel for rel in RELATIONSHIPS if rel.child == "micro"]
    micro_df = spark.range(1_200).selectExpr(
        "string(nullif(id % 30, 0)) AS indicator_id",
        "2025 AS survey_year",
        "nullif(id div 30, 0) AS school_id",
    )
    parent_tables = {
        "dim_indicator": spark.range(25).selectExpr("string(id) AS indicator_id"),
        "dim_school": spark.range(50).selectExpr(
            "2025 AS survey_year", "id % 35 AS school_id"
        ),
    }
    key_counts = count_by_foreign_key(micro_df, relationships)
    assert [key_counts[rel].count() for rel in relationships] == [30, 40]
    assert_same_rows(
        check_relationships(spark, parent_tables, relationships, key_counts),
        check_relationships(spark, {**parent_tables, "micro": micro_df}, relationships),
    )
