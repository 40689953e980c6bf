"""Test that physical plans scale to large inputs and that large-input code paths return correct results."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_statement
from wavetally.errors import TooLargeError
from wavetally.operators import joins
from wavetally.operators.joins import LookupTable
from wavetally.queries.registry import REPORTS
from wavetally.sources.small import fetch_rows, has_at_most_rows

KEYS = ["person", "item"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows and a lookup table. A third of the rows share one key, and a sixth have a null key."""
    skewed_df = spark.range(6_000, numPartitions=4).selectExpr(
        "id AS case_no",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1500 END AS person",
        "if(id % 3 = 0, 0, id % 7) AS item",
    )
    lookup_df = spark.range(200).selectExpr(
        "id div 5 AS person", "id % 5 AS item", "id AS found"
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [1_000, 100, 0], ids=["broadcast", "prefiltered", "salted"]
)
def test_all_lookup_strategies_match_plain_join(skewed, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    skewed_df, lookup_df = skewed
    expected_df = skewed_df.join(lookup_df, KEYS, how)
    assert_same_rows(
        LookupTable(lookup_df, KEYS, ["person"])
        .join(skewed_df, how)
        .select(*expected_df.columns),
        expected_df,
    )


def test_salting_distributes_hot_and_null_keys_evenly(skewed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df, lookup_df = skewed
    joined_df = (
        LookupTable(lookup_df, KEYS)
        .join(skewed_df, "left")
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.25 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize("name", ["likert_scores", "unique_key_check"])
def test_reports_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(REPORTS[name](spark, odd_folder), run_statement(name, odd_folder))


def test_tally_prunes_columns_and_shuffles_only_partial_counts(study):
    plan = get_physical_plan(
        study.tally(study.items(where=lambda item: item.indicator_id == "P_FEES"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")
    assert "EqualTo(survey_year,2021)" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "survey_year:int,schid:bigint,a_fees:double",
        "survey_year:int,schid:bigint,b_fees:double",
    ]


@pytest.mark.parametrize(
    "name", ["answers_cleaned", "respondent_topic_scores", "remarks_normalize"]
)
def test_row_level_reports_avoid_shuffles_and_python_udfs(spark, odd_folder, name):
    plan = get_physical_plan(REPORTS[name](spark, odd_folder))
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


def test_row_limit_checks_are_exact_and_never_truncate(spark):
    df = spark.range(10)
    assert has_at_most_rows(df, 10) and not has_at_most_rows(df, 9)
    assert len(fetch_rows(df, "numbers", 10)) == 10
    with pytest.raises(TooLargeError, match="9 rows of numbers"):
        fetch_rows(df, "numbers", 9)
