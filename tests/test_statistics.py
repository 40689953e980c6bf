"""Worked examples of the statistics, topic scores and headlines."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from wavetally import schemas
from wavetally.frames import aliased_columns
from wavetally.operators import facts
from wavetally.operators.micro import to_tally_rows, consolidate_tally, tally_microdata
from wavetally.operators.ranks import quantile, rank_values, within_percentiles
from wavetally.operators.statistics import all_statistics
from wavetally.sources.small import create_small_dataframe

LIKERT = {"stat_type": "likert", "scale_min": 1, "scale_max": 5}

# Case name -> (indicator definition, answers, expected statistics). Rate answers are (value, denominator) pairs.
EXAMPLES = {
    "zero is a score": (
        {"stat_type": "score100"},
        [0, 50, 100, None],
        {
            "headline_value": 50,
            "n_valid": 3,
            "n_missing": 1,
            "n_payers": None,
            "sd": 50,
            "p25": 25,
        },
    ),
    "reversal only affects the construct score": (
        {**LIKERT, "reverse_item": "Y"},
        [1, 1, 3, None],
        {
            "scaled_100": 16.67,
            "construct_scaled_100": 83.33,
            "headline_value": 16.67,
            "top2_pct": 0,
        },
    ),
    "equal bounds give no score": (
        {**LIKERT, "scale_max": 1},
        [1],
        {"scaled_100": None, "top2_pct": None, "mean": 1, "sd": None},
    ),
    "a rate sums the same schools above and below": (
        {"stat_type": "school_rate"},
        [(10, 100), (0, 300), (None, 1000), (999, None)],
        {
            "headline_value": 2.5,
            "incident_total": 10,
            "enrollment_total": 400,
            "n_rate_schools": 2,
        },
    ),
    "a rate needs a denominator": (
        {"stat_type": "school_rate"},
        [(1, 0), (0, None)],
        {"headline_value": None, "n_rate_schools": 0, "n_valid": 2},
    ),
    "zero is a count": (
        {"stat_type": "school_count"},
        [0, 10, None],
        {"headline_value": 5},
    ),
    "filled zeros are answers": (
        {"stat_type": "binary", "positive_code": 1},
        [1, 0, 0, None],
        {"positive_pct": 33.33},
    ),
    "no positive code": ({"stat_type": "binary"}, [1], {"positive_pct": 0}),
    "payers are a share of all rows": (
        {"stat_type": "continuous"},
        [0, 10, 30, None],
        {"n_payers": 2, "payer_pct": 50, "payer_median": 20, "trimmed_mean": None},
    ),
    "without payers the median is the headline": (
        {"stat_type": "continuous"},
        [0, 0],
        {"n_payers": 0, "payer_median": None, "headline_value": 0},
    ),
    "trimming drops both ends": (
        {"stat_type": "continuous"},
        [*range(1, 20), 1000],
        {"trimmed_mean": 10.5},
    ),
    "ties at a trimming bound stay": (
        {"stat_type": "continuous"},
        [0, 0, *[1] * 16, 7, 7],
        {"trimmed_mean": 1.5},
    ),
    "nothing but counts without values": (
        {"stat_type": "continuous"},
        [None, None],
        {
            "n_valid": 0,
            "n_missing": 2,
            "n_payers": None,
            "headline_value_type": "payer median",
        },
    ),
}


@pytest.fixture(scope="module")
def statistics(spark):
    indicators, micro_rows = [], []
    for name, (definition, answers, _) in EXAMPLES.items():
        indicators.append({"indicator_id": name, **definition})
        for answer in answers:
            value, enrollment = answer if isinstance(answer, tuple) else (answer, None)
            key = {"indicator_id": name, "survey_year": 2025}
            micro_rows.append(
                {**key, "value": value, "enrollment_denominator": enrollment}
            )
    statistics_df = all_statistics(
        tally_microdata(create_small_dataframe(spark, micro_rows, schemas.MICRO)),
        create_small_dataframe(spark, indicators, schemas.DIMENSIONS["dim_indicator"]),
    )
    return {row.indicator_id: row for row in statistics_df.collect()}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(statistics, name):
    expected = EXAMPLES[name][2]
    assert {column: statistics[name][column] for column in expected} == expected


def test_headlines_compare_latest_two_waves_and_rank_ties_equally(spark):
    scores_by_topic = {
        "A": (50, 55),
        "B": (60, 55),
        "C": (0, 2),
        "D": (40, 40),
        "E": (None, 9),
        "N": (1, 99),
    }
    rows = [
        {
            **{"topic_code": code, "respondent": "student", "survey_year": year},
            **{"mean_scaled_100": score, "comparable": "N" if code == "N" else "Y"},
        }
        for code, scores in scores_by_topic.items()
        for year, score in zip((2017, 2021, 2025), (77, *scores), strict=True)
    ]
    topics_df = create_small_dataframe(spark, rows, schemas.FACTS["fact_topic_wave"])
    headlines_df = facts.headlines(topics_df, [2025, 2017, 2021])
    assert collect_sorted_rows(
        headlines_df, "topic_code", "abs_delta_rank", "delta_pct", "direction"
    ) == [
        ("A", 1, 10, "up"),
        ("B", 1, -8.33, "down"),
        ("C", 3, None, "up"),
        ("D", 4, 0, "flat"),
    ]


@pytest.mark.parametrize("max_rows_per_sort", [10**6, 10])
def test_ranks_are_exact_regardless_of_partitioning(spark, setting, max_rows_per_sort):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    groups = {
        "narrow": [1e9 + rng.random() for _ in range(900)],
        "one hot value": [5.0] * 500 + [rng.gauss(5, 9) for _ in range(301)],
        "single": [3.0],
    }
    rows = [
        {"name": name, "value": x, "n": 1}
        for name, xs in groups.items()
        for x in [*xs, None]
    ]
    counts_df = create_small_dataframe(
        spark, rows, "name string, value double, n bigint"
    )
    ranked_df = rank_values(counts_df, ["name"], max_rows_per_sort=max_rows_per_sort)
    actual_df = ranked_df.groupBy("name").agg(
        *aliased_columns(
            p25=quantile(0.25),
            p90=quantile(0.9),
            kept=f"sum(if({within_percentiles(1, 99)}, n, 0))",
        )
    )
    assert actual_df.count() == len(groups)
    for name, p25, p90, n_within_bounds in actual_df.collect():
        values = np.array(groups[name])
        low, high = np.quantile(values, [0.01, 0.99])
        assert [p25, p90] == pytest.approx(np.quantile(values, [0.25, 0.9]), rel=1e-14)
        assert n_within_bounds == ((low <= values) & (values <= high)).sum()
    if max_rows_per_sort == 10:
        assert ranked_df.where("name = 'narrow'").select("slice").distinct().count() > 3


def test_tally_aggregates_across_enrollment_sizes_and_retracts_exactly(spark):
    def make_schools_df(*enrollments):
        rows = [
            {"indicator_id": "rate", "value": 1.0, "enrollment_denominator": size}
            for size in enrollments
        ]
        return create_small_dataframe(spark, rows, schemas.MICRO)

    retracted_enrollments = (0.1, 7.3, 1e300, float("inf"), 100.0)
    tally_df = tally_microdata(
        make_schools_df(
            200.0, 300.0, 400.0, 2.5, 4.5, 0.0, -1.0, None, *retracted_enrollments
        )
    )
    net_df = consolidate_tally(
        tally_df.unionByName(
            to_tally_rows(make_schools_df(*retracted_enrollments), "-1")
        )
    )
    assert collect_sorted_rows(net_df, "enrollment_rest", "n", "enrollment") == [
        (None, 3, 0),
        (0, 3, 900),
        (0.5, 2, 6),
    ]
