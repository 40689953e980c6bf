"""Test that rank selection within sketch-derived brackets returns exactly the same values as a full sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from wavetally import schemas
from wavetally.frames import aliased_columns
from wavetally.operators import ranks, selection, statistics
from wavetally.operators.micro import to_tally_rows
from wavetally.operators.selection import select_ranks
from wavetally.sources.small import create_small_dataframe

QUANTILES = (0, 0.01, 0.25, 0.5, 0.99, 1)


def make_distributions():
    rng = np.random.default_rng(7)
    return {
        "wide": rng.lognormal(5, 3, 3000),
        "narrow": 1e9 + rng.random(3000) / 1000,
        "neighbouring doubles": 1 + np.arange(3000) * np.finfo(float).eps,
        "both signs": np.append(rng.normal(0, 1e-200, 1000), [0.0, -0.0] * 300),
        "one hot value": np.append(rng.normal(5, 0.001, 1000), [5.0] * 2000),
        "extremes": np.array(
            [-np.inf, -1.7e308, -5e-324, 5e-324, 1.7e308, 1.71e308, np.inf, np.inf]
        ),
        "single": np.array([3.0]),
    }


@pytest.mark.parametrize(
    "max_rows_per_sort", [10**6, 2], ids=["first brackets", "refined brackets"]
)
def test_select_ranks_matches_full_sort(spark, monkeypatch, max_rows_per_sort):
    monkeypatch.setattr(ranks, "MAX_ROWS_PER_SORT", max_rows_per_sort)
    rows = [{"name": "no values", "value": None, "n": 4}]
    expected = []
    for name, values in sorted(make_distributions().items()):
        weights = np.arange(len(values)) % 3 + 1
        rows += [
            {"name": name, "value": value, "n": n}
            for value, n in zip([*values, None], [*weights, 9])
        ]
        sorted_values = np.sort(np.repeat(values, weights))
        expected.append(
            (
                name,
                *(
                    sorted_values[int(quantile * (len(sorted_values) - 1))]
                    for quantile in QUANTILES
                ),
            )
        )

    positions = [ranks.quantile_positions(quantile)[0] for quantile in QUANTILES]
    selected_df = select_ranks(
        create_small_dataframe(spark, rows, "name string, value double, n bigint"),
        ["name"],
        positions,
    )
    actual_df = selected_df.groupBy("name").agg(
        *aliased_columns(
            **{f"at_{i}": ranks.value_at(pos) for i, pos in enumerate(positions)}
        )
    )
    assert collect_sorted_rows(actual_df) == expected


def test_high_cardinality_statistics_match_full_sort_and_materialize_only_brackets(
    spark, monkeypatch
):
    amounts = np.append(np.random.default_rng(3).lognormal(4, 1, 60_000), [0.0] * 9_000)
    micro_df = spark.createDataFrame(pa.table({"value": [*amounts, None]})).selectExpr(
        *(
            "'FEES' AS indicator_id",
            "2025 AS survey_year",
            "value",
            "double(NULL) AS enrollment_denominator",
        ),
        "CASE WHEN value IS NULL THEN 3 WHEN value = 0 THEN 2 WHEN value < 50 THEN 1 END AS region_code",
    )
    catalog_rows = [{"indicator_id": "FEES", "stat_type": "continuous"}]
    catalog_df = create_small_dataframe(
        spark, catalog_rows, schemas.DIMENSIONS["dim_indicator"]
    )

    def compute_statistics():
        stats_df = statistics.all_statistics(
            to_tally_rows(micro_df), catalog_df, is_stored=True
        )
        return (
            stats_df.select("region_code", *statistics.STATISTICS)
            .toArrow()
            .sort_by("region_code")
        )

    sort_stats = compute_statistics()
    pinned_dfs = []
    original_pin = selection.pin
    monkeypatch.setattr(ranks, "MAX_ROWS_PER_SORT", 1_000)
    for module in (selection, statistics, ranks):
        monkeypatch.setattr(
            module,
            "pin",
            lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
        )
    selection_stats = compute_statistics()
    assert_same_rows(selection_stats, sort_stats, tolerance=0)
    assert 0 < sum(df.count() for df in pinned_dfs) < 40

    overall, (low, *quartiles, high) = selection_stats.to_pylist()[0], np.quantile(
        amounts, [0.01, 0.25, 0.5, 0.75, 0.99]
    )
    assert [overall[name] for name in ("p25", "median", "p75")] == pytest.approx(
        quartiles, rel=1e-14
    )
    assert overall["payer_median"] == pytest.approx(
        np.median(amounts[amounts > 0]), rel=1e-14
    )
    assert overall["trimmed_mean"] == round(
        amounts[(low <= amounts) & (amounts <= high)].mean(), 4
    )
