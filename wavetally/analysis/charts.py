"""Reshape fact tables for the dashboard charts. Differences are computed from published values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.config import CITY, OVERALL, RURAL
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import round_exact, round_scaled
from wavetally.functions.sql import is_in
from wavetally.operators.joins import attach_group_aggregates


def _with_series_change(df: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Add the change in ``value_col`` since the indicator's previous wave (NULL unless displayed as a series)."""
    lag_expr = f"lag({value_col}) OVER (PARTITION BY indicator_id ORDER BY survey_year)"
    changes = with_columns(
        df,
        **{output_col: f"if(display_scope = 'series', {value_col} - {lag_expr}, NULL)"},
    )
    return with_columns(changes, **{output_col: round_exact(output_col, 4)})


def indicator_trend(statistics: DataFrame) -> DataFrame:
    """Return each visible indicator's overall headline value and ``change`` per wave."""
    overall = statistics.where(
        f"region_code = {OVERALL} AND display_scope != 'hidden'"
    ).select(
        *("indicator_id", "survey_year", "display_scope", "comparable"),
        *("headline_value", "headline_value_type", "n_valid"),
    )
    return _with_series_change(overall, "change", "headline_value")


def region_gap(statistics: DataFrame) -> DataFrame:
    """Compute the city-minus-rural ``gap`` and its change for each visible indicator and wave."""
    regional = statistics.where(
        f"region_code IN ({CITY}, {RURAL}) AND display_scope != 'hidden'"
    )
    pivoted = regional.groupBy("indicator_id", "survey_year", "display_scope").agg(
        *aliased_columns(
            city_value=f"max(if(region_code = {CITY}, headline_value, NULL))",
            rural_value=f"max(if(region_code = {RURAL}, headline_value, NULL))",
            city_n=f"sum(if(region_code = {CITY}, n_valid, 0))",
            rural_n=f"sum(if(region_code = {RURAL}, n_valid, 0))",
        )
    )
    gaps = with_columns(pivoted, gap=round_exact("city_value - rural_value", 4))
    return _with_series_change(gaps, "gap_change", "gap").drop("display_scope")


def distribution_shift(
    distribution: DataFrame, value_labels: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compare each option's share across the latest two years, for indicators answered in both.

    ``total_shift`` is the total variation distance between the two distributions, in percentage points.
    """
    previous_year, latest_year = years[-2:]
    year_filter = is_in("survey_year", [previous_year, latest_year])
    previous_col = f"pct_{previous_year}"
    latest_col = f"pct_{latest_year}"
    pivot_exprs = {
        f"pct_{year}": f"max(if(survey_year = {year}, pct, NULL))"
        for year in (previous_year, latest_year)
    }
    shares = (
        distribution.where(year_filter)
        .groupBy("indicator_id", "code")
        .agg(*aliased_columns(**pivot_exprs))
    )
    shift_expr = round_scaled(
        f"coalesce({latest_col}, 0) - coalesce({previous_col}, 0)", 2
    )
    shifts = attach_group_aggregates(
        with_columns(shares, shift=shift_expr),
        ["indicator_id"],
        total_shift="sum(rint(abs(shift) * 100)) / 200",
        in_both=f"count({previous_col}) > 0 AND count({latest_col}) > 0",
    )
    labels = (
        value_labels.where(f"{year_filter} AND label IS NOT NULL")
        .groupBy("indicator_id", "code")
        .agg(*aliased_columns(option_label="max_by(label, survey_year)"))
    )
    return (
        shifts.where("in_both")
        .fillna(0, [previous_col, latest_col])
        .join(labels, ["indicator_id", "code"], "left")
        .select(
            "indicator_id",
            "code",
            "option_label",
            previous_col,
            latest_col,
            "shift",
            "total_shift",
        )
    )


def cross_respondent_series(topics: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return topic scores by respondent type for each approved comparison, with their range as ``spread``."""
    comparison_respondents = (
        comparisons.where("is_valid = 'Y'")
        .selectExpr(
            "pair", "topic AS topic_name", "explode(split(pair, '-')) AS respondent"
        )
        .distinct()
    )
    window = "OVER (PARTITION BY pair, topic_name, survey_year)"
    n_series_expr = f"count(mean_scaled_100) {window}"
    spread_expr = round_scaled(
        f"max(mean_scaled_100) {window} - min(mean_scaled_100) {window}", 2
    )
    return topics.join(comparison_respondents, ["topic_name", "respondent"]).selectExpr(
        "pair",
        "topic_name AS topic",
        *("topic_code", "respondent", "survey_year", "mean_scaled_100", "mean_n_valid"),
        f"int({n_series_expr}) AS n_series",
        f"if({n_series_expr} > 1, {spread_expr}, NULL) AS spread",
    )
