"""Compute statistics per indicator and wave, overall and by region, from a tally of value counts.

No survey weights are applied. Statistics that do not apply to an indicator's type are null. In a
group with no non-null values, every statistic except ``n_valid`` and ``n_missing`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.config import OVERALL
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import accurate_sum, percent, round_exact
from wavetally.operators import ranks
from wavetally.operators.joins import broadcast_if_small
from wavetally.operators.selection import select_ranks
from wavetally.schemas import INDICATOR_KEY
from wavetally.sources.scratch import pin
from wavetally.sources.small import has_at_most_rows

MIN_VALUES_TO_TRIM = 20
TRIM_PERCENTILES = (1, 99)

# Measure columns published in the indicator fact tables.
STATISTICS = (
    *("headline_value", "n_valid", "n_missing", "mean", "sd", "median", "p25", "p75"),
    *("scaled_100", "construct_scaled_100", "top2_pct", "positive_pct"),
    *("trimmed_mean", "n_payers", "payer_pct", "payer_mean", "payer_median"),
    *("incident_total", "enrollment_total", "n_rate_schools"),
)

RATE_COLUMNS = (
    "n_valid",
    "n_rate_schools",
    "incident_total",
    "enrollment_total",
    "rate",
)

# Decimal places for the statistics that are rounded before publishing.
DECIMALS = {
    "mean": 4,
    "sd": 4,
    "scaled_100": 2,
    "construct_scaled_100": 2,
    "top2_pct": 2,
    "positive_pct": 2,
    "trimmed_mean": 4,
    "payer_pct": 2,
    "payer_mean": 4,
    "rate": 4,
}

# Headline metric to chart for each statistic type, as (SQL expression, label).
HEADLINES = {
    "likert": ("scaled_100", "scaled score"),
    "binary": ("positive_pct", "positive percent"),
    "continuous": ("coalesce(payer_median, median)", "payer median"),
    "score100": ("scaled_100", "mean score"),
    "school_count": ("mean", "mean per school"),
    "school_rate": ("rate", "per 100 students"),
}

# Each quantile as (probability, SQL expression for the number of lowest values to skip).
_QUANTILES = {
    "p25": (0.25, "0"),
    "median": (0.5, "0"),
    "p75": (0.75, "0"),
    "payer_median": (0.5, "n_not_paying"),
}
_TOTALS = {"n_not_paying": "if(value <= 0, n, 0)", "value_total": "value * n"}
_SD = "sqrt(try_divide(sum(pow(value - try_divide(value_total, n_total), 2) * n), max(n_total) - 1))"


def _count(condition: str) -> str:
    return f"sum(if({condition}, n, 0))"


def _conditional_mean(condition: str) -> str:
    return f"try_divide({accurate_sum(f'if({condition}, value, NULL)', 'n')}, {_count(condition)})"


def _for_stat_type(stat_type: str, statistic: str) -> str:
    return f"if(stat_type = '{stat_type}' AND n_valid > 0, {statistic}, NULL)"


def add_overall_rows(rows: DataFrame) -> DataFrame:
    """Emit each row with the overall region code, and again with its own region code if it has one."""
    region_codes = (
        f"if(region_code > {OVERALL}, array({OVERALL}, region_code), array({OVERALL}))"
    )
    return with_columns(rows, region_code=f"explode({region_codes})")


def _select_value_counts(tally: DataFrame, keys: Sequence[str]) -> DataFrame:
    has_value_and_enrollment = "value IS NOT NULL AND enrollment_rest IS NOT NULL"
    return tally.selectExpr(
        *keys,
        "value",
        "n",
        f"if({has_value_and_enrollment}, n, 0) AS n_paired",
        f"if({has_value_and_enrollment}, enrollment + enrollment_rest * n, NULL) AS enrollment",
    )


def _aggregate(
    counts: DataFrame, indicators: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate each group regardless of statistic type, then join the indicator's catalog row."""
    indicator_codes = F.broadcast(
        indicators.selectExpr("indicator_id", "scale_max", "positive_code")
    )
    aggregates = aliased_columns(
        n_valid=_count("value IS NOT NULL"),
        n_missing=_count("value IS NULL"),
        mean=_conditional_mean("value IS NOT NULL"),
        n_top2=_count("value IN (scale_max, scale_max - 1)"),
        n_positive=_count("value = positive_code"),
        n_payers=_count("value > 0"),
        payer_mean=_conditional_mean("value > 0"),
        n_rate_schools="sum(n_paired)",
        incident_total=accurate_sum("if(n_paired > 0, value, NULL)", "n_paired"),
        enrollment_total=accurate_sum("enrollment"),
        **extra_aggs,
    )
    aggregated_df = (
        counts.join(indicator_codes, "indicator_id").groupBy(*keys).agg(*aggregates)
    )
    return aggregated_df.join(F.broadcast(indicators), "indicator_id")


def _derive_statistics_by_type(sums: DataFrame, **extra_columns: str) -> DataFrame:
    """Derive the type-specific statistics from the unrounded aggregates."""
    score = percent("mean - scale_min", "scale_max - scale_min")
    top2 = f"if(scale_max != scale_min, {percent('n_top2', 'n_valid')}, NULL)"
    return with_columns(
        sums,
        scaled_100=f"CASE stat_type WHEN 'likert' THEN {score} WHEN 'score100' THEN mean END",
        construct_scaled_100=_for_stat_type(
            "likert", f"if(reverse_item = 'Y', 100 - {score}, {score})"
        ),
        top2_pct=_for_stat_type("likert", top2),
        positive_pct=_for_stat_type("binary", percent("n_positive", "n_valid")),
        n_payers=_for_stat_type("continuous", "n_payers"),
        payer_pct=_for_stat_type(
            "continuous", percent("n_payers", "n_valid + n_missing")
        ),
        payer_mean=_for_stat_type("continuous", "payer_mean"),
        n_rate_schools=_for_stat_type("school_rate", "n_rate_schools"),
        incident_total=_for_stat_type("school_rate", "incident_total"),
        enrollment_total=_for_stat_type("school_rate", "enrollment_total"),
        rate=_for_stat_type(
            "school_rate", percent("incident_total", "enrollment_total")
        ),
        **extra_columns,
    )


def _round_statistics(stats_df: DataFrame) -> DataFrame:
    decimals_by_column = {
        name: digits for name, digits in DECIMALS.items() if name in stats_df.columns
    }
    return with_columns(
        stats_df,
        **{
            name: round_exact(name, digits)
            for name, digits in decimals_by_column.items()
        },
    )


def summary_statistics(tally: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute the statistics that need no sorting: counts, means, scale scores, percentages and rates.

    Returns one row per indicator, year and region (0 for overall), joined to the indicator's catalog row.
    ``indicators`` is broadcast, so it should come from a ``Catalog``, which validates its size.
    """
    return _round_statistics(
        _derive_statistics_by_type(
            _aggregate(
                _select_value_counts(add_overall_rows(tally), INDICATOR_KEY),
                indicators,
                INDICATOR_KEY,
            )
        )
    )


def _aggregate_by_sorting(
    counts: DataFrame, indicators: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate low-cardinality input in a single pass over the sorted values."""
    ranked_df = ranks.rank_values_with_window(counts, keys, _TOTALS)
    quantiles = {name: ranks.quantile(*spec) for name, spec in _QUANTILES.items()}
    trimmed_mean = _conditional_mean(ranks.within_percentiles(*TRIM_PERCENTILES))
    return _aggregate(
        ranked_df, indicators, keys, sd=_SD, trimmed_mean=trimmed_mean, **quantiles
    )


def _aggregate_by_selection(
    counts: DataFrame, indicators: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate high-cardinality input: select quantiles and trim bounds first, then compute the rest without sorting."""
    lower_rank, upper_rank = ranks.percentile_position_bounds(*TRIM_PERCENTILES)
    quantile_ranks = [
        rank for spec in _QUANTILES.values() for rank in ranks.quantile_positions(*spec)
    ]
    group_aggs = aliased_columns(
        lowest_kept=ranks.value_at(lower_rank),
        highest_kept=ranks.value_at(upper_rank),
        **{name: ranks.quantile(*spec) for name, spec in _QUANTILES.items()},
        **{name: f"max({name})" for name in ("n_total", *_TOTALS)},
    )
    order_stats_df = pin(
        select_ranks(counts, keys, [lower_rank, upper_rank, *quantile_ranks], _TOTALS)
        .groupBy(*keys)
        .agg(*group_aggs)
    )
    joined_df = counts.join(broadcast_if_small(order_stats_df), list(keys), "left")
    quantiles = {name: f"max({name})" for name in _QUANTILES}
    trimmed_mean = _conditional_mean("value BETWEEN lowest_kept AND highest_kept")
    return _aggregate(
        joined_df, indicators, keys, sd=_SD, trimmed_mean=trimmed_mean, **quantiles
    )


def _exact_statistics(
    counts: DataFrame, indicators: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aggregate_fn = (
        _aggregate_by_sorting
        if has_at_most_rows(counts, ranks.MAX_ROWS_PER_SORT)
        else _aggregate_by_selection
    )
    return _derive_statistics_by_type(
        aggregate_fn(counts, indicators, keys),
        payer_median=_for_stat_type("continuous", "payer_median"),
        trimmed_mean=_for_stat_type(
            "continuous", f"if(n_valid >= {MIN_VALUES_TO_TRIM}, trimmed_mean, NULL)"
        ),
    )


def _with_headline(stats_df: DataFrame) -> DataFrame:
    value_cases = " ".join(
        f"WHEN '{stat_type}' THEN {expr}" for stat_type, (expr, _) in HEADLINES.items()
    )
    label_cases = " ".join(
        f"WHEN '{stat_type}' THEN '{label}'"
        for stat_type, (_, label) in HEADLINES.items()
    )
    return with_columns(
        stats_df,
        headline_value=f"CASE stat_type {value_cases} END",
        headline_value_type=f"CASE stat_type {label_cases} END",
    )


def all_statistics(
    tally: DataFrame, indicators: DataFrame, *, is_stored: bool = False
) -> DataFrame:
    """Compute ``summary_statistics`` plus standard deviation, exact quantiles, trimmed mean and headline value.

    The tally is scanned several times, so it is materialized first unless ``is_stored`` is true.
    """
    counts = _select_value_counts(
        add_overall_rows(tally if is_stored else pin(tally)), INDICATOR_KEY
    )
    return _with_headline(
        _round_statistics(_exact_statistics(counts, indicators, INDICATOR_KEY))
    )


def unrounded_statistics(
    tally: DataFrame, indicators: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``all_statistics`` without rounding, grouping a materialized tally by any non-null ``keys``."""
    return _with_headline(
        _exact_statistics(_select_value_counts(tally, keys), indicators, keys)
    )
