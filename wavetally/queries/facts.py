"""Reports on the published statistics: results by statistic type, full fact tables and chart data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.analysis import charts, revisions, sketches
from wavetally.config import RESPONDENTS, SCHOOL
from wavetally.operators import facts
from wavetally.operators.items import Item
from wavetally.operators.statistics import (
    RATE_COLUMNS,
    all_statistics,
    summary_statistics,
)
from wavetally.plans.star import FactBuilder, item_statistics, topic_scores
from wavetally.queries._support import write_and_read_back, publish_to_scratch
from wavetally.schemas import INDICATOR_KEY
from wavetally.sources.scratch import pin
from wavetally.study import Study


def _load_tally_and_catalog(
    spark: SparkSession,
    folder: str,
    where: Callable[[Item], bool] | None = None,
    respondents: Sequence[str] = RESPONDENTS,
) -> tuple[DataFrame, DataFrame]:
    study = Study.from_folder(spark, folder).prepare(respondents, schools=True)
    return study.tally(study.items(respondents, where)), study.catalog.indicators


def _compute_statistics(
    spark: SparkSession, folder: str, where: Callable[[Item], bool] | None = None
) -> DataFrame:
    study = Study.from_folder(spark, folder).prepare(schools=True)
    return item_statistics(study, study.items(where=where))


def _stat_type_filter(*stat_types: str) -> Callable[[Item], bool]:
    return lambda item: item.stat_type in stat_types


def indicator_descriptives(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, mean, standard deviation and exact quartiles per wave, overall and by region."""
    return _compute_statistics(spark, folder).selectExpr(
        *INDICATOR_KEY, "n_valid", "n_missing", "mean", "sd", "p25", "median", "p75"
    )


def likert_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 0-100 Likert scores, with and without reverse scoring, and the top-two-box share."""
    return summary_statistics(
        *_load_tally_and_catalog(spark, folder, _stat_type_filter("likert"))
    ).selectExpr(
        *INDICATOR_KEY, "n_valid", "scaled_100", "construct_scaled_100", "top2_pct"
    )


def binary_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of positive answers to yes/no and checkbox items."""
    return summary_statistics(
        *_load_tally_and_catalog(spark, folder, _stat_type_filter("binary"))
    ).selectExpr(*INDICATOR_KEY, "n_valid", "n_positive", "positive_pct")


def spending_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payer statistics and the trimmed mean for spending and other continuous items."""
    return _compute_statistics(
        spark, folder, _stat_type_filter("continuous")
    ).selectExpr(
        *INDICATOR_KEY,
        *(
            "n_valid",
            "n_missing",
            "n_payers",
            "payer_pct",
            "payer_mean",
            "payer_median",
        ),
        "trimmed_mean",
    )


def score_and_count_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean test scores per student and mean counts per school."""
    inputs = _load_tally_and_catalog(
        spark, folder, _stat_type_filter("score100", "school_count")
    )
    return summary_statistics(*inputs).selectExpr(
        *INDICATOR_KEY,
        *("stat_type", "n_valid", "n_missing"),
        "if(stat_type = 'score100', scaled_100, mean) AS headline_value",
    )


def incident_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incidents per 100 students as a ratio of sums over schools that have both values."""
    inputs = _load_tally_and_catalog(
        spark, folder, _stat_type_filter("school_rate"), [SCHOOL]
    )
    return summary_statistics(*inputs).selectExpr(*INDICATOR_KEY, *RATE_COLUMNS)


def fact_indicator_wave(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main fact table after publishing it along with a copy of its regional rows."""
    study = Study.from_folder(spark, folder).prepare(schools=True, captions=True)
    statistics = item_statistics(study, study.items())
    fact_table = pin(
        facts.format_fact_table(statistics, "fact_indicator_wave", study.captions)
    )
    tables = {
        "fact_indicator_wave": fact_table,
        "fact_indicator_wave_region": facts.filter_regional_rows(fact_table),
    }
    return publish_to_scratch(spark, tables).read("fact_indicator_wave")


def fact_indicator_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the answer distribution of each Likert and binary item per wave."""
    study = Study.from_folder(spark, folder).prepare(captions=True)
    tally = study.tally(study.items(where=lambda item: item.is_coded), by_region=False)
    return FactBuilder.of_study(study).distribution_fact(tally)


def fact_topic_wave(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's score, the unweighted mean of its items, per respondent type and wave."""
    study = Study.from_folder(spark, folder).prepare(captions=True)
    return FactBuilder.of_study(study).topic_fact(topic_scores(study))


def fact_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Rank topics by the size of their score change between the latest two waves."""
    study = Study.from_folder(spark, folder).prepare(captions=True)
    headlines = FactBuilder.of_study(study).headline_fact(topic_scores(study))
    return write_and_read_back(spark, "fact_headline", headlines)


def indicator_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visible indicator's headline value and change per wave, for the trend chart."""
    study = Study.from_folder(spark, folder).prepare(schools=True)
    visible_items = study.items(where=lambda item: not item.is_hidden)
    # The chart has no regional breakdown, so only rate items need the join to the school registry.
    rate_items = [item for item in visible_items if item.stat_type == "school_rate"]
    non_rate_items = [item for item in visible_items if item.stat_type != "school_rate"]
    tally = study.tally(non_rate_items, by_region=False).unionByName(
        study.tally(rate_items)
    )
    return charts.indicator_trend(all_statistics(tally, study.catalog.indicators))


def region_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap between urban and rural schools and its change, for the regional chart."""
    return charts.region_gap(
        _compute_statistics(spark, folder, lambda item: not item.is_hidden)
    )


def distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each answer option's share between the two waves, for the item chart."""
    study = Study.from_folder(spark, folder)
    items = study.items(where=lambda item: item.is_coded and not item.is_hidden)
    series_indicators = study.catalog.indicators.where("display_scope = 'series'")
    distribution = facts.answer_distribution(
        study.tally(items, by_region=False), series_indicators
    )
    return charts.distribution_shift(
        distribution, study.catalog.value_labels, study.years
    )


def cross_respondent_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic scores of comparable respondent types, for the multi-series chart."""
    study = Study.from_folder(spark, folder)
    return charts.cross_respondent_series(
        topic_scores(study), study.definitions.cross_respondent
    )


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the rules for reverse-scored, misfit and faulty items change the headline ranking."""
    return revisions.rule_change_impact(Study.from_folder(spark, folder))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and trimming bounds of amounts and scores, for a quick preview."""
    return sketches.approximate_quantiles(
        Study.from_folder(spark, folder).prepare(schools=True)
    )


def approx_respondent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of people and schools per topic."""
    study = Study.from_folder(spark, folder).prepare(schools=True)
    return sketches.approximate_respondent_counts(study)
