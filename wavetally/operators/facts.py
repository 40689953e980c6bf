"""Build the five fact tables: indicators, regional indicators, distributions, topics and headlines.

Rounding at each stage is intentional. Topics average the rounded item scores, and headlines subtract
the rounded topic scores, so that each step can be reproduced from the published figures. All inputs
are already aggregated, so their size scales with the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally import schemas
from wavetally.config import OVERALL
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import mean_of_hundredths, percent, round_scaled
from wavetally.functions.sql import is_in
from wavetally.operators.captions import CodeLabels
from wavetally.operators.items import CODED_TYPES
from wavetally.operators.joins import attach_group_aggregates
from wavetally.schemas import TOPIC_KEY

CANDIDATE = "candidate"

_TOPIC_NAMES = ("category_code", "category_name", "topic_name")
_INDICATOR_ORDER = (
    "category_code",
    "topic_code",
    "indicator_id",
    "survey_year",
    "region_code",
)

# Output sort order of each table.
SORT_ORDERS = {
    "fact_indicator_wave": _INDICATOR_ORDER,
    "fact_indicator_wave_region": _INDICATOR_ORDER,
    "fact_indicator_dist": ("indicator_id", "survey_year", "code"),
    "fact_topic_wave": ("category_code", "topic_code", "survey_year", "respondent"),
    "fact_headline": ("abs_delta_rank", "topic_code", "respondent"),
}


def answer_distribution(value_counts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute the count ``n_valid`` and share ``pct`` of each observed ``code`` per coded indicator and year."""
    coded_ids = indicators.where(is_in("stat_type", CODED_TYPES)).select("indicator_id")
    counts = (
        value_counts.where("value IS NOT NULL")
        .join(F.broadcast(coded_ids), "indicator_id", "left_semi")
        .groupBy("indicator_id", "survey_year", *aliased_columns(code="value"))
        .agg(*aliased_columns(n_valid="sum(n)"))
    )
    # Avoid a window function: an unlabelled item can have an unbounded number of distinct codes.
    with_totals = attach_group_aggregates(
        counts, ["indicator_id", "survey_year"], total="sum(n_valid)"
    )
    return with_columns(
        with_totals, pct=round_scaled(percent("n_valid", "total"), 2)
    ).drop("total")


def label_distribution(
    distribution: DataFrame, indicators: DataFrame, value_labels: DataFrame
) -> DataFrame:
    """Add the catalog columns and each code's ``option_label`` for that wave, if any."""
    labels = value_labels.withColumnRenamed("label", "option_label")
    return distribution.join(F.broadcast(indicators), "indicator_id").join(
        labels, ["indicator_id", "survey_year", "code"], "left"
    )


def topic_scores(statistics: DataFrame) -> DataFrame:
    """Compute the unweighted mean of eligible indicator scores per topic, respondent type and year.

    Only overall rows are used, since regional rows would double-count every answer. A topic
    inherits the lowest comparability among those indicators.
    """
    eligible = statistics.where(f"region_code = {OVERALL} AND include_topic_mean = 'Y'")
    return eligible.groupBy(*TOPIC_KEY, "survey_year").agg(
        *aliased_columns(
            n_indicators="count(*)",
            mean_scaled_100=mean_of_hundredths("construct_scaled_100"),
            mean_n_valid="rint(sum(n_valid) / count(*))",
            comparable="""CASE
                WHEN bool_or(comparable = 'N') THEN 'N'
                WHEN bool_or(comparable = 'conditional') THEN 'conditional'
                ELSE 'Y'
            END""",
            **{name: f"min_by({name}, indicator_id)" for name in _TOPIC_NAMES},
        )
    )


def topic_change_between_waves(topics: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the score change between the latest two ``years`` for each topic comparable in both."""
    comparable_topics = topics.where(f"""{is_in('survey_year', sorted(years)[-2:])}
        AND mean_scaled_100 IS NOT NULL AND comparable != 'N'""")
    latest_wave_columns = (*_TOPIC_NAMES, "mean_n_valid")
    pairs = comparable_topics.groupBy(*TOPIC_KEY).agg(
        *aliased_columns(
            prev_year="min(survey_year)",
            curr_year="max(survey_year)",
            prev_value="min_by(mean_scaled_100, survey_year)",
            curr_value="max_by(mean_scaled_100, survey_year)",
            **{name: f"max_by({name}, survey_year)" for name in latest_wave_columns},
        )
    )
    delta = round_scaled("curr_value - prev_value", 2)
    return with_columns(
        pairs.where("prev_year < curr_year"),
        delta=delta,
        delta_pct=round_scaled(percent(delta, "prev_value"), 2),
        direction=f"CASE signum({delta}) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END",
    )


def headlines(topics: DataFrame, years: Sequence[int]) -> DataFrame:
    """Rank ``topic_change_between_waves`` rows by absolute delta as headline candidates; ties share a rank."""
    return with_columns(
        topic_change_between_waves(topics, years),
        abs_delta_rank="rank() OVER (PARTITION BY curr_year ORDER BY abs(delta) DESC)",
        selection_status=f"'{CANDIDATE}'",
    )


def attach_topic_notes(topics: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the ``caution`` note for each topic and respondent type."""
    return topics.join(notes, list(TOPIC_KEY), "left")


def filter_regional_rows(facts: DataFrame) -> DataFrame:
    """Return the per-region indicator facts, excluding the overall rows."""
    return facts.where(f"region_code != {OVERALL}")


def format_fact_table(
    df: DataFrame, table_name: str, code_labels: CodeLabels
) -> DataFrame:
    """Add the study, wave and region labels, and select the schema columns of ``table_name``."""
    region_label = code_labels.label("region", "region_code")
    label_exprs = {
        **code_labels.stamp(),
        "wave_name": code_labels.label("wave", "survey_year"),
        "region_name": f"if(region_code = {OVERALL}, 'all', coalesce({region_label}, 'unknown'))",
    }
    columns = schemas.FACTS[table_name].names
    return df.selectExpr(
        *[f"{label_exprs.get(column, column)} AS {column}" for column in columns]
    )
