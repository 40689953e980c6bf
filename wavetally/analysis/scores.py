"""Unrounded topic scores on a 0-100 scale, per form and per school.

Scores are computed from the cleaned answers to items where ``Item.is_scored`` is true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.config import PEOPLE
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.sql import array_of, literal
from wavetally.operators.cleaning import cleaned_answer
from wavetally.operators.forms import FORM_COLUMNS, double_array_expr
from wavetally.operators.items import (
    Item,
    Questionnaire,
    attach_items,
    max_questionnaire_length,
)
from wavetally.study import Study

SCHOOL_TOPIC_KEY = ("school_id", "survey_year", "respondent", "topic_code")


def get_scored_items(study: Study, respondents: Sequence[str] = PEOPLE) -> list[Item]:
    """Return the items that contribute to topic scores."""
    return study.items(respondents, lambda item: item.is_scored)


def _rescale_to_score(
    value: str, scale_min: str, scale_max: str, is_reversed: str
) -> str:
    score_expr = f"({value} - {scale_min}) / ({scale_max} - {scale_min}) * 100"
    return f"(if({is_reversed}, 100, 0) + if({is_reversed}, -1, 1) * ({score_expr}))"


def answer_score(item: Item) -> str:
    """Build an expression that rescales the item's cleaned answer in a wide-format row to a score."""
    scale_params = (item.scale_min, item.scale_max, item.is_reversed)
    return _rescale_to_score(cleaned_answer(item), *map(literal, scale_params))


def answered_count(items: Sequence[Item]) -> str:
    """Build an expression that counts the items with a non-null cleaned answer in a wide-format row."""
    return (
        "("
        + " + ".join(f"int({cleaned_answer(item)} IS NOT NULL)" for item in items)
        + ")"
    )


def topic_score(items: Sequence[Item]) -> str:
    """Build an expression for the mean score of the answered items in a wide-format row (null if none)."""
    if not items:
        return "double(NULL)"
    sum_expr = " + ".join(f"coalesce({answer_score(item)}, 0)" for item in items)
    return f"try_divide({sum_expr}, {answered_count(items)})"


def score_topics_by_form(
    study: Study, items: Sequence[Item], scored: bool = False
) -> DataFrame:
    """Return person-level forms with a ``topics`` array of answer counts and, if ``scored``, scores."""

    def build_topic_exprs(questionnaire: Questionnaire) -> list[str]:
        topics_expr = array_of(
            f"struct({literal(code)}, {answered_count(topic_items)}, {topic_score(topic_items if scored else ())})"
            for code, topic_items in questionnaire.topics().items()
        )
        data_type = "ARRAY<STRUCT<topic_code: STRING, n_items: INT, score: DOUBLE>>"
        return [f"CAST({topics_expr} AS {data_type}) AS topics"]

    return study.select_forms(items, build_topic_exprs)


def respondent_topic_scores(study: Study) -> DataFrame:
    """Return one score row per form and topic with at least one answer. Requires no shuffle."""
    forms = score_topics_by_form(study, get_scored_items(study), scored=True)
    return forms.selectExpr(*FORM_COLUMNS, "inline_outer(topics)").where("n_items > 0")


def answer_totals(forms: DataFrame, items: Sequence[Item], *keys: str) -> DataFrame:
    """Aggregate cleaned forms into ``counts`` and ``sums`` arrays, grouped by questionnaire and ``keys``.

    Forms are partially aggregated in wide format during the scan, so each task shuffles only one
    row per group, regardless of group size.
    """
    answer_exprs = [
        f"get(answers, {index})" for index in range(max_questionnaire_length(items))
    ]
    counts_expr = f"CAST({array_of(f'count({answer})' for answer in answer_exprs)} AS ARRAY<BIGINT>)"
    sums_expr = double_array_expr([f"sum({answer})" for answer in answer_exprs])
    return forms.groupBy(*keys, "first_slot").agg(
        *aliased_columns(counts=counts_expr, sums=sums_expr)
    )


def school_totals(study: Study, items: Sequence[Item]) -> DataFrame:
    """Compute ``answer_totals`` per school."""
    return answer_totals(
        study.cleaned_forms(items).where("school_id IS NOT NULL"), items, "school_id"
    )


def score_totals(totals: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Add the topic and mean ``score`` to rows of ``slot``, ``n_answers`` and unscaled ``total``."""
    scale_columns = ("scale_min", "scale_max", "is_reversed")
    enriched_totals = attach_items(
        totals, items, "survey_year", "respondent", "topic_code", *scale_columns
    )
    score_expr = _rescale_to_score("total / n_answers", *scale_columns)
    return enriched_totals.selectExpr("*", f"{score_expr} AS score").drop(
        "total", *scale_columns
    )


def item_scores(totals: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Explode ``answer_totals`` into one row per group and answered item, with its mean ``score``."""
    exploded = totals.selectExpr("*", "posexplode(counts) AS (place, n_answers)").where(
        "n_answers > 0"
    )
    slot_totals = with_columns(exploded, slot="first_slot + place", total="sums[place]")
    return score_totals(slot_totals.drop("place", "counts", "sums"), items)


def school_topic_scores(study: Study, respondents: Sequence[str] = PEOPLE) -> DataFrame:
    """Compute topic scores per school, weighting all answered indicators equally."""
    items = get_scored_items(study, respondents)
    scores_by_item = item_scores(school_totals(study, items), items)
    # Keeping first_slot in the grouping key reuses the partitioning of the school totals.
    scores = scores_by_item.groupBy("first_slot", *SCHOOL_TOPIC_KEY).agg(
        *aliased_columns(
            n_indicators="int(count(*))", n_answers="sum(n_answers)", score="avg(score)"
        )
    )
    return scores.drop("first_slot")


def school_variance_share(form_scores: DataFrame) -> DataFrame:
    """Estimate the between-school share of variance in ``respondent_topic_scores`` per topic and wave.

    ``icc`` is the one-way ANOVA estimate of the intraclass correlation and can be negative. ``design_effect``
    is the ratio of the sample sizes needed under clustered and simple random sampling (Kish, 1965).
    """
    group_keys = ("topic_code", "respondent", "survey_year")
    school_groups = form_scores.where("school_id IS NOT NULL").groupBy(
        *group_keys, "school_id"
    )
    school_stats = school_groups.agg(
        *aliased_columns(
            n="count(*)", mean="avg(score)", squares="var_pop(score) * count(*)"
        )
    )
    anova_stats = school_stats.groupBy(*group_keys).agg(
        *aliased_columns(
            n_forms="sum(n)",
            n_schools="count(*)",
            within="try_divide(sum(squares), sum(n) - count(*))",
            across="try_divide(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), count(*) - 1)",
            typical_size="sum(pow(n, 2)) / sum(n)",
            varies="sum(squares) > 1e-12 OR max(mean) - min(mean) > 1e-9",
        )
    )
    adjusted_cluster_size = "try_divide(n_forms - typical_size, n_schools - 1)"
    icc = f"if(varies, try_divide(across - within, across + ({adjusted_cluster_size} - 1) * within), NULL)"
    return anova_stats.selectExpr(
        *group_keys,
        "n_forms",
        "n_schools",
        f"{icc} AS icc",
        f"1 + (typical_size - 1) * {icc} AS design_effect",
    )
