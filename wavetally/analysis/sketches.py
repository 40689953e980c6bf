"""Fixed-size sketches with bounded error, for previews where exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wavetally.analysis.scores import answered_count
from wavetally.config import PEOPLE, SCHOOL
from wavetally.frames import aliased_columns, stack
from wavetally.functions.sql import array_of
from wavetally.operators.forms import unpivot
from wavetally.operators.items import (
    Questionnaire,
    attach_items,
    group_into_questionnaires,
)
from wavetally.operators.statistics import add_overall_rows
from wavetally.schemas import INDICATOR_KEY
from wavetally.sources.small import create_small_dataframe
from wavetally.study import Study

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A distinct count is exact up to 2^14, and beyond that has a standard error under 1 percent.
SKETCH_BITS = 14


def approximate_quantiles(study: Study) -> DataFrame:
    """Estimate quartiles and trimming bounds for continuous items and test scores, overall and by region."""
    items = study.items(where=lambda item: item.stat_type in ("continuous", "score100"))
    probabilities = array_of(map(str, QUANTILES.values()))
    estimates = (
        add_overall_rows(study.microdata(items))
        .groupBy(*INDICATOR_KEY)
        .agg(
            *aliased_columns(
                n_valid="count(value)",
                quantiles=f"approx_percentile(value, {probabilities}, {QUANTILE_ACCURACY})",
            )
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return estimates.selectExpr(*INDICATOR_KEY, "n_valid", *quantile_exprs)


def _sketch_aggregates(n_items: str) -> dict[str, str]:
    """Build the aggregate expressions for one topic, where ``n_items`` is each row's answer count."""
    return {
        "n_answers": f"sum({n_items})",
        "respondents": f"theta_sketch_agg(if({n_items} > 0, id_no, NULL), {SKETCH_BITS})",
        "schools": f"theta_sketch_agg(if({n_items} > 0, school_id, NULL), {SKETCH_BITS})",
    }


def _build_person_sketches(study: Study) -> DataFrame:
    """Compute ``_sketch_aggregates`` per topic and region for person-level questionnaires.

    Spark falls back to sort-based aggregation once a task holds sketches for 128 groups. Each form therefore
    stays a single compact row, grouped only by questionnaire and region, with separate aggregates per topic.
    """
    items = study.items(PEOPLE, lambda item: not item.is_hidden)
    questionnaires = group_into_questionnaires(items)

    def build_count_exprs(questionnaire: Questionnaire) -> list[str]:
        return [
            f"CAST({array_of(map(answered_count, questionnaire.topics().values()))} AS ARRAY<INT>) AS n_items"
        ]

    def build_topic_struct(index: int) -> str:
        fields = ", ".join(
            f"{expr} AS {name}"
            for name, expr in _sketch_aggregates(f"get(n_items, {index})").items()
        )
        return f"struct({index} AS place, {fields})"

    topic_rows = [
        {"first_slot": questionnaire.first_slot, "place": index, "topic_code": code}
        for questionnaire in questionnaires
        for index, code in enumerate(questionnaire.topics())
    ]
    topic_lookup = create_small_dataframe(
        study.spark, topic_rows, "first_slot int, place int, topic_code string"
    )
    max_topics = max(
        (len(questionnaire.topics()) for questionnaire in questionnaires), default=1
    )
    forms = study.attach_schools(study.select_forms(items, build_count_exprs))
    group_keys = ("respondent", "survey_year", "first_slot", "region_code")
    wide_sketches = forms.groupBy(*group_keys).agg(
        *aliased_columns(topics=array_of(map(build_topic_struct, range(max_topics))))
    )
    topic_sketches = wide_sketches.selectExpr(*group_keys, "inline(topics)").where(
        "n_answers > 0"
    )
    return topic_sketches.join(
        topic_lookup.hint("broadcast"), ["first_slot", "place"]
    ).drop("first_slot", "place")


def approximate_respondent_counts(study: Study) -> DataFrame:
    """Estimate the number of distinct respondents and schools that answered each visible topic.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect the estimates.
    The overall estimate is computed from the union of the regional sketches.
    """
    group_keys = ("topic_code", "respondent", "survey_year", "region_code")
    school_items = study.items([SCHOOL], lambda item: not item.is_hidden)
    school_answers = attach_items(
        unpivot(study.attach_schools(study.forms(school_items))),
        school_items,
        "topic_code",
    )
    school_sketches = (
        school_answers.where("raw_value IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*aliased_columns(**_sketch_aggregates("1")))
    )

    regional_sketches = stack([_build_person_sketches(study), school_sketches])
    estimate_exprs = {
        f"approx_{name}": f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in ("respondents", "schools")
    }
    return (
        add_overall_rows(regional_sketches)
        .groupBy(*group_keys)
        .agg(*aliased_columns(n_answers="sum(n_answers)", **estimate_exprs))
    )
