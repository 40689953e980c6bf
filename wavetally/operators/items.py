"""Item metadata derived from the catalog for the jobs that process answers.

An item is one indicator in one wave and maps to one column of one raw file. The item count depends
on the number of questions, not the number of respondents. Jobs assign each item they need a
sequential ``slot`` and use that small integer as its key in scans and shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.config import SCHOOL, Wave
from wavetally.frames import with_columns
from wavetally.functions.numeric import nan_to_null
from wavetally.functions.sql import array_of
from wavetally.functions.text import blank_to_null, number_to_text
from wavetally.operators.catalog import options_column
from wavetally.sources.small import create_small_dataframe

CODED_TYPES = ("likert", "binary")

# A scale with three or more points in any wave, such as 5→7, is ordinal even if it cannot be charted.
_MULTI_POINT_PATTERN = "[3-9]|[1-9][0-9]"

# Inclusive range of valid values for each numeric statistic type.
VALID_RANGES = {
    "continuous": (0.0, math.inf),
    "school_rate": (0.0, math.inf),
    "school_count": (0.0, math.inf),
    "score100": (0.0, 100.0),
}

_COLUMN_TYPES = {
    "indicator_id": "string",
    "respondent": "string",
    "survey_year": "int",
    "source_var": "string",
    "topic_code": "string",
    "scale_min": "double",
    "scale_max": "double",
    "positive_code": "double",
    "is_reversed": "boolean",
    "has_base_rule": "boolean",
    "codes": "array<double>",
    "fill_zero": "boolean",
    "allowed_codes": "array<double>",
    "gate_var": "string",
    "lowest": "double",
    "highest": "double",
    "cleaning_note": "string",
}


@dataclass(frozen=True)
class Item:
    """One indicator in one wave, with the rules that apply to its answers."""

    respondent: str
    survey_year: int
    indicator_id: str
    source_var: str
    stat_type: str | None
    topic_code: str | None = None
    scale_min: float | None = None
    scale_max: float | None = None
    positive_code: float | None = None
    comparable: str = "Y"
    is_hidden: bool = False
    is_reversed: bool = False
    in_topic_mean: bool = False
    is_cost: bool = False
    has_base_rule: bool = False
    codes: Sequence[float] = ()
    fill_zero: bool = False
    gate_var: str | None = None
    gate_value: float | None = None
    gate_text: str | None = None
    is_ordered: bool = False
    is_faulty: bool = False
    off_scale: Sequence[float] = ()

    def __str__(self) -> str:
        return f"{self.source_var} ({self.indicator_id}, {self.respondent} {self.survey_year})"

    @property
    def is_personal(self) -> bool:
        """Whether the respondent is an individual. School forms are merged rather than cleaned."""
        return self.respondent != SCHOOL

    @property
    def is_coded(self) -> bool:
        return self.stat_type in CODED_TYPES

    @property
    def is_measured(self) -> bool:
        """Whether the item is an individual's amount or test score, which may have high cardinality."""
        return self.is_personal and self.stat_type in VALID_RANGES

    @property
    def is_scored(self) -> bool:
        """Whether individuals' answers get a 0-100 score that contributes to the topic mean."""
        has_scale = None not in (self.scale_min, self.scale_max)
        has_nonzero_range = has_scale and self.scale_min != self.scale_max
        return self.is_personal and self.in_topic_mean and has_nonzero_range

    @property
    def allowed_codes(self) -> list[float] | None:
        """The codes accepted during cleaning, or ``None`` if codes are not validated."""
        if not (self.is_personal and self.is_coded and self.codes):
            return None
        return sorted({*self.codes, 0.0} if self.fill_zero else self.codes)

    @property
    def lowest(self) -> float | None:
        return self._valid_range[0]

    @property
    def highest(self) -> float | None:
        return self._valid_range[1]

    @property
    def cleaning_note(self) -> str | None:
        """The note attached to every answer to this item, whether or not cleaning changed the answer."""
        fill_note = "unselected_to_zero" if self.fill_zero else ""
        alignment_note = (
            f"base_aligned({self.gate_var}={self.gate_text})" if self.gate_var else ""
        )
        return fill_note + alignment_note or None

    @property
    def _valid_range(self) -> tuple[float | None, float | None]:
        has_range_check = self.is_personal and self.stat_type in VALID_RANGES
        return VALID_RANGES[self.stat_type] if has_range_check else (None, None)


class Questionnaire(NamedTuple):
    """Consecutive items from one raw file, starting at ``first_slot``."""

    respondent: str
    survey_year: int
    first_slot: int
    items: list[Item]

    def topics(self) -> dict[str | None, list[Item]]:
        """Group the items by topic code."""
        by_topic: dict[str | None, list[Item]] = {}
        for item in self.items:
            by_topic.setdefault(item.topic_code, []).append(item)
        return by_topic


def group_into_questionnaires(items: Sequence[Item]) -> list[Questionnaire]:
    """Group consecutive items by raw file. An item's slot is its index in ``items``."""
    questionnaires, slot = [], 0
    for (respondent, year), group in groupby(
        items, lambda item: (item.respondent, item.survey_year)
    ):
        questionnaires.append(Questionnaire(respondent, year, slot, list(group)))
        slot += len(questionnaires[-1].items)
    return questionnaires


def max_questionnaire_length(items: Sequence[Item]) -> int:
    """Return the maximum number of answers in a packed form for these items."""
    return max((len(q.items) for q in group_into_questionnaires(items)), default=0)


def attach_items(df: DataFrame, items: Sequence[Item], *attributes: str) -> DataFrame:
    """Join item attributes on ``slot``. The catalog size limit bounds the broadcast."""
    attributes = tuple(name for name in attributes if name not in df.columns)
    lookup_df = create_small_dataframe(
        df.sparkSession,
        [
            {"slot": slot, **{name: getattr(item, name) for name in attributes}}
            for slot, item in enumerate(items)
        ],
        ", ".join(
            ["slot int", *(f"{name} {_COLUMN_TYPES[name]}" for name in attributes)]
        ),
    )
    return df.join(F.broadcast(lookup_df), "slot")


def derive_items(catalog: DataFrame, waves: Sequence[Wave]) -> DataFrame:
    """Add an ``items`` array to the catalog, with the ``Item`` fields for each wave that includes the indicator."""
    gate_value = nan_to_null("base_align_rule.gate_value")

    def build_item_struct(wave: Wave) -> str:
        variable = wave.variable_column
        is_gated = f"""respondent != '{SCHOOL}' AND {gate_value} IS NOT NULL
            AND base_align_rule.respondent = respondent
            AND base_align_rule.survey_year = {wave.year}"""
        return f"""struct(
            respondent,
            {wave.year} AS survey_year,
            indicator_id,
            {variable} AS source_var,
            stat_type,
            {blank_to_null('topic_code')} AS topic_code,
            scale_min,
            scale_max,
            positive_code,
            comparable,
            display_scope = 'hidden' AS is_hidden,
            reverse_item = 'Y' AS is_reversed,
            include_topic_mean = 'Y' AS in_topic_mean,
            cost_rule IS NOT NULL AS is_cost,
            coalesce(cost_rule, data_issue_rule, base_align_rule, conditional_base_rule)
                IS NOT NULL AS has_base_rule,
            {options_column(wave)}.code AS codes,
            stat_type = 'binary' AND respondent != '{SCHOOL}' AND exists(rules.fill_zero, rule ->
                rule.target <=> {variable} AND rule.survey_year <=> {wave.year}) AS fill_zero,
            if({is_gated}, base_align_rule.gate_var, NULL) AS gate_var,
            {gate_value} AS gate_value,
            {number_to_text(gate_value)} AS gate_text,
            (stat_type = 'likert' OR stat_type = 'excluded' AND scale_points RLIKE '{_MULTI_POINT_PATTERN}') <=> true
                AS is_ordered,
            data_issue_rule IS NOT NULL AS is_faulty)"""

    items_expr = f"filter({array_of(map(build_item_struct, waves))}, item -> item.source_var IS NOT NULL)"
    return with_columns(catalog, items=items_expr)
