"""Process wide forms as they arrive. The catalog and the registry are static while a job runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wavetally.config import SCHOOL
from wavetally.frames import aliased_columns
from wavetally.operators import schools
from wavetally.operators.forms import pack_forms
from wavetally.operators.items import Item, Questionnaire, group_into_questionnaires
from wavetally.operators.micro import to_tally_rows, microdata
from wavetally.operators.statistics import (
    RATE_COLUMNS,
    add_overall_rows,
    summary_statistics,
)
from wavetally.plans.microdata import append_microdata
from wavetally.schemas import INDICATOR_KEY, SCHOOL_KEY, SCHOOL_ANSWER_RANGES
from wavetally.sources.releases import Draft, Release
from wavetally.streaming.answers import add_to_tally
from wavetally.streaming.runner import publish_batches
from wavetally.streaming.state import KeyedState, Row
from wavetally.study import Study


def _merge_span_rows(one: Row, other: Row) -> Row:
    """Merge two ``to_answer_ranges`` rows for the same school; the pairwise version of ``merge_answer_ranges``."""

    def merge_bounds(
        agg_func: Callable[..., float | None], column: str
    ) -> list[float | None]:
        return [
            agg_func({*pair} - {None}, default=None)
            for pair in zip(one[column], other[column], strict=True)
        ]

    merged_bounds = {
        "lowest": merge_bounds(min, "lowest"),
        "highest": merge_bounds(max, "highest"),
    }
    return one | merged_bounds | {"n_forms": one["n_forms"] + other["n_forms"]}


_SPAN_STATE = KeyedState(SCHOOL_ANSWER_RANGES, _merge_span_rows, SCHOOL_KEY)


def _packed(
    study: Study, streams: Mapping[str, DataFrame], items: Sequence[Item]
) -> DataFrame:
    # A job must consume its stream even if the catalog has no items.
    questionnaires = group_into_questionnaires(items) or [
        Questionnaire(respondent, study.years[0], 0, []) for respondent in streams
    ]
    return pack_forms(
        study.spark,
        lambda respondent, year: streams[respondent].where(f"survey_year = {year}"),
        questionnaires,
    )


def clean_forms(
    study: Study, forms: Mapping[str, DataFrame], folder: str
) -> DataStreamWriter:
    """Append person-level ``forms``, one stream per respondent type, to the microdata for their type and wave."""
    items = study.items(list(forms))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        append_microdata(microdata(study.attach_schools(batch), items), draft)

    return publish_batches(_packed(study, forms, items), folder, process_batch)


def _build_school_microdata(
    study: Study, answer_ranges: DataFrame, *passthrough_columns: str
) -> DataFrame:
    items = study.items([SCHOOL])
    return microdata(
        study.attach_schools(
            schools.resolve_answer_ranges(answer_ranges, *passthrough_columns)
        ),
        items,
        *passthrough_columns,
    )


def read_school_values(study: Study, release: Release) -> DataFrame:
    """Read the merged school values stored by ``maintain_incident_rates``, as microdata with their notes."""
    return _build_school_microdata(study, _SPAN_STATE.read(release))


def maintain_incident_rates(
    study: Study, forms: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain the ``incident_rates`` table from a stream of school-level forms.

    The state store holds each school's minimum and maximum valid answers. Once they differ, the value is
    permanently null, and the school is excluded from both the incident and pupil counts of that rate.
    """
    items = study.items([SCHOOL])
    indicators = study.catalog.indicators.where("stat_type = 'school_rate'")

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        changes = draft.append("school_changes", batch)
        conflict_count_expr = (
            f"if(missing_fix = '{schools.CONFLICT}', sign, 0) AS n_conflicts"
        )
        deltas = to_tally_rows(
            _build_school_microdata(study, changes, "sign"), "sign", conflict_count_expr
        )
        tally = add_to_tally(draft, deltas, "n_conflicts")
        conflicts = (
            add_overall_rows(tally)
            .groupBy(*INDICATOR_KEY)
            .agg(*aliased_columns(n_conflicts="sum(n_conflicts)"))
        )
        rates = summary_statistics(tally, indicators).select(
            *INDICATOR_KEY, *RATE_COLUMNS
        )
        draft.write("incident_rates", rates.join(conflicts, list(INDICATOR_KEY)))

    answer_ranges = schools.to_answer_ranges(_packed(study, {SCHOOL: forms}, items))
    return publish_batches(_SPAN_STATE.changes(answer_ranges), folder, process_batch)
