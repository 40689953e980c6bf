"""Screen person-level forms for duplicates, break-offs, straight-lining and speeding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.config import PEOPLE
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import nan_to_null
from wavetally.functions.sql import quoted
from wavetally.operators.checks import repeated_keys
from wavetally.operators.forms import double_array_expr
from wavetally.operators.items import Questionnaire
from wavetally.operators.joins import LookupTable
from wavetally.operators.ranks import quantile, quantile_positions
from wavetally.operators.selection import select_ranks
from wavetally.sources.codebook import VARIABLE_KEY
from wavetally.sources.scratch import pin
from wavetally.sources.small import fetch_rows, materialize_small
from wavetally.study import Study

_FILE_KEY = ["respondent", "survey_year"]

_LONGEST_RUN_SQL = """aggregate(
    transform(answers, (answer, at) -> CASE WHEN answer = get(answers, at - 1) THEN -1 ELSE int(isnotnull(answer)) END),
    struct(0 AS run, 0 AS longest),
    (so_far, step) -> struct(
        if(step < 0, so_far.run + 1, step) AS run, greatest(so_far.longest, so_far.run) AS longest),
    so_far -> greatest(so_far.longest, so_far.run))"""


def read_raw_forms(study: Study) -> DataFrame:
    """Read person-level forms with their ``duration`` and raw ``answers`` in codebook order."""
    variable_rows = fetch_rows(
        study.definitions.small.variables.select(*VARIABLE_KEY, "col_no"), "variables"
    )
    column_positions = {
        tuple(row[key] for key in VARIABLE_KEY): row["col_no"] for row in variable_rows
    }

    def build_select_exprs(questionnaire: Questionnaire) -> list[str]:
        mapped_keys = {
            (questionnaire.respondent, questionnaire.survey_year, item.source_var)
            for item in questionnaire.items
        }
        questions = sorted(
            (column_positions[key], key[-1])
            for key in mapped_keys & column_positions.keys()
        )
        has_duration = questionnaire.items and "duration" in study.sources.column_types(
            questionnaire.respondent, questionnaire.survey_year
        )
        answers_expr = double_array_expr(
            [f"{nan_to_null(quoted(name))} + 0D" for _, name in questions]
        )
        return [
            f"{answers_expr} AS answers",
            f"double({'duration' if has_duration else 'NULL'}) AS duration",
        ]

    return study.select_forms(study.items(PEOPLE), build_select_exprs)


def screen_forms(
    forms: DataFrame,
    *,
    max_trailing_share: float = 0.5,
    straight_run: int = 10,
    min_pace: float = 0.3,
) -> DataFrame:
    """Compute quality metrics for each form from ``read_raw_forms`` and assign the first matching ``verdict``.

    A form is a ``copy`` if an earlier form from the same person has identical answers, and ``broken_off``
    if more than ``max_trailing_share`` of the questions follow its last answer. It is ``straight_lined``
    if it has at least ``straight_run`` consecutive identical answers, and ``rushed`` if its ``pace``
    (duration divided by the median for its file) is below ``min_pace``. Otherwise it is ``ok``.
    """
    form_metrics = pin(
        forms.selectExpr(
            *_FILE_KEY,
            *(
                "case_no",
                "id_no",
                "size(answers) AS n_questions",
                "size(array_compact(answers)) AS n_answered",
            ),
            "aggregate(answers, 0, (blanks, answer) -> if(isnull(answer), blanks + 1, 0)) AS n_trailing",
            f"{_LONGEST_RUN_SQL} AS longest_run",
            "if(duration > 0 AND duration < double('inf'), duration, NULL) AS duration",
            "unhex(sha2(to_json(answers), 256)) AS content",
        )
    )
    durations = form_metrics.selectExpr(*_FILE_KEY, "duration AS value", "1L AS n")
    median_rows = select_ranks(durations, _FILE_KEY, quantile_positions(0.5))
    medians = median_rows.groupBy(*_FILE_KEY).agg(*aliased_columns(usual=quantile(0.5)))
    dedup_keys = [*_FILE_KEY, "id_no", "content"]
    duplicates = pin(
        repeated_keys(
            form_metrics.where("id_no IS NOT NULL"),
            dedup_keys,
            first_case="min(case_no)",
        )
    )

    with_first_case = LookupTable(duplicates, dedup_keys).join(form_metrics, "left")
    with_pace = with_columns(
        with_first_case.join(
            F.broadcast(materialize_small(medians, "raw files")), _FILE_KEY, "left"
        ),
        pace="duration / usual",
    )
    verdict_expr = f"""CASE
        WHEN first_case < case_no THEN 'copy'
        WHEN n_trailing > {max_trailing_share}D * n_questions THEN 'broken_off'
        WHEN longest_run >= {straight_run} THEN 'straight_lined'
        WHEN pace < {min_pace}D THEN 'rushed'
        ELSE 'ok'
    END AS verdict"""
    return with_pace.selectExpr(
        "respondent",
        "case_no",
        "survey_year",
        "n_answered",
        "n_trailing",
        "longest_run",
        "pace",
        verdict_expr,
    )
