"""Normalize the wide files of all respondent types and waves to a common schema.

A packed form is one row with the ``FORM_COLUMNS`` columns and an ``answers`` array.
Form-level operations, such as the school lookup, run on packed forms because ``unpivot``
increases the row count roughly thirtyfold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import ID_COLUMNS
from wavetally.frames import stack
from wavetally.functions.numeric import nan_to_null
from wavetally.functions.sql import array_of, is_in, literal, quoted
from wavetally.operators.items import Item, Questionnaire
from wavetally.sources.small import create_small_dataframe

FORM_COLUMNS = ("respondent", "case_no", "survey_year", "respondent_id", "school_id")

# Returns the batch or streaming DataFrame for a respondent type and survey year.
FileReader = Callable[[str, int], DataFrame]


def double_array_expr(expressions: Sequence[str]) -> str:
    """Return SQL for an array that is typed ``ARRAY<DOUBLE>`` even when empty."""
    return f"CAST({array_of(expressions)} AS ARRAY<DOUBLE>)"


def select_forms(
    spark: SparkSession,
    reader: FileReader,
    questionnaires: Sequence[Questionnaire],
    build_columns: Callable[[Questionnaire], Sequence[str]],
) -> DataFrame:
    """Union the forms of several raw files, adding the columns that ``build_columns`` returns for each.

    Each raw file is scanned once, reading only the required columns. ``id_no`` is the numeric
    ``respondent_id``, which is a cheaper grouping key.
    """

    def project(df: DataFrame, questionnaire: Questionnaire) -> DataFrame:
        id_no = f"try_cast({ID_COLUMNS[questionnaire.respondent]} AS BIGINT)"
        return df.selectExpr(
            f"{literal(questionnaire.respondent)} AS respondent",
            "case_no",
            f"{questionnaire.survey_year} AS survey_year",
            f"{id_no} AS id_no",
            f"string({id_no}) AS respondent_id",
            "try_cast(schid AS BIGINT) AS school_id",
            f"{questionnaire.first_slot} AS first_slot",
            *build_columns(questionnaire),
        )

    if not questionnaires:
        empty_df = create_small_dataframe(spark, [], "case_no bigint, schid bigint")
        return project(empty_df, Questionnaire("school", 0, 0, []))
    return stack(
        project(reader(q.respondent, q.survey_year), q) for q in questionnaires
    )


def pack_forms(
    spark: SparkSession,
    reader: FileReader,
    questionnaires: Sequence[Questionnaire],
    *extra_columns: str,
) -> DataFrame:
    """Pack forms with their raw ``answers``, failed-gate slots (``off_base``) and any ``extra_columns``."""

    def build_columns(questionnaire: Questionnaire) -> list[str]:
        failed_gates = [
            f"if({in_response_base(item)}, -1, {slot})"
            for slot, item in enumerate(questionnaire.items, questionnaire.first_slot)
            if item.gate_var
        ]
        return [
            f"{double_array_expr(list(map(_packed_answer_expr, questionnaire.items)))} AS answers",
            f"CAST({array_of(failed_gates)} AS ARRAY<INT>) AS off_base",
            *extra_columns,
        ]

    return select_forms(spark, reader, questionnaires, build_columns)


def _packed_answer_expr(item: Item) -> str:
    """Return SQL for an answer, nulling off-scale school answers so they cannot cause merge conflicts."""
    answer = quoted(item.source_var)
    return (
        f"if({is_off_scale(item)}, NULL, {answer})"
        if item.off_scale and not item.is_personal
        else answer
    )


def is_off_scale(item: Item) -> str:
    """Return a SQL predicate for whether a wide form answers ``item`` with a declared off-scale code."""
    return f"({is_in(quoted(item.source_var), item.off_scale)} <=> true)"


def in_response_base(item: Item) -> str:
    """Return a SQL predicate for whether a wide form is in the response base of a gated item."""
    return f"{quoted(item.gate_var)} <=> {literal(item.gate_value)}"


def unpivot(forms: DataFrame) -> DataFrame:
    """Explode packed forms into one row per form and item, with ``slot``, ``raw_value`` and an ``off_base`` flag.

    Rows with missing answers are kept because they are counted downstream.
    """
    passthrough_columns = [
        name
        for name in forms.columns
        if name not in ("first_slot", "answers", "off_base")
    ]
    return forms.selectExpr("*", "posexplode(answers) AS (place, answer)").selectExpr(
        *passthrough_columns,
        "first_slot + place AS slot",
        f"{nan_to_null('answer')} AS raw_value",
        "array_contains(off_base, first_slot + place) <=> true AS off_base",
    )
