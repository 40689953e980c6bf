"""Derive school attributes from the registry and deduplicate the forms that schools submit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.config import FORM_WAVES, SCHOOL, Wave
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import is_whole, nan_to_null
from wavetally.functions.sql import is_in
from wavetally.operators.forms import double_array_expr
from wavetally.operators.items import Item, Questionnaire, max_questionnaire_length
from wavetally.schemas import SCHOOL_KEY

# Registry variable names without the wave prefix. Pupil counts are split by grade and sex code.
CODE_VARIABLES = {"region_code": "db0_3", "found_code": "db0_1", "coed_code": "db0_4"}
GRADES = (1, 2, 3)
SEXES = {1: "m", 2: "w"}
PUPIL_VARIABLES = {
    (grade, sex): f"db2_{grade}{letter}"
    for grade in GRADES
    for sex, letter in SEXES.items()
}

MERGED = "duplicate_merged"
CONFLICT = "duplicate_conflict"


def latest_registry_records(
    registry: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Return the latest record for each school and wave, with wave prefixes removed from column names."""

    def build_latest_expr(variable: str) -> str:
        cases = " ".join(
            f"WHEN {wave.year} THEN {wave.registry_prefix}{variable}" for wave in waves
        )
        return f"max_by({nan_to_null(f'CASE survey_year {cases} END')}, case_no)"

    variables = [*CODE_VARIABLES.values(), *PUPIL_VARIABLES.values()]
    return (
        registry.where(is_in("survey_year", [wave.year for wave in waves]))
        .groupBy(*aliased_columns(school_id="try_cast(schid AS BIGINT)"), "survey_year")
        .agg(
            *aliased_columns(
                **{variable: build_latest_expr(variable) for variable in variables}
            )
        )
    )


def enrollment_total() -> str:
    """Return SQL that sums the six pupil counts; null if any is missing or negative, or if all are 0."""
    total = " + ".join(
        f"if({column} >= 0, {column}, NULL)" for column in PUPIL_VARIABLES.values()
    )
    return f"nullif({total}, 0D)"


def registry_code(variable: str) -> str:
    """Return SQL that casts a registry variable to a positive integer code, or null if it is invalid."""
    return f"if({variable} > 0 AND {is_whole(variable)}, try_cast({variable} AS INT), NULL)"


def school_attributes(
    registry: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Return one row per school and wave with the codes and enrollment recorded in that wave."""
    return latest_registry_records(registry, waves).selectExpr(
        "survey_year",
        "school_id",
        *[
            f"{registry_code(variable)} AS {name}"
            for name, variable in CODE_VARIABLES.items()
        ],
        f"{enrollment_total()} AS enrollment",
    )


def to_answer_ranges(forms: DataFrame) -> DataFrame:
    """Convert packed school forms to the ``lowest`` and ``highest`` valid answer for each item.

    A valid answer is a non-negative integer count. Merging ranges is commutative and associative,
    so a streaming job can update them incrementally.
    """
    valid_answers = (
        f"transform(answers, x -> if(x >= 0 AND {is_whole('x')}, x + 0D, NULL))"
    )
    return with_columns(forms, valid=valid_answers).selectExpr(
        *SCHOOL_KEY,
        "first_slot",
        "size(answers) AS n_items",
        "1L AS n_forms",
        "valid AS lowest",
        "valid AS highest",
    )


def merge_answer_ranges(forms: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Aggregate packed forms into one ``to_answer_ranges`` row per school and wave."""
    indices = range(
        max_questionnaire_length([item for item in items if not item.is_personal])
    )
    aggregates = aliased_columns(
        first_slot="max(first_slot)",
        n_items="max(n_items)",
        n_forms="sum(n_forms)",
        lowest=double_array_expr([f"min(get(lowest, {i}))" for i in indices]),
        highest=double_array_expr([f"max(get(highest, {i}))" for i in indices]),
    )
    return to_answer_ranges(forms).groupBy(*SCHOOL_KEY).agg(*aggregates)


def select_answer_ranges(
    ranges: DataFrame, items: Sequence[Item], questionnaire: Questionnaire
) -> DataFrame:
    """Project the ranges of one wave's ``items`` onto the items and slots of ``questionnaire``."""
    indices = [items.index(item) for item in questionnaire.items]
    bounds = {
        bound: double_array_expr([f"{bound}[{i}]" for i in indices])
        for bound in ("lowest", "highest")
    }
    return with_columns(
        ranges,
        first_slot=str(questionnaire.first_slot),
        n_items=str(len(indices)),
        **bounds,
    )


def resolve_answer_ranges(ranges: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert merged ranges to one packed form per school, setting conflicting answers to null.

    ``conflicts`` lists the slots where the school's forms have different answers.
    """
    resolved_answers = (
        "zip_with(lowest, highest, (low, high) -> if(low = high, low, NULL))"
    )
    conflict_slots = (
        "transform(lowest, (low, at) -> if(low < highest[at], first_slot + at, NULL))"
    )
    return ranges.selectExpr(
        f"'{SCHOOL}' AS respondent",
        "bigint(NULL) AS case_no",
        "survey_year",
        "school_id AS id_no",
        "string(school_id) AS respondent_id",
        "school_id",
        "first_slot",
        f"slice({resolved_answers}, 1, n_items) AS answers",
        "CAST(array() AS ARRAY<INT>) AS off_base",
        "n_forms",
        f"array_compact({conflict_slots}) AS conflicts",
        *extra_columns,
    )


def merge_duplicate_forms(forms: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Merge duplicate packed forms into one per school and wave, independent of input order."""
    return resolve_answer_ranges(merge_answer_ranges(forms, items))


def duplicate_note() -> str:
    """Return SQL for the note on a merged school form's cell; null if the school submitted only one form."""
    return f"if(n_forms > 1, if(array_contains(conflicts, slot), '{CONFLICT}', '{MERGED}'), NULL)"


def conflict_counts(merged_forms: DataFrame) -> DataFrame:
    """Count conflicting answers and schools with duplicate submissions for each wave."""
    return merged_forms.groupBy("survey_year").agg(
        *aliased_columns(
            n_forms="sum(n_forms)",
            n_schools="count(*)",
            n_repeating_schools="count_if(n_forms > 1)",
            n_conflicts="sum(size(conflicts))",
            n_conflict_schools="count_if(size(conflicts) > 0)",
        )
    )
