"""Co-located join of a study's forms with a school registry that is too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame

from wavetally.config import ID_COLUMNS, SCHOOL
from wavetally.frames import stack
from wavetally.functions.sql import quoted
from wavetally.operators import schools
from wavetally.operators.colocation import ColocatedLookup
from wavetally.operators.forms import pack_forms
from wavetally.operators.items import Item, Questionnaire, group_into_questionnaires
from wavetally.schemas import SCHOOL_KEY
from wavetally.sources.inputs import Sources

SCHOOL_ATTRIBUTES = ("region_code", "enrollment")


class ColocatedForms:
    """Co-locates each raw file with ``registry`` on first use and caches the result for later jobs on any items.

    ``get_items`` returns all readable items for a respondent type, which determines the columns to keep.
    """

    def __init__(
        self,
        sources: Sources,
        registry: DataFrame,
        get_items: Callable[[str], Sequence[Item]],
    ) -> None:
        self._sources = sources
        self._registry = ColocatedLookup(
            registry.select(*SCHOOL_KEY, *SCHOOL_ATTRIBUTES), SCHOOL_KEY
        )
        self._items_of = get_items
        self._files: dict[tuple[str, int], DataFrame] = {}
        self._locks: dict[tuple[str, int], Lock] = {}

    def forms(self, items: Sequence[Item]) -> DataFrame:
        """Return the packed forms for ``items``, joined with ``SCHOOL_ATTRIBUTES``. Requires at least one item."""
        return stack(map(self._packed, group_into_questionnaires(items)))

    def free(self, questionnaire: Questionnaire) -> None:
        """Delete one raw file's cached copy from disk. The file is co-located again on next use."""
        file_key = (questionnaire.respondent, questionnaire.survey_year)
        with self._locks.setdefault(file_key, Lock()):
            if file_key in self._files:
                self._registry.free(self._files.pop(file_key))

    def close(self) -> None:
        """Delete all cached copies from disk, including the registry's."""
        self._registry.close()

    def _packed(self, questionnaire: Questionnaire) -> DataFrame:
        file_key = (questionnaire.respondent, questionnaire.survey_year)
        stored_items = [
            item
            for item in self._items_of(questionnaire.respondent)
            if item.survey_year == questionnaire.survey_year
        ]
        with self._locks.setdefault(file_key, Lock()):
            if file_key not in self._files:
                self._files[file_key] = self._registry.join(
                    self._rows(Questionnaire(*file_key, 0, stored_items))
                )
        if questionnaire.respondent == SCHOOL:
            return schools.resolve_answer_ranges(
                schools.select_answer_ranges(
                    self._files[file_key], stored_items, questionnaire
                ),
                *SCHOOL_ATTRIBUTES,
            )
        return pack_forms(
            self._sources.spark,
            lambda *_: self._files[file_key],
            [questionnaire],
            *SCHOOL_ATTRIBUTES,
        )

    def _rows(self, questionnaire: Questionnaire) -> DataFrame:
        """Load the rows to co-locate. Individual forms stay wide for column pruning; school forms are merged per school."""
        if questionnaire.respondent == SCHOOL:
            return schools.merge_answer_ranges(
                pack_forms(
                    self._sources.spark, self._sources.raw_file, [questionnaire]
                ),
                questionnaire.items,
            )
        variables = [
            name
            for item in questionnaire.items
            for name in (item.source_var, item.gate_var)
            if name
        ]
        columns = dict.fromkeys(
            [
                "case_no",
                "survey_year",
                "schid",
                ID_COLUMNS[questionnaire.respondent],
                *variables,
            ]
        )
        raw_df = self._sources.raw_file(
            questionnaire.respondent, questionnaire.survey_year
        )
        return raw_df.selectExpr(
            *map(quoted, columns), "try_cast(schid AS BIGINT) AS school_id"
        )
