"""A study's sources and definitions, and the answer tables derived from them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import FORM_WAVES, REGISTRY, RESPONDENTS, SCHOOL, Wave
from wavetally.definitions import Catalog, Definitions
from wavetally.frames import stack
from wavetally.located import SCHOOL_ATTRIBUTES, ColocatedForms
from wavetally.operators import micro
from wavetally.operators.captions import CodeLabels
from wavetally.operators.cleaning import cleaned_answer
from wavetally.operators.forms import (
    FileReader,
    double_array_expr,
    pack_forms,
    select_forms,
)
from wavetally.operators.items import Item, Questionnaire, group_into_questionnaires
from wavetally.operators.joins import LookupTable
from wavetally.operators.overrides import NO_OVERRIDES, ScaleOverrides
from wavetally.operators.schools import merge_duplicate_forms, school_attributes
from wavetally.schemas import SCHOOL_KEY
from wavetally.session import apply_job_defaults, run_concurrently
from wavetally.sources.inputs import Sources
from wavetally.sources.scratch import pin
from wavetally.sources.small import in_session, with_shuffle_cleanup

log = logging.getLogger(__name__)

# Raw files up to this size hold too few amounts and scores to justify more than one scan.
MAX_BYTES_TO_COUNT = 64 * 2**20


class Study:
    """The entry point for every job. Reuse an instance across jobs so that the catalog is built only once.

    A job selects the ``items`` it needs and requests their ``forms``, ``microdata`` or ``tally``.
    Only the raw files and columns for those items are read.
    """

    def __init__(
        self,
        sources: Sources,
        ignored_rules: Collection[str] = (),
        overrides: ScaleOverrides = NO_OVERRIDES,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.waves = sources.waves
        self.years = [wave.year for wave in self.waves]
        self.definitions = Definitions(sources, ignored_rules, overrides)
        self._prepared: set[str] = set()
        self._locating = Lock()
        self._is_last_job = False
        apply_job_defaults(self.spark)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        waves: Sequence[Wave] = FORM_WAVES,
        overrides: ScaleOverrides = NO_OVERRIDES,
    ) -> Study:
        """Create a study from a folder of tables in the standard layout."""
        return cls(Sources.from_folder(spark, folder, waves), overrides=overrides)

    @cached_property
    def catalog(self) -> Catalog:
        return self.definitions.fetch_catalog()

    @cached_property
    def captions(self) -> CodeLabels:
        return CodeLabels.from_code_lists(self.definitions.code_lists)

    @cached_property
    def schools(self) -> DataFrame:
        """One row per registered school and wave."""
        return school_attributes(self.sources.raw_table(REGISTRY), self.waves)

    @cached_property
    def _registry(self) -> DataFrame:
        return pin(self.schools.select(*SCHOOL_KEY, *SCHOOL_ATTRIBUTES))

    @cached_property
    def _school_lookup(self) -> LookupTable:
        return LookupTable(self._registry, SCHOOL_KEY)

    @cached_property
    def _located(self) -> ColocatedForms:
        return ColocatedForms(
            self.sources, self._registry, lambda respondent: self.items([respondent])
        )

    def prepare(
        self,
        respondents: Sequence[str] = RESPONDENTS,
        *,
        schools: bool = False,
        captions: bool = False,
    ) -> Study:
        """Run initialization steps concurrently instead of lazily on first use.

        This builds the catalog, opens the raw files for ``respondents``, and optionally
        merges the registry and fetches the captions. A missing source raises an error.
        """

        def open_files(respondent: str) -> None:
            for year in self.years:
                self.sources.column_types(respondent, year)

        steps = {"catalog": lambda: self.catalog}
        steps |= {
            respondent: partial(open_files, respondent) for respondent in respondents
        }
        if schools:
            steps["schools"] = lambda: self._school_lookup
        if captions:
            steps["captions"] = lambda: self.captions
        run_concurrently(
            self.spark,
            [step for name, step in steps.items() if name not in self._prepared],
        )
        self._prepared.update(steps)
        return self

    def _has_variable(self, item: Item, name: str | None) -> bool:
        return (
            self.sources.column_types(item.respondent, item.survey_year).get(name)
            == "double"
        )

    def absent_items(self, respondents: Sequence[str] = RESPONDENTS) -> list[Item]:
        """Return the items whose source variable has no exact match among the raw file's question columns."""
        return [
            item
            for item in self.catalog.items
            if item.respondent in respondents
            and not self._has_variable(item, item.source_var)
        ]

    def items(
        self,
        respondents: Sequence[str] = RESPONDENTS,
        where: Callable[[Item], bool] | None = None,
    ) -> list[Item]:
        """Return the readable items in slot order, logging any mapped variables that are missing.

        An item's ``gate_var`` is cleared if the file lacks that column, so its answers are retained.
        """
        self.prepare(respondents)
        for item in filter(where, self.absent_items(respondents)):
            log.warning("Mapped variable is absent: %s", item)
        readable = [
            (
                item
                if self._has_variable(item, item.gate_var)
                else replace(item, gate_var=None)
            )
            for item in filter(where, self.catalog.items)
            if item.respondent in respondents
            and self._has_variable(item, item.source_var)
        ]
        return sorted(
            readable, key=lambda it: (it.respondent, it.survey_year, it.indicator_id)
        )

    def count_cells(self, questionnaire: Questionnaire) -> int:
        """Count a questionnaire's item cells in its raw file, an upper bound on its microdata row count."""
        return self.sources.raw_file(
            questionnaire.respondent, questionnaire.survey_year
        ).count() * len(questionnaire.items)

    def forms(
        self, items: Sequence[Item], reader: FileReader | None = None
    ) -> DataFrame:
        """Return the union of all packed person-level forms and the ``school_forms``."""
        if items and not any(item.is_personal for item in items):
            return self.school_forms(items, reader)
        questionnaires = [
            questionnaire
            for questionnaire in group_into_questionnaires(items)
            if questionnaire.respondent != SCHOOL
        ]
        person_forms = pack_forms(
            self.spark, reader or self.sources.raw_file, questionnaires
        )
        if all(item.is_personal for item in items):
            return person_forms
        return stack([person_forms, self.school_forms(items, reader)])

    def school_forms(
        self, items: Sequence[Item], reader: FileReader | None = None
    ) -> DataFrame:
        """Return one packed form per school and wave, merged from all of its school-level submissions."""
        questionnaires = [
            questionnaire
            for questionnaire in group_into_questionnaires(items)
            if questionnaire.respondent == SCHOOL
        ]
        return merge_duplicate_forms(
            pack_forms(self.spark, reader or self.sources.raw_file, questionnaires),
            items,
        )

    def select_forms(
        self,
        items: Sequence[Item],
        build_columns: Callable[
            [Questionnaire], Sequence[str]
        ] = lambda questionnaire: (),
    ) -> DataFrame:
        """Select each raw form's ids, plus any columns that ``build_columns`` derives from its wide file."""
        return select_forms(
            self.spark,
            self.sources.raw_file,
            group_into_questionnaires(items),
            build_columns,
        )

    def cleaned_forms(self, items: Sequence[Item], *kept: str) -> DataFrame:
        """Return one row per person-level form, with its cleaned ``answers`` and the raw variables in ``kept``."""

        def build_columns(questionnaire: Questionnaire) -> list[str]:
            variables = (
                kept
                if questionnaire.items
                else [f"double(NULL) AS {name}" for name in kept]
            )
            return [
                f"{double_array_expr(list(map(cleaned_answer, questionnaire.items)))} AS answers",
                *variables,
            ]

        return self.select_forms(items, build_columns)

    def attach_schools(self, forms: DataFrame) -> DataFrame:
        """Add the ``region_code`` and ``enrollment`` of each form's school in the same wave.

        If the registry is too large to broadcast, the forms are shuffled whenever the result is read.
        """
        return self._school_lookup.join(forms, "left")

    def located_forms(self, items: Sequence[Item]) -> DataFrame:
        """Return the ``forms`` joined with school attributes, for reuse across the steps of a build.

        Regardless of registry size, person-level forms are never shuffled, and school forms only once per study.
        """
        if self._school_lookup.is_small or not items:
            return self.attach_schools(self.forms(items))
        with self._locating:
            colocated = self._located
        return colocated.forms(items)

    @contextmanager
    def last_job(self) -> Iterator[Study]:
        """Let the enclosed job free the copies backing ``located_forms`` as it runs, and free the rest on exit.

        DataFrames built on those copies then become unreadable. A later job co-locates the raw files again.
        """
        self._is_last_job = True
        try:
            yield self
        finally:
            self._is_last_job = False
            if colocated := vars(self).pop("_located", None):
                colocated.close()

    @property
    def frees_forms(self) -> bool:
        """Whether ``located_forms`` is backed by copies that the running job may free."""
        return self._is_last_job and "_located" in vars(self)

    def done_with(self, questionnaire: Questionnaire) -> None:
        """Mark a questionnaire's ``located_forms`` as no longer needed. Inside ``last_job``, this frees their copy."""
        if self.frees_forms:
            self._located.free(questionnaire)

    def microdata(
        self, items: Sequence[Item], reader: FileReader | None = None
    ) -> DataFrame:
        """Return the cleaned microdata in long format, with regions and denominators."""
        return micro.microdata(self.attach_schools(self.forms(items, reader)), items)

    def raw_counts(self, items: Sequence[Item], by_region: bool = False) -> DataFrame:
        """Count the occurrences of each raw answer."""
        forms = self.forms(items)
        return micro.count_raw_answers(
            self.attach_schools(forms) if by_region else forms, items
        )

    def tally(self, items: Sequence[Item], by_region: bool = True) -> DataFrame:
        """Compute the microdata tally without building the microdata itself.

        If ``by_region`` is false, the registry is not read and the result has no regions or denominators.
        """
        return micro.clean_counts(self.raw_counts(items, by_region), items)

    def stored_tally(self, items: Sequence[Item]) -> micro.StoredTally:
        """Return the ``tally`` by region, eagerly materialized where that makes repeated reads cheaper.

        Aggregation barely reduces amounts and scores, so for large files they are neither shuffled nor
        stored: each answer becomes one tally row, read from its source column on demand.
        """

        def materialize_counts(selected_items: Sequence[Item]) -> DataFrame:
            raw_counts = micro.count_raw_answers(
                self.located_forms(selected_items), selected_items
            )
            return in_session(
                pin(
                    with_shuffle_cleanup(micro.clean_counts(raw_counts, selected_items))
                ),
                self.spark,
            )

        measured_items = [item for item in items if item.is_measured]
        if (
            self.sources.size(
                {(item.respondent, item.survey_year) for item in measured_items}
            )
            <= MAX_BYTES_TO_COUNT
        ):
            aggregated = materialize_counts(items)
            return micro.StoredTally(aggregated, aggregated)
        aggregated = materialize_counts(
            [item for item in items if not item.is_measured]
        )
        unaggregated = micro.to_tally_rows(
            micro.microdata(self.located_forms(measured_items), measured_items)
        )
        return micro.StoredTally(stack([unaggregated, aggregated]), aggregated)
