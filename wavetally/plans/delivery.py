"""Build the dashboard delivery: eight dimension tables, five fact tables, microdata and documentation.

Each delivery is published as one release of its output folder. It fully replaces the previous release,
and only after all writes have completed.
"""

from __future__ import annotations

from threading import Event

from wavetally.config import RAW_SOURCES, SCHOOL
from wavetally.errors import ValidationError
from wavetally.operators.catalog import unmapped_questions
from wavetally.operators.checks import require_empty
from wavetally.operators.items import Questionnaire
from wavetally.operators.rules import topic_notes
from wavetally.operators.schools import conflict_counts
from wavetally.plans.documents import profile_tables, write_documents
from wavetally.plans.microdata import write_microdata
from wavetally.plans.star import (
    build_catalog_dimensions,
    fact_tables,
    build_school_dimension,
    write_tables,
)
from wavetally.session import run_concurrently
from wavetally.sources.releases import Draft, Release
from wavetally.sources.small import with_shuffle_cleanup
from wavetally.study import Study


def validate_sources(study: Study) -> None:
    """Raise on issues a non-strict build tolerates: missing variables, duplicate indicators and missing school ids."""
    missing_items = study.absent_items()
    if missing_items:
        raise ValidationError(
            f"Mapped variables are absent: {'; '.join(map(str, missing_items))}"
        )
    if study.catalog.repeated_ids:
        duplicate_ids = ", ".join(study.catalog.repeated_ids)
        raise ValidationError(f"Indicators are defined more than once: {duplicate_ids}")
    school_forms = study.sources.raw_table(SCHOOL)
    forms_without_id = school_forms.where("try_cast(schid AS BIGINT) IS NULL")
    require_empty(
        forms_without_id.select("survey_year", "case_no"), "School forms lack an id"
    )


def write_catalog(study: Study, draft: Draft) -> None:
    """Write the catalog dimensions and the reference tables needed to rebuild the fact tables.

    Including the code lists and topic notes lets a delivery be refreshed and verified
    without access to the study's sources.
    """
    reference_tables = {
        "code_lists": study.definitions.small.code_lists.drop("origin"),
        "topic_notes": topic_notes(study.definitions.small.rules),
    }
    run_concurrently(
        study.spark,
        [
            lambda: write_tables(draft, build_catalog_dimensions(study)),
            lambda: write_tables(draft, reference_tables, "parquet"),
        ],
    )


def write_quality_reports(study: Study, draft: Draft) -> None:
    """Write reports on data excluded from the build: unmapped questions and conflicting school answers."""
    definitions = study.definitions.small
    items = study.items([SCHOOL])
    school_forms = study.located_forms(items) if items else study.school_forms(items)
    reports = {
        "unmapped_questions": unmapped_questions(
            definitions.links, definitions.taxonomy
        ),
        "school_conflicts": with_shuffle_cleanup(conflict_counts(school_forms)),
    }
    write_tables(draft, reports)


def publish_catalog(study: Study, folder: str) -> Release:
    """Publish a catalog-only delivery that later refreshes can populate from uploads."""
    study.prepare((), captions=True)
    draft = Draft(study.spark, folder)
    write_catalog(study, draft)
    return draft.publish(years=study.years, form_years=study.years)


def publish_delivery(study: Study, folder: str, *, strict: bool = False) -> Release:
    """Publish a full delivery, replacing all tables of the previous release.

    A missing source always raises. With ``strict``, ``validate_sources`` also runs before any file is
    written. Running this as the study's ``last_job`` reduces disk usage.
    """
    aggregates_done = Event()

    def write_aggregates(draft: Draft) -> None:
        steps = [
            lambda: write_tables(draft, fact_tables(study)),
            lambda: write_quality_reports(study, draft),
        ]
        try:
            run_concurrently(study.spark, steps)
        finally:
            aggregates_done.set()

    def on_written(questionnaire: Questionnaire) -> None:
        # Fact tables and quality reports read the same forms. Block the next table write so their
        # many short jobs do not queue behind it.
        if study.frees_forms:
            aggregates_done.wait()
            study.done_with(questionnaire)

    study.prepare(RAW_SOURCES, schools=True, captions=True)
    if strict:
        validate_sources(study)
    with Draft.provisional(study.spark, folder) as draft:
        steps = [
            # Profile the microdata right away to keep the cluster busy during the small final fact table stages.
            lambda: profile_tables(
                draft, write_microdata(study, draft, on_written=on_written)
            ),
            lambda: write_aggregates(draft),
            lambda: write_tables(
                draft,
                {"dim_school": with_shuffle_cleanup(build_school_dimension(study))},
            ),
            lambda: write_catalog(study, draft),
        ]
        profiles, *_ = run_concurrently(study.spark, steps)
        write_documents(draft, profiles)
    return draft.publish(years=study.years, form_years=study.years)
