"""Reports on the steps that turn raw forms into microdata: school data, reshaping and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import PEOPLE, RAW_SOURCES, SCHOOL
from wavetally.operators import micro, schools
from wavetally.operators.forms import FORM_COLUMNS, unpivot
from wavetally.operators.items import attach_items
from wavetally.plans.microdata import publish_microdata, read_microdata
from wavetally.plans.star import build_school_dimension
from wavetally.sources.scratch import create_process_scratch_folder
from wavetally.study import Study


def school_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per registered school and wave, with its codes and total enrollment."""
    return Study.from_folder(spark, folder).schools


def dim_school(spark: SparkSession, folder: str) -> DataFrame:
    """Return each school's decoded attributes and participating respondent types per wave."""
    return build_school_dimension(
        Study.from_folder(spark, folder).prepare(RAW_SOURCES, captions=True)
    )


def school_duplicates_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each school's forms, keeping only answer values that do not conflict."""
    study = Study.from_folder(spark, folder)
    items = study.items([SCHOOL])
    return micro.microdata(study.school_forms(items), items, "n_forms").select(
        "survey_year", "school_id", "indicator_id", "value", "missing_fix", "n_forms"
    )


def school_conflict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the schools with duplicate forms, and their conflicting answers, per wave."""
    study = Study.from_folder(spark, folder)
    return schools.conflict_counts(study.school_forms(study.items([SCHOOL])))


def answers_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot raw person-level answers from all waves into one long table with stable indicator ids."""
    study = Study.from_folder(spark, folder)
    items = study.items(PEOPLE)
    unpivoted = attach_items(
        unpivot(study.forms(items)), items, "indicator_id", "source_var"
    )
    return unpivoted.select(*FORM_COLUMNS, "indicator_id", "source_var", "raw_value")


def answers_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned person-level answers, tagged with the applicable cleaning rules."""
    study = Study.from_folder(spark, folder)
    items = study.items(PEOPLE)
    cleaned = micro.microdata(study.forms(items), items, "case_no")
    return cleaned.select(*FORM_COLUMNS, "indicator_id", "value", "missing_fix")


def micro_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the microdata for all respondent types as CSV tables and read it back as one DataFrame."""
    with Study.from_folder(spark, folder).last_job() as study:
        return read_microdata(
            publish_microdata(study, create_process_scratch_folder(spark))
        )
