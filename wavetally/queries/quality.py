"""Reports on source data quality and the impact of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.analysis import coverage, quality, screening
from wavetally.config import PEOPLE
from wavetally.operators.statistics import summary_statistics
from wavetally.sources.inputs import Sources
from wavetally.sources.small import fetch_rows, create_small_dataframe
from wavetally.study import Study


def source_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Run preflight checks on each raw file's rows, mapped variables, ids and schools."""
    return coverage.preflight(Study.from_folder(spark, folder))


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the microdata, the school registry and the indicator definitions."""
    return coverage.find_duplicate_keys(Study.from_folder(spark, folder))


def respondent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct respondents and schools in the microdata per respondent type and wave."""
    return coverage.respondent_counts(Study.from_folder(spark, folder))


def school_response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each registered school's respondent count with its enrollment."""
    return coverage.school_response_rates(Study.from_folder(spark, folder))


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each cleaning rule imputed or removed, per indicator and wave."""
    study = Study.from_folder(spark, folder)
    items = study.items(PEOPLE)
    return quality.cleaning_impact(study.raw_counts(items), items)


def quality_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each indicator's counts and mean for every wave, along with its flags and notes."""
    study = Study.from_folder(spark, folder)
    tally = study.tally(study.items(), by_region=False)
    indicators = study.catalog.indicators
    return quality.quality_matrix(
        summary_statistics(tally, indicators), indicators, study.years
    )


def coding_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw values that have no label and labelled codes that never occur."""
    study = Study.from_folder(spark, folder)
    items = study.items(PEOPLE, lambda item: item.is_coded and bool(item.codes))
    return quality.coding_anomalies(study.raw_counts(items), items)


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find answer options that were added, removed or reworded, and count the affected answers."""
    study = Study.from_folder(spark, folder).prepare(PEOPLE)
    catalog = study.catalog
    changes = quality.changed_options(
        catalog.value_labels, catalog.indicators, study.waves
    )
    change_rows = fetch_rows(changes, "changed options")
    affected_ids = {row["indicator_id"] for row in change_rows}
    items = study.items(PEOPLE, lambda item: item.indicator_id in affected_ids)
    return quality.count_option_uses(
        create_small_dataframe(spark, change_rows, changes.schema),
        study.raw_counts(items),
        items,
        study.years,
    )


def blank_share_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each question's share of blanks, to detect a changed response base."""
    study = Study.from_folder(spark, folder)
    items = study.items(PEOPLE)
    return quality.blank_share_shift(study.raw_counts(items), items, study.years)


def spending_blank_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean spending with blanks treated as missing versus as zero."""
    study = Study.from_folder(spark, folder)
    items = study.items(
        PEOPLE, lambda item: item.is_cost and item.stat_type == "continuous"
    )
    return quality.blank_sensitivity(study.raw_counts(items), items)


def small_cell_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers and schools for each visible figure and flag cells too small to publish."""
    study = Study.from_folder(spark, folder).prepare(schools=True)
    visible_items = study.items(where=lambda item: not item.is_hidden)
    return quality.small_cells(study.microdata(visible_items), study.catalog.indicators)


def form_quality_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each person-level form as duplicate, break-off, straight-lining, speeding or valid."""
    return screening.screen_forms(
        screening.read_raw_forms(Study.from_folder(spark, folder))
    )


def remarks_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the free text of all forms to composed Unicode so equivalent strings compare equal."""
    sources = Sources.from_folder(spark, folder)
    return quality.normalize_remarks(
        {respondent: sources.raw_table(respondent) for respondent in PEOPLE}
    )
