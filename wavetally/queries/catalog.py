"""Reports on the definitions: the sheets, the codebook, the catalog and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally import schemas
from wavetally.definitions import Definitions
from wavetally.frames import stack
from wavetally.operators import catalog, dimensions
from wavetally.plans.star import build_code_dimensions
from wavetally.queries._support import write_and_read_back, publish_to_scratch
from wavetally.sources.codebook import read_value_labels
from wavetally.sources.inputs import Sources
from wavetally.study import Study

_SCALE_COLUMNS = ("scale_min", "scale_max", "scale_min_label", "scale_max_label")


def _load_definitions(spark: SparkSession, folder: str) -> Definitions:
    return Definitions(Sources.from_folder(spark, folder))


def link_sheet_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the link sheet, which maps each indicator to its variable per wave, into named columns."""
    return _load_definitions(spark, folder).links


def codebook_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read each raw variable's label, with one row per labelled answer code."""
    return read_value_labels(Sources.from_folder(spark, folder).table("codebook"))


def catalog_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return each linked indicator's category, topic or subscale, and statistic type."""
    return _load_definitions(spark, folder).linked.select(
        "indicator_id",
        "respondent",
        *schemas.TOPIC_COLUMNS,
        "stat_type",
        "var_w1",
        "var_w2",
    )


def unmapped_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Find link sheet questions that are missing from the taxonomy and so dropped from the catalog."""
    definitions = _load_definitions(spark, folder)
    return catalog.unmapped_questions(definitions.links, definitions.taxonomy)


def catalog_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each linked indicator's scale bounds, endpoint labels and positive code."""
    definitions = _load_definitions(spark, folder)
    with_scales = catalog.describe_scales(definitions.linked, definitions.variables)
    return with_scales.select("indicator_id", *_SCALE_COLUMNS, "positive_code")


def catalog_comparability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each linked indicator's cross-wave comparability, display scope and topic mean flag."""
    return catalog.apply_decisions(_load_definitions(spark, folder).linked).selectExpr(
        "indicator_id",
        "comparable",
        "issue_note AS data_issue",
        "display_scope",
        "include_topic_mean",
    )


def catalog_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each linked indicator's published name, reverse-scoring flags and notes."""
    columns = (
        *(
            "indicator_id",
            "indicator_name",
            "source_area",
            "reverse_item",
            "reverse_scope",
        ),
        *("response_base", "data_issue", "caution"),
    )
    with_decisions = catalog.apply_decisions(_load_definitions(spark, folder).linked)
    return catalog.select_published_columns(with_decisions, columns)


def catalog_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indicators declared outside the link sheet, enriched from the codebook."""
    declared = _load_definitions(spark, folder).indicators.where("origin != 'linked'")
    columns = (
        *(
            "indicator_id",
            "respondent",
            "indicator_name",
            "var_w1",
            "var_w2",
            "stat_type",
        ),
        *("scale_points", *_SCALE_COLUMNS, "link_grade", "comparable"),
    )
    return catalog.select_published_columns(declared, columns)


def dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published indicator catalog. Duplicate ids are logged."""
    indicators = _load_definitions(spark, folder).fetch_catalog().indicators
    return write_and_read_back(spark, "dim_indicator", indicators)


def exclusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the indicators excluded from the time series, with the reason for each."""
    return dimensions.exclusion_report(_load_definitions(spark, folder).indicators)


def code_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the published category, wave and region dimensions."""
    release = publish_to_scratch(
        spark, build_code_dimensions(Study.from_folder(spark, folder))
    )
    columns_by_table = {
        "dim_wave": (
            "string(survey_year) AS code",
            "wave_label AS label",
            "wave_code AS detail",
            "wave_no",
        ),
        "dim_category": (
            "category_code AS code",
            "category_name AS label",
            "main_respondents AS detail",
            "classification_status",
        ),
        "dim_region": ("string(region_code) AS code", "region_name AS label"),
    }
    return stack(
        release.read(name).selectExpr(f"'{name}' AS table_name", *columns)
        for name, columns in columns_by_table.items()
    )


def dim_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published hierarchy of categories and topics, which the dashboard shows as tabs."""
    indicators = dimensions.build_indicator_dimension(
        _load_definitions(spark, folder).small.indicators
    )
    return write_and_read_back(
        spark, "dim_topic", dimensions.build_topic_dimension(indicators)
    )


def dim_value_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each indicator's answer options per wave, for chart legends."""
    return dimensions.build_value_label_dimension(
        _load_definitions(spark, folder).indicators
    )


def dim_cross_respondent(spark: SparkSession, folder: str) -> DataFrame:
    """List which respondent types can be compared in one chart, and why the others cannot."""
    return _load_definitions(spark, folder).cross_respondent


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the indicators in each category, including empty categories."""
    definitions = _load_definitions(spark, folder)
    return dimensions.category_counts(
        dimensions.build_category_dimension(definitions.code_lists),
        dimensions.build_indicator_dimension(definitions.indicators),
    )
