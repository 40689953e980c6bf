"""Build the eight dimension tables and the catalog reports published with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally import schemas
from wavetally.config import FORM_WAVES, RESPONDENTS, Wave
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.sql import literal, yes_no
from wavetally.functions.text import drop_review_marks, matches, strip_white_space
from wavetally.operators.captions import CodeLabels
from wavetally.operators.catalog import (
    GRADE_MEASURED_DIFFERENTLY,
    GRADE_ONE_WAVE_ONLY,
    options_column,
    select_published_columns,
)
from wavetally.schemas import SCHOOL_KEY

PROVISIONAL = "provisional"

# The cross sheet status of a valid comparison, and the replacements that turn other statuses into reasons.
KEPT = "kept"
REASON_REPLACEMENTS = (("broken(", ""), (" unselected", " not asked"), (")", ""))

_NUMERIC_CODE = r"\A[1-9][0-9]{0,8}\z"

# Output sort order of each table. dim_school is too large to be worth sorting.
SORT_ORDERS = {
    "dim_category": ("category_code",),
    "dim_topic": ("category_code", "topic_code", "respondent"),
    "dim_indicator": ("category_code", "topic_code", "indicator_id"),
    "dim_value_label": ("indicator_id", "survey_year", "code"),
    "dim_wave": ("survey_year",),
    "dim_region": ("region_code",),
    "dim_cross_respondent": ("topic", "pair"),
}


def build_indicator_dimension(
    catalog: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Return the published catalog, without intermediate columns and editorial fields."""
    return select_published_columns(catalog, schemas.indicator_columns(waves))


def build_topic_dimension(indicators: DataFrame) -> DataFrame:
    """Return the distinct categories and topics with visible indicators, by respondent type."""
    visible = indicators.where("display_scope != 'hidden'")
    return visible.selectExpr(*schemas.DIMENSIONS["dim_topic"].names).distinct()


def build_value_label_dimension(
    catalog: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Return one row per indicator, wave and answer option, with the label used in that wave."""
    map_entries = ", ".join(f"{wave.year}, {options_column(wave)}" for wave in waves)
    options = (
        catalog.where("origin != 'score'")
        .selectExpr(
            "indicator_id", f"explode(map({map_entries})) AS (survey_year, options)"
        )
        .selectExpr("indicator_id", "survey_year", "inline(options)")
    )
    return select_published_columns(options, options.columns)


def build_cross_respondent_dimension(cross_sheet: DataFrame) -> DataFrame:
    """Flag which respondent types can share a chart on each topic, with a reason for invalid pairs."""
    reason = "status"
    for substring, replacement in REASON_REPLACEMENTS:
        reason = f"replace({reason}, {literal(substring)}, {literal(replacement)})"
    flagged = with_columns(
        cross_sheet,
        is_valid=yes_no(f"status = '{KEPT}'"),
        invalid_reason=f"if(status = '{KEPT}', NULL, {reason})",
        note=strip_white_space(drop_review_marks("note")),
    )
    return select_published_columns(
        flagged, schemas.DIMENSIONS["dim_cross_respondent"].names
    )


def build_category_dimension(code_lists: DataFrame) -> DataFrame:
    """Return the categories, marked provisional until the research team confirms them."""
    return code_lists.where("list_name = 'category'").selectExpr(
        "code AS category_code",
        "label AS category_name",
        "detail AS main_respondents",
        f"'{PROVISIONAL}' AS classification_status",
    )


def _filter_numeric_codes(code_lists: DataFrame, list_name: str) -> DataFrame:
    return code_lists.where(
        f"list_name = '{list_name}' AND {matches('code', _NUMERIC_CODE)}"
    )


def wave_dimension(code_lists: DataFrame, code_labels: CodeLabels) -> DataFrame:
    """Build the wave dimension from the code lists, numbering waves in year order."""
    waves = _filter_numeric_codes(code_lists, "wave").selectExpr(
        "int(code) AS survey_year",
        "detail AS wave_code",
        "row_number() OVER (PARTITION BY list_name ORDER BY int(code)) AS wave_no",
        "label AS wave_label",
    )
    return with_columns(waves, **code_labels.stamp())


def region_dimension(code_lists: DataFrame) -> DataFrame:
    """Build the region dimension from the code lists."""
    regions = _filter_numeric_codes(code_lists, "region")
    return regions.selectExpr("int(code) AS region_code", "label AS region_name")


def school_dimension(
    schools: DataFrame, forms: DataFrame, code_labels: CodeLabels
) -> DataFrame:
    """Return each registered school with decoded attributes and a response flag per respondent type."""
    response_flags = forms.groupBy(*SCHOOL_KEY).agg(
        *aliased_columns(
            **{
                f"has_{respondent}": f"bool_or(respondent = '{respondent}')"
                for respondent in RESPONDENTS
            }
        )
    )
    decoded = with_columns(
        schools.join(response_flags, list(SCHOOL_KEY), "left"),
        region_name=code_labels.label("region", "region_code"),
        found_name=code_labels.label("foundation", "found_code"),
        coed_name=code_labels.label("coed", "coed_code"),
        **{
            f"has_{respondent}": yes_no(f"has_{respondent}")
            for respondent in RESPONDENTS
        },
    )
    return decoded.selectExpr(*schemas.DIMENSIONS["dim_school"].names)


def category_counts(categories: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count indicators per category, including hidden indicators and empty categories."""
    return (
        categories.join(indicators, ["category_code", "category_name"], "left")
        .groupBy("category_code", "category_name", "main_respondents")
        .agg(*aliased_columns(n_indicators="count(display_scope)"))
    )


def exclusion_report(catalog: DataFrame) -> DataFrame:
    """Return the indicators excluded from the time series, with the reason for each."""
    excluded = with_columns(
        catalog.where("comparable = 'N'"),
        reason=f"""CASE
            WHEN issue_note IS NOT NULL THEN 'data_issue'
            WHEN startswith(link_grade, '{GRADE_MEASURED_DIFFERENTLY}') THEN 'measured_differently'
            WHEN startswith(link_grade, '{GRADE_ONE_WAVE_ONLY}') THEN 'one_wave_only'
            ELSE 'other'
        END""",
    )
    columns = (
        *(
            "indicator_id",
            "category_name",
            "topic_name",
            "respondent",
            "indicator_name",
        ),
        *("link_grade", "stat_type", "data_issue", "caution", "reason"),
    )
    return select_published_columns(excluded, columns)
