"""Profile and document the published tables for dashboard developers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wavetally import schemas
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import is_whole
from wavetally.functions.sql import array_of, literal, quoted, yes_no
from wavetally.functions.text import (
    DECIMAL_NUMBER,
    WHOLE_NUMBER,
    matches,
    number_to_text,
)

EXAMPLE_LENGTH = 38

# Title and purpose of each table in the star schema.
_DESCRIPTIONS = {
    "dim_category": ("Categories", "The dashboard's main tabs"),
    "dim_topic": ("Topics", "The menu of topics within each tab"),
    "dim_indicator": (
        "Indicators",
        "Titles, scales and cautions of the charts, and the rules of a refresh",
    ),
    "dim_value_label": (
        "Answer options",
        "The legends of the distribution charts, wave by wave",
    ),
    "dim_wave": ("Waves", "The time axis and the wave filter"),
    "dim_region": ("Regions", "The region filter"),
    "dim_school": (
        "Schools",
        "Breakdowns of the microdata by kind of school, and who answered where",
    ),
    "dim_cross_respondent": (
        "Comparisons of respondents",
        "Which respondent types may share a chart",
    ),
    "fact_indicator_wave": (
        "Indicator figures",
        "The trend chart and the figures of each item",
    ),
    "fact_indicator_wave_region": (
        "Indicator figures by region",
        "The chart that compares regions",
    ),
    "fact_indicator_dist": ("Answer distributions", "The stacked bars of each item"),
    "fact_topic_wave": ("Topic scores", "The overview chart of each topic"),
    "fact_headline": (
        "Headline candidates",
        "The cards that show which topics moved most",
    ),
}

# Inferred types, from narrowest to widest. A column takes the widest type among its values.
_INTEGER, _REAL, _TEXT = 1, 2, 3


def get_table_type(name: str) -> str:
    """Classify a published table as ``dimension``, ``fact`` or ``micro``."""
    if name in schemas.DIMENSIONS:
        return "dimension"
    return "fact" if name in schemas.FACTS else "micro"


def describe_table(name: str) -> tuple[str, str]:
    """Return a published table's display title and its purpose in the dashboard."""
    if name in _DESCRIPTIONS:
        return _DESCRIPTIONS[name]
    respondent, _, year = name.partition("_")[2].rpartition("_")
    return (
        f"{respondent.capitalize()} answers, {year}",
        "The cleaned answers from which a refresh rebuilds the facts",
    )


def _infer_type_expr(column: str, data_type: str) -> str:
    if data_type == "string":
        # Numbers start with a digit or a minus, both of which sort before the colon.
        return f"""CASE
            WHEN {column} >= ':' THEN {_TEXT}
            WHEN {matches(column, WHOLE_NUMBER)} THEN {_INTEGER}
            WHEN {matches(column, DECIMAL_NUMBER)} THEN {_REAL}
            WHEN {column} IS NOT NULL THEN {_TEXT}
        END"""
    is_integer = is_whole(column) if data_type == "double" else "true"
    return f"CASE WHEN {column} IS NULL THEN NULL WHEN {is_integer} THEN {_INTEGER} ELSE {_REAL} END"


def _to_string_expr(expr: str, data_type: str) -> str:
    return f"string({number_to_text(expr) if data_type == 'double' else expr})"


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's ``data_type``, ``nullable`` flag and ``example`` in one pass over all rows.

    Types are inferred from the values, so whole-number doubles and digit strings are ``integer``.
    """
    profiles_expr = array_of(
        f"""struct({literal(column)} AS column_name, {col_no} AS col_no,
            max({_infer_type_expr(quoted(column), data_type)}) AS widest,
            count({quoted(column)}) AS n_filled,
            left({_to_string_expr(f"any_value({quoted(column)}, true)", data_type)}, {EXAMPLE_LENGTH}) AS example)"""
        for col_no, (column, data_type) in enumerate(df.dtypes, 1)
    )
    aggregated = df.selectExpr("count(*) AS n_rows", f"{profiles_expr} AS columns")
    return with_columns(
        aggregated.selectExpr("n_rows", "inline(columns)"),
        data_type=f"CASE widest WHEN {_INTEGER} THEN 'integer' WHEN {_TEXT} THEN 'text' ELSE 'real' END",
        nullable=yes_no("n_filled < n_rows"),
    )


def column_dictionary(profiles: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the data dictionary by joining column profiles to their local headers and descriptions."""
    return profiles.join(headers, "column_name", "left").selectExpr(
        *("table_name", "column_name", "col_no", "local_header", "description"),
        *("data_type", "nullable", "example"),
    )


def handover_summary(
    tables: Mapping[str, DataFrame], micro_row_counts: DataFrame
) -> DataFrame:
    """Return a single row of summary metrics for the handover note.

    ``tables`` holds the dimensions and facts, and ``micro_row_counts`` each microdata table's ``n_rows``.
    """

    def select_with_source(name: str, *columns: str) -> DataFrame:
        return tables[name].selectExpr(f"'{name}' AS source", *columns)

    def row_count_expr(name: str) -> str:
        return f"count_if(source = '{name}')"

    combined = stack(
        [
            select_with_source(
                "dim_indicator",
                "comparable",
                "display_scope",
                "category_code",
                "topic_code",
            ),
            select_with_source("dim_category"),
            select_with_source("dim_cross_respondent", "is_valid"),
            select_with_source("fact_indicator_wave"),
            select_with_source("fact_topic_wave", "topic_code AS scored_topic"),
            select_with_source("fact_headline"),
            micro_row_counts.select("n_rows"),
        ]
    )
    visible_filter = "FILTER (WHERE display_scope != 'hidden')"
    return combined.agg(
        *aliased_columns(
            n_dim_tables=f"{len(tables.keys() & schemas.DIMENSIONS.keys())}L",
            n_fact_tables=f"{len(tables.keys() & schemas.FACTS.keys())}L",
            n_micro_tables="count(n_rows)",
            n_indicators=row_count_expr("dim_indicator"),
            n_comparable="count_if(comparable = 'Y')",
            n_conditional="count_if(comparable = 'conditional')",
            n_not_comparable="count_if(comparable = 'N')",
            n_categories=row_count_expr("dim_category"),
            n_visible_categories=f"count(DISTINCT category_code) {visible_filter}",
            n_visible_topics=f"count(DISTINCT topic_code) {visible_filter}",
            n_micro_rows="coalesce(sum(n_rows), 0)",
            n_pairs=row_count_expr("dim_cross_respondent"),
            n_valid_pairs="count_if(is_valid = 'Y')",
            n_fact_rows=row_count_expr("fact_indicator_wave"),
            n_fact_topics="count(DISTINCT scored_topic)",
            n_headlines=row_count_expr("fact_headline"),
        )
    )
