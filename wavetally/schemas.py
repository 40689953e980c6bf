"""Declared schemas of every table except the wide raw files, whose columns vary by study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wavetally.config import Wave

_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _parse_schema(*parts: str) -> StructType:
    """Build a schema from ``name type`` entries without needing a running session."""
    entries = [entry.split() for entry in ",".join(parts).split(",")]
    return StructType([StructField(name, _TYPES[kind]) for name, kind in entries])


_TOPIC_DDL = (
    "category_code string, category_name string, topic_code string, topic_name string"
)
_SURVEY_METADATA_DDL = "survey_name string, school_level string"

TOPIC_COLUMNS = tuple(_parse_schema(_TOPIC_DDL).names)
SURVEY_METADATA_COLUMNS = tuple(_parse_schema(_SURVEY_METADATA_DDL).names)

_MICRO_DDL = """survey_year int, respondent string, respondent_id string, school_id bigint,
    indicator_id string, value double, missing_fix string, region_code int,
    enrollment_denominator double"""

MICRO = _parse_schema(_MICRO_DDL)

# The lowest and the highest valid answer that a school gave to each item of a wave.
SCHOOL_ANSWER_RANGES = (
    _parse_schema(
        "school_id bigint, survey_year int, first_slot int, n_items int, n_forms bigint"
    )
    .add("lowest", ArrayType(DoubleType()))
    .add("highest", ArrayType(DoubleType()))
)

INPUTS = {
    "codebook": _parse_schema(
        "respondent string, survey_year int, source_var string, col_no int, label string"
    ).add("value_labels", ArrayType(_parse_schema("code double, label string"))),
    "mapping_sheets": _parse_schema("sheet string, row_no int").add(
        "cells", ArrayType(StringType())
    ),
    "taxonomy": _parse_schema(
        "respondent string, area string, question_name string", _TOPIC_DDL
    ),
    "declared_indicators": _parse_schema(
        "indicator_id string, kind string, respondent string, var_w1 string, var_w2 string",
        _TOPIC_DDL,
        """stat_type string, indicator_name string, link_grade string, comparable string,
        caution string""",
    ),
    "decision_rules": _parse_schema(
        """rule_no bigint, kind string, target string, respondent string, survey_year int,
        gate_var string, gate_value double, first_no int, last_no int, topic_code string,
        topic_name string, note string"""
    ),
    "code_lists": _parse_schema(
        "list_name string, code string, label string, detail string, origin string"
    ),
    "micro_uploads": _parse_schema(
        "line_id bigint, upload_id bigint, exported_at timestamp, received_at timestamp",
        _MICRO_DDL,
    ),
}

DIMENSIONS = {
    "dim_category": _parse_schema(
        """category_code string, category_name string, main_respondents string,
        classification_status string"""
    ),
    "dim_topic": _parse_schema(_TOPIC_DDL, "respondent string"),
    "dim_indicator": _parse_schema(
        "indicator_id string",
        _TOPIC_DDL,
        """respondent string, question_name string, item_name string, indicator_name string,
        var_w1 string, var_w2 string, stat_type string, scale_points string, scale_min double,
        scale_max double, scale_min_label string, scale_max_label string, positive_code double,
        reverse_item string, comparable string, data_issue string, response_base string,
        caution string, display_scope string, include_topic_mean string, reverse_scope string""",
    ),
    "dim_value_label": _parse_schema(
        "indicator_id string, survey_year int, code double, label string"
    ),
    "dim_wave": _parse_schema(
        "survey_year int, wave_code string, wave_no int, wave_label string",
        _SURVEY_METADATA_DDL,
    ),
    "dim_region": _parse_schema("region_code int, region_name string"),
    "dim_school": _parse_schema(
        """survey_year int, school_id bigint, region_code int, found_code int, coed_code int,
        region_name string, found_name string, coed_name string, has_student string,
        has_parent string, has_teacher string, has_school string, enrollment double"""
    ),
    "dim_cross_respondent": _parse_schema(
        """pair string, topic string, is_valid string, invalid_reason string, scale string,
        note string"""
    ),
}

_INDICATOR_FACT = _parse_schema(
    _SURVEY_METADATA_DDL,
    "survey_year int, wave_name string, region_code int, region_name string",
    _TOPIC_DDL,
    """respondent string, indicator_id string, indicator_name string, stat_type string,
    comparable string, headline_value double, headline_value_type string, n_valid bigint,
    n_missing bigint, mean double, sd double, median double, p25 double, p75 double,
    scaled_100 double, construct_scaled_100 double, top2_pct double, positive_pct double,
    trimmed_mean double, n_payers bigint, payer_pct double, payer_mean double,
    payer_median double, display_scope string, incident_total double, enrollment_total double,
    n_rate_schools bigint""",
)

FACTS = {
    "fact_indicator_wave": _INDICATOR_FACT,
    "fact_indicator_wave_region": _INDICATOR_FACT,
    "fact_indicator_dist": _parse_schema(
        _SURVEY_METADATA_DDL,
        "indicator_id string",
        _TOPIC_DDL,
        """respondent string, indicator_name string, survey_year int, wave_name string,
        code double, n_valid bigint, pct double, option_label string""",
    ),
    "fact_topic_wave": _parse_schema(
        _SURVEY_METADATA_DDL,
        _TOPIC_DDL,
        """respondent string, survey_year int, wave_name string, n_indicators bigint,
        mean_scaled_100 double, mean_n_valid double, comparable string, caution string""",
    ),
    "fact_headline": _parse_schema(
        _SURVEY_METADATA_DDL,
        _TOPIC_DDL,
        """respondent string, prev_value double, curr_value double, prev_year int, curr_year int,
        delta double, delta_pct double, selection_status string, caution string,
        direction string, abs_delta_rank int""",
    ),
}

INDICATOR_KEY = ("indicator_id", "survey_year", "region_code")
TOPIC_KEY = ("topic_code", "respondent")
ANSWER_KEY = ("respondent_id", "indicator_id", "survey_year")
PERSON_KEY = ("respondent_id", "survey_year")
SCHOOL_KEY = ("school_id", "survey_year")

FACT_KEYS = {
    "fact_indicator_wave": INDICATOR_KEY,
    "fact_indicator_wave_region": INDICATOR_KEY,
    "fact_indicator_dist": ("indicator_id", "survey_year", "code"),
    "fact_topic_wave": (*TOPIC_KEY, "survey_year"),
    "fact_headline": TOPIC_KEY,
}


def adapt_schema_to_waves(schema: StructType, waves: Sequence[Wave]) -> StructType:
    """Fit a schema that has one ``var_w…`` column per wave to another list of waves."""
    fields = []
    for field in schema:
        if field.name == "var_w1":
            fields += [
                StructField(wave.variable_column, StringType()) for wave in waves
            ]
        elif not field.name.startswith("var_w"):
            fields.append(field)
    return StructType(fields)


def indicator_columns(waves: Sequence[Wave]) -> list[str]:
    """The columns of the published catalog."""
    return adapt_schema_to_waves(DIMENSIONS["dim_indicator"], waves).names
