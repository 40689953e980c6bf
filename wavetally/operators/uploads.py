"""Process long-format answers uploaded by administrators: corrections, late-arriving data and new waves.

Results must not be affected by duplicate lines, revised or resubmitted files, or versions that
arrive out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally import schemas
from wavetally.config import OVERALL
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import accurate_sum, nan_to_null
from wavetally.functions.sql import is_in
from wavetally.functions.text import blank_to_null
from wavetally.operators.joins import LookupTable
from wavetally.schemas import ANSWER_KEY, PERSON_KEY
from wavetally.sources.buckets import BucketSpec, choose_join_hint

ACCEPTED = "accepted"
VALIDATION_STATUSES = (
    ACCEPTED,
    "missing_key",
    "unknown_wave",
    "unknown_indicator",
    "out_of_range",
)

# Maps each target table to the predicate that routes validated lines to it.
ROUTING_CONDITIONS = {
    "accepted": f"verdict = '{ACCEPTED}'",
    "quarantine": f"verdict != '{ACCEPTED}'",
}

# Columns that order the versions of an answer; higher values are newer.
VERSION_COLUMNS = ("exported_at", "line_id")


def _first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key. Spark shuffles only each task's first row per key, which avoids skew."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, place=row_number_expr).where("place = 1").drop("place")


def deduplicate_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per ``line_id``. Rows that share an id are assumed to be identical."""
    return _first_per_key(uploads, ["line_id"], "line_id")


def _with_validation_status(
    uploads: DataFrame, indicators: DataFrame, years: Sequence[int]
) -> DataFrame:
    rules = indicators.selectExpr(
        "indicator_id",
        "struct(respondent, stat_type, scale_min, scale_max) AS indicator",
    )
    value = nan_to_null("value")
    return with_columns(
        uploads.join(F.broadcast(rules), "indicator_id", "left"),
        verdict=f"""CASE
            WHEN survey_year IS NULL
                OR coalesce(respondent_id, '') = '' OR coalesce(indicator_id, '') = ''
                THEN 'missing_key'
            WHEN NOT {is_in('survey_year', years)} THEN 'unknown_wave'
            WHEN indicator IS NULL THEN 'unknown_indicator'
            WHEN indicator.stat_type = 'excluded' THEN '{ACCEPTED}'
            WHEN {value} < 0 OR {value} > indicator.scale_max
                OR (indicator.stat_type = 'likert' AND {value} < indicator.scale_min)
                THEN 'out_of_range'
            ELSE '{ACCEPTED}'
        END""",
    )


def validate_lines(
    uploads: DataFrame, indicators: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Add a ``verdict`` column with each line's first failed check in ``VALIDATION_STATUSES``, or ``ACCEPTED``.

    ``indicators`` is broadcast, so it should come from a ``Catalog``, which validates its size.
    """
    return _with_validation_status(uploads, indicators, years).selectExpr(
        *uploads.columns, "verdict"
    )


def route_lines(
    uploads: DataFrame, indicators: DataFrame, years: Sequence[int]
) -> dict[str, DataFrame]:
    """Return the validated, deduplicated lines for each target table in ``ROUTING_CONDITIONS``."""
    validated_df = validate_lines(uploads, indicators, years)
    return {
        name: deduplicate_lines(validated_df.where(condition))
        for name, condition in ROUTING_CONDITIONS.items()
    }


def summarize_uploads(validated_df: DataFrame) -> DataFrame:
    """Count the lines of each upload by validation status. Expects deduplicated input."""
    status_counts = {
        f"n_{status}": f"count_if(verdict = '{status}')"
        for status in VALIDATION_STATUSES
    }
    return validated_df.groupBy("upload_id").agg(
        *aliased_columns(n_lines="count(*)", **status_counts)
    )


def accepted_answers(
    uploads: DataFrame, indicators: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return accepted lines as microdata rows with ``VERSION_COLUMNS``, including superseded versions."""
    normalized_df = with_columns(
        _with_validation_status(uploads, indicators, years).where(
            f"verdict = '{ACCEPTED}'"
        ),
        respondent="indicator.respondent",
        value=nan_to_null("value"),
        missing_fix=blank_to_null("missing_fix"),
        region_code=f"if(region_code > {OVERALL}, region_code, NULL)",
        enrollment_denominator=nan_to_null("enrollment_denominator"),
    )
    return normalized_df.selectExpr(*schemas.MICRO.names, *VERSION_COLUMNS)


def latest_answers(accepted_df: DataFrame) -> DataFrame:
    """Return the latest line for each respondent, indicator and wave, regardless of arrival order."""
    return _first_per_key(
        accepted_df,
        ANSWER_KEY,
        ", ".join(f"{column} DESC" for column in VERSION_COLUMNS),
    )


def answer_lookup(answers: DataFrame) -> LookupTable:
    """Build a key lookup from materialized current answers, used to find the microdata rows they replace."""
    return LookupTable(answers.select(*ANSWER_KEY), ANSWER_KEY, leading=PERSON_KEY)


def match_in_buckets(
    stored: DataFrame, buckets: BucketSpec, answers: DataFrame, n_answers: int, how: str
) -> DataFrame:
    """Join microdata bucketed by respondent to current answers, using ``left_semi`` or ``left_anti``.

    Only the answer keys are shuffled. They are collected into one array per respondent, bounded by the
    catalog size, so the respondent id is the only join key and the microdata needs no shuffle.
    """
    grouped_keys = buckets.align(answers.select(*ANSWER_KEY)).groupBy("respondent_id")
    keys_by_respondent = grouped_keys.agg(
        *aliased_columns(replaced="collect_list(struct(indicator_id, survey_year))")
    ).toDF("sender_id", "replaced")
    join_condition = "respondent_id = sender_id AND array_contains(replaced, struct(indicator_id, survey_year))"
    return stored.join(
        keys_by_respondent.hint(choose_join_hint(n_answers / buckets.count)),
        F.expr(join_condition),
        how,
    )


def count_matches(replaced_df: DataFrame, answers: DataFrame) -> DataFrame:
    """Count all answers (``n_uploaded``) and those matching ``replaced_df`` (``n_updated``) per indicator and wave."""
    replaced_df = replaced_df.selectExpr(*ANSWER_KEY, "true AS is_replaced").distinct()
    return (
        stack([replaced_df, answers.select(*ANSWER_KEY)])
        .groupBy("indicator_id", "survey_year")
        .agg(
            *aliased_columns(
                n_uploaded="count(*) - count(is_replaced)",
                n_updated="count(is_replaced)",
            )
        )
    )


def merge_report(match_counts: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Report inserted, updated and unchanged row counts and post-merge totals per indicator and wave."""
    group_keys = ["indicator_id", "survey_year"]
    merged_totals = merged_df.groupBy(*group_keys).agg(
        *aliased_columns(
            n_rows="count(*)", n_valid="count(value)", value_sum=accurate_sum("value")
        )
    )
    return (
        merged_totals.join(match_counts, group_keys, "left")
        .fillna(0, ["n_uploaded", "n_updated"])
        .selectExpr(
            *group_keys,
            *(
                "n_uploaded - n_updated AS n_inserted",
                "n_updated",
                "n_rows - n_uploaded AS n_kept",
            ),
            *("n_rows", "n_valid", "value_sum"),
        )
    )
