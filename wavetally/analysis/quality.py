"""Data quality reports for answers. Most take the output of ``count_raw_answers`` as ``raw_counts``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.config import OVERALL, PEOPLE, Wave
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import accurate_sum, percent
from wavetally.functions.sql import is_in, literal
from wavetally.functions.text import nfc
from wavetally.operators.cleaning import clean_cells
from wavetally.operators.items import Item, attach_items
from wavetally.operators.statistics import add_overall_rows
from wavetally.schemas import INDICATOR_KEY
from wavetally.sources.scratch import pin

# A shift of this many percentage points in the blank rate suggests a changed response base.
SHIFT_THRESHOLD = 10

# Conventional disclosure control thresholds for a published cell.
MIN_ANSWERS = 10
MIN_SCHOOLS = 3
MAX_SCHOOL_PCT = 50

_ITEM_KEY = ("indicator_id", "survey_year")


def _conditional_counts(**conditions: str) -> dict[str, str]:
    return {
        name: f"sum(if({condition}, n, 0))" for name, condition in conditions.items()
    }


def cleaning_impact(raw_counts: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Count the answers imputed or removed by each cleaning rule, per indicator and wave."""
    count_exprs = _conditional_counts(
        n_rows="true",
        n_raw_missing="raw_value IS NULL",
        n_filled="raw_value IS NULL AND fill_zero",
        n_undefined="removed_as = 'undefined'",
        n_off_base="removed_as = 'off_base'",
        n_out_of_range="removed_as = 'out_of_range'",
        n_valid="value IS NOT NULL",
    )
    return (
        clean_cells(raw_counts, items)
        .groupBy(*_ITEM_KEY)
        .agg(*aliased_columns(**count_exprs))
    )


def coding_anomalies(raw_counts: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Find undefined codes (no label) and unused codes (no answers) for labelled items."""
    counts = with_columns(
        attach_items(pin(raw_counts), items, "codes"),
        is_labelled="array_contains(codes, raw_value)",
    )
    totals = counts.groupBy("slot").agg(
        *aliased_columns(
            **_conditional_counts(n_answered="raw_value IS NOT NULL"),
            used_codes="collect_set(if(is_labelled, raw_value, NULL))",
        )
    )
    totals = attach_items(totals, items, *_ITEM_KEY, "codes")
    undefined_codes = (
        counts.where("NOT is_labelled")
        .groupBy("slot", *aliased_columns(code="raw_value"))
        .agg(*aliased_columns(problem="'undefined_code'", n_rows="sum(n)"))
        .join(F.broadcast(totals), "slot")
    )
    unused_codes = with_columns(
        totals,
        code="explode(array_except(codes, used_codes))",
        problem="'unused_code'",
        n_rows="0L",
    )
    return stack([undefined_codes, unused_codes]).select(
        *_ITEM_KEY, "code", "problem", "n_rows", "n_answered"
    )


def changed_options(
    value_labels: DataFrame, indicators: DataFrame, waves: Sequence[Wave]
) -> DataFrame:
    """Find options added, removed or reworded in the latest wave, for questions asked of individuals."""
    prev_wave, curr_wave = waves[-2:]
    common_indicators = indicators.where(
        f"""{is_in('respondent', PEOPLE)}
        AND {prev_wave.variable_column} IS NOT NULL AND {curr_wave.variable_column} IS NOT NULL"""
    )
    prev_label, curr_label = (
        f"max(if(survey_year = {wave.year}, label, NULL))"
        for wave in (prev_wave, curr_wave)
    )
    diff_cols = aliased_columns(
        change=f"""CASE
            WHEN NOT bool_or(survey_year = {prev_wave.year}) THEN 'added'
            WHEN NOT bool_or(survey_year = {curr_wave.year}) THEN 'removed'
            WHEN NOT {prev_label} <=> {curr_label} THEN 'reworded'
        END""",
        **{
            f"label_{prev_wave.year}": prev_label,
            f"label_{curr_wave.year}": curr_label,
        },
    )
    return (
        value_labels.where(is_in("survey_year", [prev_wave.year, curr_wave.year]))
        .join(common_indicators, "indicator_id", "left_semi")
        .groupBy("indicator_id", "code")
        .agg(*diff_cols)
        .where("change IS NOT NULL")
    )


def count_option_uses(
    options: DataFrame,
    raw_counts: DataFrame,
    items: Sequence[Item],
    years: Sequence[int],
) -> DataFrame:
    """Join per-year answer counts to ``options`` on ``indicator_id`` and ``code``."""
    count_exprs = _conditional_counts(
        **{f"n_{year}": f"survey_year = {year}" for year in years}
    )
    option_counts = (
        attach_items(raw_counts, items, *_ITEM_KEY)
        .groupBy("indicator_id", *aliased_columns(code="raw_value"))
        .agg(*aliased_columns(**count_exprs))
    )
    return options.join(option_counts, ["indicator_id", "code"], "left").fillna(
        0, list(count_exprs)
    )


def blank_share_shift(
    raw_counts: DataFrame, items: Sequence[Item], years: Sequence[int]
) -> DataFrame:
    """Report the shift in each question's blank rate and whether a decision rule accounts for it."""
    prev_year, curr_year = years[-2:]
    count_exprs = _conditional_counts(
        rows_before=f"survey_year = {prev_year}",
        rows_after=f"survey_year = {curr_year}",
        blank_before=f"survey_year = {prev_year} AND raw_value IS NULL",
        blank_after=f"survey_year = {curr_year} AND raw_value IS NULL",
    )
    totals = (
        attach_items(raw_counts, items, *_ITEM_KEY, "has_base_rule", "fill_zero")
        .groupBy("indicator_id")
        .agg(
            *aliased_columns(
                **count_exprs, has_rule="bool_or(has_base_rule OR fill_zero)"
            )
        )
        .where("rows_before > 0 AND rows_after > 0")
    )

    def decimal_product(left: str, right: str) -> str:
        return f"CAST({left} AS DECIMAL(16)) * CAST({right} AS DECIMAL(16))"

    # Cross-multiply to avoid rounding error, since a shift of exactly ten points must be flagged.
    scaled_shift = f"abs({decimal_product('blank_after', 'rows_before')} - {decimal_product('blank_before', 'rows_after')})"
    prev_pct = percent("blank_before", "rows_before")
    curr_pct = percent("blank_after", "rows_after")
    return totals.selectExpr(
        "indicator_id",
        f"{prev_pct} AS blank_pct_{prev_year}",
        f"{curr_pct} AS blank_pct_{curr_year}",
        f"{curr_pct} - {prev_pct} AS shift",
        f"{scaled_shift} * 100 >= {decimal_product('rows_before', 'rows_after')} * {SHIFT_THRESHOLD} AS flagged",
        "has_rule",
    )


def blank_sensitivity(raw_counts: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Compute mean spending with blanks excluded, with blanks imputed as 0, and among payers only."""
    count_exprs = _conditional_counts(
        n_blank="raw_value IS NULL",
        n_negative="raw_value < 0",
        n_zero="raw_value = 0",
        n_payers="raw_value > 0",
    )
    totals = raw_counts.groupBy("slot").agg(
        *aliased_columns(
            **count_exprs, total=accurate_sum("if(raw_value > 0, raw_value, 0D)", "n")
        )
    )
    return attach_items(totals, items, *_ITEM_KEY).selectExpr(
        *_ITEM_KEY,
        *count_exprs,
        "try_divide(total, n_zero + n_payers) AS mean_answered",
        "try_divide(total, n_blank + n_zero + n_payers) AS mean_blank_as_zero",
        "try_divide(total, n_payers) AS payer_mean",
    )


def quality_matrix(
    statistics: DataFrame, indicators: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Join each indicator's flags and notes with its overall counts and mean, pivoted by year."""
    pivot_exprs = {
        f"{metric}_{year}": f"max(if(survey_year = {year}, {metric}, NULL))"
        for year in years
        for metric in ("n_valid", "n_missing", "mean")
    }
    overall = statistics.where(f"region_code = {OVERALL}")
    metadata = indicators.select(
        *(
            "indicator_id",
            "category_name",
            "topic_name",
            "respondent",
            "indicator_name",
        ),
        *(
            "stat_type",
            "comparable",
            "reverse_item",
            "data_issue",
            "response_base",
            "caution",
        ),
    )
    by_year = overall.groupBy("indicator_id").agg(*aliased_columns(**pivot_exprs))
    return metadata.join(by_year, "indicator_id", "left")


def small_cells(micro: DataFrame, indicators: DataFrame) -> DataFrame:
    """Report the base size and disclosure risk of each indicator fact's headline value.

    ``n_base`` counts the answers used for that value: payers' answers for an amount with any payers,
    answers from schools with a denominator for a rate, and otherwise all valid answers. School
    metrics use the same base. ``problem`` is the first match among ``no_answers``, ``few_answers``,
    ``few_schools`` and ``dominant_school``, or null. ``indicators`` must come from a catalog.
    """
    with_stat_type = micro.join(
        F.broadcast(indicators.select("indicator_id", "stat_type")), "indicator_id"
    )
    count_cols = aliased_columns(
        n_valid="count(value)",
        n_usable="count_if(value IS NOT NULL AND (NOT stat_type <=> 'school_rate' OR enrollment_denominator > 0))",
        n_paying="count_if(stat_type = 'continuous' AND value > 0)",
    )
    by_school = add_overall_rows(
        with_stat_type.groupBy(*INDICATOR_KEY, "school_id").agg(*count_cols)
    )

    def base_stats_expr(count_col: str) -> str:
        largest_pct = percent(
            f"max(if(school_id IS NULL, 0, {count_col}))", f"sum({count_col})"
        )
        n_schools = f"count_if(school_id IS NOT NULL AND {count_col} > 0)"
        return f"struct(sum({count_col}) AS n_base, {n_schools} AS n_schools, {largest_pct} AS largest_school_pct)"

    size_cols = aliased_columns(
        n_valid="sum(n_valid)",
        base=f"if(sum(n_paying) > 0, {base_stats_expr('n_paying')}, {base_stats_expr('n_usable')})",
    )
    return with_columns(
        by_school.groupBy(*INDICATOR_KEY)
        .agg(*size_cols)
        .select(*INDICATOR_KEY, "n_valid", "base.*"),
        problem=f"""CASE
            WHEN n_base = 0 THEN 'no_answers'
            WHEN n_base < {MIN_ANSWERS} THEN 'few_answers'
            WHEN n_schools < {MIN_SCHOOLS} THEN 'few_schools'
            WHEN largest_school_pct > {MAX_SCHOOL_PCT} THEN 'dominant_school'
        END""",
    )


def normalize_remarks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize each form's full free-text remark to Unicode NFC and flag those that changed."""
    remarks = stack(
        table.where("remark IS NOT NULL").selectExpr(
            f"{literal(respondent)} AS respondent",
            "case_no",
            "survey_year",
            "remark AS stored",
        )
        for respondent, table in tables.items()
    )
    normalized = with_columns(remarks, remark=nfc("stored"))
    return with_columns(
        normalized, changed="remark != stored", n_chars="length(remark)"
    ).drop("stored")
