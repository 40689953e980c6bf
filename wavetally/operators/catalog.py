"""Derive the indicator catalog, which drives all cleaning and aggregation.

An indicator is a question with a stable id. Its ``origin`` is ``linked`` if the link sheet
defines it, ``score`` for a declared test score and ``extra`` for any other declared question.
Each step below adds columns and preserves the existing ones; ``build_catalog`` chains the steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally import schemas
from wavetally.config import FORM_WAVES, Wave
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.sql import is_in, literal, yes_no
from wavetally.functions.text import blank_to_null, sanitize_note
from wavetally.operators.overrides import NO_OVERRIDES, ScaleOverrides
from wavetally.operators.rules import attach_rules

QUESTION_KEY = ["respondent", "area", "question_name"]

# Link sheet notation for scales (points before and after) and for questions not asked in a wave.
LIKERT_SCALES = ("4→4", "5→5", "6→6")
BINARY_SCALE = "2→2"
CONTINUOUS_SCALE = "continuous"
NOT_ASKED = ("", "—")

# Link grade prefixes.
GRADE_LINKABLE = "①"
GRADE_CONDITIONAL = "②"
GRADE_MEASURED_DIFFERENTLY = "③"
GRADE_ONE_WAVE_ONLY = "④"

REVERSED_CAUTION = " / Reversed in the topic mean."
MISFIT_CAUTION = " / Left out of the topic mean."


def options_column(wave: Wave) -> str:
    """Return the name of the column where ``attach_options`` stores a wave's labelled codes."""
    return f"options_w{wave.number}"


def _asked_variable_exprs(waves: Sequence[Wave]) -> list[str]:
    columns = [wave.variable_column for wave in waves]
    return [
        f"if({is_in(column, NOT_ASKED)}, NULL, {column}) AS {column}"
        for column in columns
    ]


def _has_link_grade(prefix: str) -> str:
    return f"startswith(link_grade, '{prefix}')"


def get_reference_wave(waves: Sequence[Wave]) -> Wave:
    """Return the wave whose codebook defines the names and scales of the extra indicators.

    This is the second wave, which includes all of them. Using a later wave would rescale
    figures that have already been published.
    """
    return waves[:2][-1]


def infer_stat_type(scale_points: str) -> str:
    """Return SQL mapping a scale to its statistic type, or ``excluded`` if it changed between waves."""
    return f"""CASE
        WHEN {is_in(scale_points, LIKERT_SCALES)} THEN 'likert'
        WHEN {scale_points} = '{BINARY_SCALE}' THEN 'binary'
        WHEN {scale_points} = '{CONTINUOUS_SCALE}' THEN 'continuous'
        ELSE 'excluded'
    END"""


def classify_links(
    links: DataFrame, taxonomy: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Return one definition per link sheet row found in the taxonomy, with category, topic and type."""
    return links.join(taxonomy, QUESTION_KEY).selectExpr(
        "indicator_id",
        "'linked' AS origin",
        "row_no",
        "respondent",
        *schemas.TOPIC_COLUMNS,
        "question_name",
        "item_name",
        f"concat_ws(' - ', question_name, {blank_to_null('item_name')}) AS indicator_name",
        "concat(section, '>', area) AS source_area",
        *_asked_variable_exprs(waves),
        f"{infer_stat_type('scale_points')} AS stat_type",
        "scale_points",
        "link_grade",
        "string(NULL) AS declared_comparable",
        "caution",
    )


def unmapped_questions(links: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the questions that ``classify_links`` drops, with their row count and first sheet row."""
    return (
        links.join(taxonomy, QUESTION_KEY, "left_anti")
        .groupBy(*QUESTION_KEY)
        .agg(*aliased_columns(n_rows="count(*)", first_row_no="min(row_no)"))
    )


def append_declared(
    linked: DataFrame, declared: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Append the test scores and extra questions that are declared outside the link sheet."""
    definitions = declared.where("kind IN ('score', 'extra')").selectExpr(
        "indicator_id",
        "kind AS origin",
        "respondent",
        *schemas.TOPIC_COLUMNS,
        "topic_name AS question_name",
        "indicator_name",
        *_asked_variable_exprs(waves),
        "stat_type",
        "link_grade",
        "comparable AS declared_comparable",
        "caution",
    )
    return linked.unionByName(definitions, allowMissingColumns=True)


def deduplicate_definitions(definitions: DataFrame) -> DataFrame:
    """Deduplicate by indicator id, preferring the first link sheet row over a declared definition.

    ``n_definitions`` holds the number of definitions per id before deduplication.
    """
    window_spec = "PARTITION BY indicator_id ORDER BY row_no NULLS LAST"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    ranked = with_columns(
        definitions,
        place=f"row_number() OVER ({window_spec})",
        n_definitions=f"count(*) OVER ({window_spec} {unbounded_frame})",
    )
    return ranked.where("place = 1").drop("place")


def split_subscales(indicators: DataFrame) -> DataFrame:
    """Reassign linked ``PREFIX_NN`` items that match a subscale rule to that rule's topic."""
    item_no = "try_cast(substring_index(indicator_id, '_', -1) AS INT)"
    subscale = f"""array_max(filter(rules.subscale, rule ->
        origin = 'linked' AND rule.topic_code IS NOT NULL
        AND {item_no} >= rule.first_no AND {item_no} <= rule.last_no
        AND indicator_id = format_string('%s_%02d', rule.target, {item_no})))"""
    return with_columns(
        indicators,
        topic_code=f"coalesce({subscale}.topic_code, topic_code)",
        topic_name=f"if({subscale} IS NULL, topic_name, {subscale}.topic_name)",
    )


def attach_options(
    indicators: DataFrame, variables: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Look up each wave's labelled codes and the reference wave's ``variable_label``."""
    for wave in waves:
        columns = [
            f"source_var AS {wave.variable_column}",
            f"options AS {options_column(wave)}",
        ]
        if wave == get_reference_wave(waves):
            columns.append("variable_label")
        labels = variables.where(f"survey_year = {wave.year}").selectExpr(
            "respondent", *columns
        )
        indicators = indicators.join(
            labels, ["respondent", wave.variable_column], "left"
        )
    columns = [options_column(wave) for wave in waves]
    return with_columns(
        indicators, **{column: f"coalesce({column}, array())" for column in columns}
    )


def complete_declared(
    indicators: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Give declared indicators the name, scale and link grade that the sheet gives linked ones."""
    name_expr = "if(origin = 'extra', variable_label, indicator_name)"
    asked_earlier = " OR ".join(
        f"{wave.variable_column} IS NOT NULL" for wave in waves[:-1]
    )
    return with_columns(
        indicators,
        indicator_name=name_expr,
        item_name=f"if(origin = 'linked', item_name, {name_expr})",
        scale_points=f"""CASE
            WHEN origin = 'linked' THEN scale_points
            WHEN origin = 'extra' AND size({options_column(get_reference_wave(waves))}) > 0 THEN '5 points'
            ELSE '{CONTINUOUS_SCALE}'
        END""",
        link_grade=f"""CASE
            WHEN origin != 'extra' THEN link_grade
            WHEN {asked_earlier or 'false'} THEN '{GRADE_CONDITIONAL}'
            ELSE '{GRADE_ONE_WAVE_ONLY}'
        END""",
    )


def scale_bounds(
    indicators: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Add each indicator's ``scale``, an array of (code, label), and its lower and upper bounds.

    Linked indicators merge the codes of all waves, keeping each code's latest non-empty label.
    Extra indicators use the codes from ``get_reference_wave``. Test scores range from 0 to 100.
    """
    options_latest_first = (
        f"concat({', '.join(options_column(wave) for wave in reversed(waves))})"
    )
    labelled_options = f"filter({options_latest_first}, option -> option.code = code AND option.label != '')"
    merged_scale = f"""transform(
        sort_array(array_distinct({options_latest_first}.code)),
        code -> struct(code, coalesce(get({labelled_options}, 0).label, '') AS label))"""
    with_scale = with_columns(
        indicators,
        scale=f"""CASE origin
            WHEN 'linked' THEN {merged_scale}
            WHEN 'extra' THEN {options_column(get_reference_wave(waves))}
        END""",
    )
    return with_columns(
        with_scale,
        scale_min="if(origin = 'score', 0D, try_element_at(scale, 1).code)",
        scale_max="if(origin = 'score', 100D, try_element_at(scale, -1).code)",
        scale_min_label=blank_to_null("try_element_at(scale, 1).label"),
        scale_max_label=blank_to_null("try_element_at(scale, -1).label"),
    )


def positive_code(indicators: DataFrame) -> DataFrame:
    """Add ``positive_code`` for linked binary items: the largest code with a positive word in its label.

    Words match as substrings, so a negated label such as "does not participate" matches too.
    """
    is_positive = "exists(rules.positive_word, word -> contains(option.label, word))"
    max_code = f"array_max(filter(scale, option -> {is_positive}).code)"
    return with_columns(
        indicators,
        positive_code=f"if(origin = 'linked' AND stat_type = 'binary', {max_code}, NULL)",
    )


def grade_comparability(indicators: DataFrame) -> DataFrame:
    """Add ``comparable`` (Y, conditional or N) and the raw ``issue_note`` that explains it."""
    issue_note = """CASE
        WHEN origin != 'linked' THEN NULL
        WHEN cost_rule IS NOT NULL THEN cost_rule.note
        WHEN base_align_rule IS NOT NULL THEN base_align_rule.note
        ELSE data_issue_rule.note
    END"""
    comparable_by_grade = f"""CASE
        WHEN {_has_link_grade(GRADE_LINKABLE)} THEN 'Y'
        WHEN {_has_link_grade(GRADE_CONDITIONAL)} THEN 'conditional'
        ELSE 'N'
    END"""
    return with_columns(
        indicators,
        issue_note=blank_to_null(issue_note),
        comparable=f"""CASE
            WHEN origin = 'extra'
                THEN if(declared_comparable IN ('Y', 'conditional'), declared_comparable, 'N')
            WHEN origin = 'score' THEN {comparable_by_grade}
            WHEN stat_type = 'excluded' THEN 'N'
            WHEN cost_rule IS NOT NULL OR base_align_rule IS NOT NULL THEN 'conditional'
            WHEN data_issue_rule IS NOT NULL THEN 'N'
            ELSE {comparable_by_grade}
        END""",
    )


def display_scope(indicators: DataFrame) -> DataFrame:
    """Add the dashboard ``display_scope``: ``series``, ``single_year`` or ``hidden``."""
    return with_columns(
        indicators,
        display_scope="""CASE
            WHEN exists(rules.single_year, prefix -> startswith(indicator_id, prefix))
                THEN 'single_year'
            WHEN comparable = 'N' THEN 'hidden'
            ELSE 'series'
        END""",
    )


def topic_eligibility(indicators: DataFrame) -> DataFrame:
    """Flag the indicators included in the topic mean: visible Likert items with no misfit rule."""
    is_eligible = (
        "stat_type = 'likert' AND display_scope != 'hidden' AND misfit_rule IS NULL"
    )
    return with_columns(indicators, include_topic_mean=yes_no(is_eligible))


def annotate_indicators(indicators: DataFrame) -> DataFrame:
    """Flag reverse-coded and misfit items, and format the three published note columns."""
    flagged = with_columns(
        indicators,
        reverse_item="""CASE
            WHEN origin != 'linked' THEN 'N'
            WHEN reverse_rule IS NOT NULL THEN 'Y'
            WHEN misfit_rule IS NOT NULL THEN 'misfit'
            ELSE 'N'
        END""",
        reverse_scope="if(reverse_rule IS NOT NULL, 'construct_mean', 'none')",
    )
    suffix = f"""CASE reverse_item
        WHEN 'Y' THEN {literal(REVERSED_CAUTION)}
        WHEN 'misfit' THEN {literal(MISFIT_CAUTION)}
        ELSE ''
    END"""
    return with_columns(
        flagged,
        data_issue=sanitize_note("issue_note"),
        response_base=sanitize_note(
            "if(origin = 'linked', conditional_base_rule.note, NULL)"
        ),
        caution=sanitize_note(f"concat(caution, {suffix})"),
    )


def settle_definitions(definitions: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate definitions, attach the rules needed downstream and assign the final topics."""
    return split_subscales(attach_rules(deduplicate_definitions(definitions), rules))


def describe_scales(
    indicators: DataFrame,
    variables: DataFrame,
    waves: Sequence[Wave] = FORM_WAVES,
    overrides: ScaleOverrides = NO_OVERRIDES,
) -> DataFrame:
    """Add the scale metadata derived from the codebook, applying any ``overrides``."""
    return (
        attach_options(indicators, variables, waves)
        .transform(overrides.narrow_options, [options_column(wave) for wave in waves])
        .transform(complete_declared, waves)
        .transform(scale_bounds, waves)
        .transform(positive_code)
        .transform(overrides.fix_positive_codes)
    )


def apply_decisions(indicators: DataFrame) -> DataFrame:
    """Derive comparability, display scope, topic eligibility and notes from per-indicator rules."""
    return (
        grade_comparability(indicators)
        .transform(display_scope)
        .transform(topic_eligibility)
        .transform(annotate_indicators)
    )


def build_catalog(
    links: DataFrame,
    taxonomy: DataFrame,
    declared: DataFrame,
    variables: DataFrame,
    rules: DataFrame,
    waves: Sequence[Wave] = FORM_WAVES,
    overrides: ScaleOverrides = NO_OVERRIDES,
) -> DataFrame:
    """Build one row per indicator, including hidden ones, with published and intermediate columns."""
    return (
        classify_links(links, taxonomy, waves)
        .transform(append_declared, declared, waves)
        .transform(settle_definitions, rules)
        .transform(describe_scales, variables, waves, overrides)
        .transform(apply_decisions)
    )


def select_published_columns(
    indicators: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select the columns to publish, converting blank strings to null."""
    dtypes = dict(indicators.dtypes)
    return indicators.selectExpr(
        *[
            (
                f"{blank_to_null(column)} AS {column}"
                if dtypes[column] == "string"
                else column
            )
            for column in columns
        ]
    )
