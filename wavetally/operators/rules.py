"""Views of ``decision_rules``, the table in which the research team records its decisions.

Rules whose target does not exist are ignored. When rules of the same kind conflict, the one
with the highest ``rule_no`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from wavetally.frames import aliased_columns
from wavetally.functions.text import blank_to_null

# Rule kinds whose target is an indicator ID.
INDICATOR_KINDS = (
    "reverse",
    "misfit",
    "cost",
    "data_issue",
    "conditional_base",
    "base_align",
)

# Rule kinds whose target is a pattern, mapped to the fields needed for matching.
PATTERN_KINDS = {
    "subscale": "struct(rule_no, target, first_no, last_no, topic_code, topic_name)",
    "fill_zero": "struct(target, survey_year)",
    "single_year": "target",
    "positive_word": "target",
    "banned_suffix": "target",
    "banned_variable": "struct(target, respondent)",
}


def _rule_arrays(rules: DataFrame) -> Column:
    array_exprs = ", ".join(
        f"collect_set(if(kind = '{kind}', {element_expr}, NULL)) AS {kind}"
        for kind, element_expr in PATTERN_KINDS.items()
    )
    return rules.selectExpr(f"struct({array_exprs})").scalar()


def attach_rules(indicators: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the potentially applicable rules to each indicator.

    Each kind in ``INDICATOR_KINDS`` adds a ``<kind>_rule`` struct, which is null if no rule matches.
    The other kinds are matched by prefix, range or similar, and are added as ``rules.<kind>`` arrays.
    """
    rule_struct = "struct(note, respondent, survey_year, gate_var, gate_value)"
    latest_rule_exprs = {
        f"{kind}_rule": f"max_by({rule_struct}, if(kind = '{kind}', rule_no, NULL))"
        for kind in INDICATOR_KINDS
    }
    by_indicator = rules.groupBy(*aliased_columns(indicator_id="target")).agg(
        *aliased_columns(**latest_rule_exprs)
    )
    joined_df = indicators.join(by_indicator, "indicator_id", "left")
    return joined_df.withColumn("rules", _rule_arrays(rules))


def topic_notes(rules: DataFrame) -> DataFrame:
    """Return the ``caution`` to display for each topic and respondent type."""
    return (
        rules.where("kind = 'topic_note'")
        .selectExpr("target AS topic_code", "respondent", "note", "rule_no")
        .groupBy("topic_code", "respondent")
        .agg(*aliased_columns(caution=blank_to_null("max_by(note, rule_no)")))
    )
