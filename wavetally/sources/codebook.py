"""Read the variable labels and value labels of raw variables from the codebook."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wavetally.functions.text import nfc

VARIABLE_KEY = ("respondent", "survey_year", "source_var")


def read_variables(codebook: DataFrame) -> DataFrame:
    """Return one row per variable with ``col_no``, ``variable_label`` and its labelled ``options``.

    ``options`` is an array of (code, label) sorted by code, and is empty if there are no value labels.
    Entries without a code are dropped, and duplicate codes keep the last entry. Labels are
    NFC-normalized and never null.
    """
    entries_expr = f"""transform(
        filter(value_labels, entry -> entry.code IS NOT NULL AND NOT isnan(entry.code)),
        (entry, at) -> struct(entry.code + 0D AS code, at, {nfc('entry.label')} AS label))"""
    with_sorted_entries = codebook.selectExpr(
        *VARIABLE_KEY,
        "col_no",
        f"coalesce({nfc('label')}, '') AS variable_label",
        f"coalesce(sort_array({entries_expr}), array()) AS entries",
    )
    return with_sorted_entries.selectExpr(
        *VARIABLE_KEY,
        "col_no",
        "variable_label",
        """transform(
            filter(entries, (entry, at) -> NOT entry.code <=> get(entries, at + 1).code),
            entry -> struct(entry.code AS code, coalesce(entry.label, '') AS label)) AS options""",
    )


def read_value_labels(codebook: DataFrame) -> DataFrame:
    """Return one row per labelled code. A variable with no value labels gets one row with a null code."""
    return read_variables(codebook).selectExpr(
        *VARIABLE_KEY, "variable_label", "inline_outer(options) AS (code, option_label)"
    )
