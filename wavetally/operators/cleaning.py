"""Cleaning rules for survey responses. They modify values but never drop rows.

Applied in order:

1. An unticked checkbox is filled with 0.
2. A code that has no label in its wave, or is declared off-scale, is set to null (``undefined``).
3. An answer from outside the item's response base is set to null (``off_base``).
4. A negative amount, or a test score outside 0 to 100, is set to null (``out_of_range``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.frames import with_columns
from wavetally.functions.numeric import nan_to_null
from wavetally.functions.sql import is_in, literal, quoted
from wavetally.operators.forms import is_off_scale, in_response_base
from wavetally.operators.items import Item, attach_items

_RULE_COLUMNS = ("fill_zero", "allowed_codes", "gate_var", "lowest", "highest")


def clean_cells(cells: DataFrame, items: Sequence[Item], *attributes: str) -> DataFrame:
    """Clean rows of ``slot``, ``raw_value`` and ``off_base``, either single cells or aggregated counts.

    Adds ``value``, the first rule that nulled it as ``removed_as``, the item's ``indicator_id``,
    ``survey_year`` and ``cleaning_note``, and any additional item ``attributes``.
    """
    with_rules = attach_items(
        cells,
        items,
        "indicator_id",
        "survey_year",
        "cleaning_note",
        *_RULE_COLUMNS,
        *attributes,
    )
    filled = "if(fill_zero, coalesce(raw_value, 0D), raw_value)"
    off_scale = [
        f"slot = {i} AND {is_in('raw_value', it.off_scale)}"
        for i, it in enumerate(items)
        if it.off_scale
    ]
    removed_as = f"""CASE
        WHEN {filled} IS NULL THEN NULL
        WHEN {' OR '.join([f'NOT array_contains(allowed_codes, {filled})', *off_scale])} THEN 'undefined'
        WHEN off_base AND gate_var IS NOT NULL THEN 'off_base'
        WHEN {filled} < lowest OR {filled} > highest THEN 'out_of_range'
    END"""
    return with_columns(
        with_rules,
        removed_as=removed_as,
        value=f"if({removed_as} IS NULL, {filled}, NULL)",
    )


def cleaned_answer(item: Item) -> str:
    """Return an item's cleaning rules as one SQL expression, for wide-format data with one row per form."""
    value = nan_to_null(quoted(item.source_var))
    if item.fill_zero:
        value = f"coalesce({value}, 0D)"
    conditions = []
    if item.allowed_codes is not None:
        conditions.append(is_in(value, item.allowed_codes))
    if item.off_scale:
        conditions.append(f"NOT {is_off_scale(item)}")
    if item.gate_var:
        conditions.append(in_response_base(item))
    if item.lowest is not None:
        conditions += [
            f"{value} >= {literal(item.lowest)}",
            f"{value} <= {literal(item.highest)}",
        ]
    return f"if({' AND '.join(conditions)}, {value}, NULL)" if conditions else value
