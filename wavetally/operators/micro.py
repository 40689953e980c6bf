"""Build the microdata (one cleaned row per form and indicator) and its aggregate, the tally.

A tally drops the IDs and holds the ``TALLY_KEY`` columns with their row count ``n``. All published
statistics are derived from it. A coded question produces only a few rows per region regardless of
the number of respondents, and tallies can be added and subtracted. Tally keys are not required to
be unique.

The integer parts of the denominators are summed into ``enrollment``, so schools of all sizes share
a row. Only the remainder that cannot be summed exactly as an integer stays in the key, as
``enrollment_rest``. It is 0 for a valid pupil count and null if there is no positive denominator.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wavetally import schemas
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import nan_to_null
from wavetally.functions.sql import is_in
from wavetally.operators.cleaning import clean_cells
from wavetally.operators.forms import unpivot
from wavetally.operators.items import Item
from wavetally.operators.schools import duplicate_note

_ANSWER_COLUMNS = ("indicator_id", "survey_year", "region_code", "value")

# The microdata columns needed to build a tally, and the grouping key derived from them.
TALLIED_COLUMNS = (*_ANSWER_COLUMNS, "enrollment_denominator")
TALLY_KEY = (*_ANSWER_COLUMNS, "enrollment_rest")

_ENROLLMENT_INTEGER_PART = (
    "if(enrollment_denominator BETWEEN 1 AND 1e9D, bigint(enrollment_denominator), 0L)"
)
_ENROLLMENT_REMAINDER = f"if(enrollment_denominator > 0, enrollment_denominator - {_ENROLLMENT_INTEGER_PART}, NULL)"


class StoredTally(NamedTuple):
    """A materialized tally: ``whole`` has all rows, and ``coded`` is a subset covering all coded items."""

    whole: DataFrame
    coded: DataFrame


def _cells_with_school_attributes(forms: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Unpivot forms into cells with a region and denominator, both null for forms without school attributes."""
    cells = unpivot(forms)
    if "region_code" not in forms.columns:
        return with_columns(
            cells, region_code="int(NULL)", enrollment_denominator="double(NULL)"
        )
    rate_slots = [
        slot for slot, item in enumerate(items) if item.stat_type == "school_rate"
    ]
    return with_columns(
        cells,
        enrollment_denominator=f"if({is_in('slot', rate_slots)}, enrollment, NULL)",
    )


def microdata(
    forms: DataFrame, items: Sequence[Item], *extra_columns: str
) -> DataFrame:
    """Convert packed forms to the published microdata schema, passing through any ``extra_columns``."""
    note_expr = "cleaning_note"
    if "conflicts" in forms.columns:
        note_expr = f"coalesce(cleaning_note, {duplicate_note()})"
    cleaned_df = clean_cells(_cells_with_school_attributes(forms, items), items)
    return with_columns(cleaned_df, missing_fix=note_expr).selectExpr(
        *schemas.MICRO.names, *extra_columns
    )


def count_raw_answers(forms: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Count cells (``n``) and sum their denominators by slot, region, ``raw_value`` and ``off_base``.

    This is the only step in building the fact tables that reads every answer. Map-side aggregation
    prevents frequent answers or large schools from skewing the shuffle, and cleaning is deferred
    until after aggregation.
    """
    # Two workarounds keep this aggregation in Spark's fast hash map, nearly halving its runtime.
    # The map does not support null keys, so nulls are encoded as 0, -1 or NaN. Integer-valued
    # doubles also collide in its hash function, so a well-distributed hash is added to the key.
    keys = aliased_columns(
        slot="coalesce(slot, -1)",
        region_code="coalesce(region_code, 0)",
        enrollment_rest=f"coalesce({_ENROLLMENT_REMAINDER}, -1D)",
        raw_value="coalesce(raw_value, double('NaN'))",
        spread="hash(raw_value)",
    )
    return (
        _cells_with_school_attributes(forms, items)
        .groupBy(*keys, "off_base")
        .agg(
            *aliased_columns(
                n="count(*)", enrollment=f"sum({_ENROLLMENT_INTEGER_PART})"
            )
        )
        .selectExpr(
            "slot",
            "nullif(region_code, 0) AS region_code",
            "nullif(enrollment_rest, -1D) AS enrollment_rest",
            f"{nan_to_null('raw_value')} AS raw_value",
            "off_base",
            "n",
            "enrollment",
        )
    )


def clean_counts(raw_counts: DataFrame, items: Sequence[Item]) -> DataFrame:
    """Clean the output of ``count_raw_answers`` and return it as a tally."""
    return clean_cells(raw_counts, items).selectExpr(*TALLY_KEY, "n", "enrollment")


def to_tally_rows(
    micro_df: DataFrame, weight: str = "1", *extra_columns: str
) -> DataFrame:
    """Convert each cleaned row to a tally row with the given ``weight``; -1 retracts the row."""
    measures = (
        f"bigint({weight}) AS n",
        f"{_ENROLLMENT_INTEGER_PART} * ({weight}) AS enrollment",
    )
    return micro_df.selectExpr(
        *_ANSWER_COLUMNS,
        f"{_ENROLLMENT_REMAINDER} AS enrollment_rest",
        *measures,
        *extra_columns,
    )


def tally_microdata(micro_df: DataFrame) -> DataFrame:
    """Aggregate already cleaned rows, such as published or uploaded microdata, into a tally."""
    return consolidate_tally(to_tally_rows(micro_df))


def consolidate_tally(tally: DataFrame, *extra_measures: str) -> DataFrame:
    """Sum a tally and any ``extra_measures`` by key, dropping keys whose net count is zero."""
    sums = aliased_columns(
        **{name: f"sum({name})" for name in ("n", "enrollment", *extra_measures)}
    )
    return tally.groupBy(*TALLY_KEY).agg(*sums).where("n != 0")
