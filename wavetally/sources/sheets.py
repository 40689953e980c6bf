"""Read the manually maintained workbook, stored as one ``cells`` array per sheet row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import FORM_WAVES, Wave
from wavetally.frames import stack
from wavetally.functions.sql import literal
from wavetally.functions.text import nfc
from wavetally.sources.csv_tables import read_rows_as_cells

HEADING_ROWS = 2

# Zero-based column positions in the cross-respondent comparison sheet.
CROSS_SHEET_POSITIONS = {"status": 1, "pair": 2, "topic": 3, "scale": 13, "note": 14}


def link_sheet_positions(waves: Sequence[Wave]) -> dict[str, int]:
    """Return the column positions in the link sheet, which has one variable column per wave."""
    names = [
        *(
            "indicator_id",
            "respondent",
            "section",
            "area",
            "question_name",
            "item_name",
        ),
        *(wave.variable_column for wave in waves),
        *("link_grade", "scale_points", "cross_respondent", "needs_check", "caution"),
    ]
    return {name: i for i, name in enumerate(names)}


def read_exported_workbook(
    spark: SparkSession,
    sheet_paths: Mapping[str, str],
    waves: Sequence[Wave] = FORM_WAVES,
) -> DataFrame:
    """Read the workbook from one CSV export per sheet, up to the last column in use."""
    width = (
        max(*link_sheet_positions(waves).values(), *CROSS_SHEET_POSITIONS.values()) + 1
    )
    return stack(
        read_rows_as_cells(spark, path, width).selectExpr(
            f"{literal(name)} AS sheet", "*"
        )
        for name, path in sheet_paths.items()
    )


def read_sheet(
    workbook_df: DataFrame, sheet: str, positions: Mapping[str, int]
) -> DataFrame:
    """Return a sheet's data rows with ``row_no`` and a string column for each entry in ``positions``.

    Header rows and rows with an empty first cell are skipped. Values are normalized to NFC and
    otherwise unchanged; null and missing cells become empty strings.
    """
    data_df = workbook_df.where(
        f"sheet = {literal(sheet)} AND row_no > {HEADING_ROWS} AND get(cells, 0) != ''"
    )
    normalized_df = data_df.selectExpr(
        "row_no", f"transform(cells, cell -> {nfc('cell')}) AS cells"
    )
    return normalized_df.selectExpr(
        "row_no",
        *[f"coalesce(get(cells, {i}), '') AS {name}" for name, i in positions.items()],
    )


def read_link_sheet(
    workbook_df: DataFrame, waves: Sequence[Wave] = FORM_WAVES
) -> DataFrame:
    """Read the sheet that maps each indicator to its variable in each wave."""
    return read_sheet(workbook_df, "link", link_sheet_positions(waves))


def read_cross_sheet(workbook_df: DataFrame) -> DataFrame:
    """Read the sheet that defines which respondent types are comparable on each topic."""
    return read_sheet(workbook_df, "cross", CROSS_SHEET_POSITIONS)
