"""Localized column headers from the ``header`` code list."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wavetally.sources.small import fetch_rows


def header_definitions(code_lists: DataFrame) -> DataFrame:
    """Return the ``local_header`` and ``description`` for each ``column_name`` in the code list."""
    return code_lists.where("list_name = 'header'").selectExpr(
        "code AS column_name", "label AS local_header", "detail AS description"
    )


def resolve_unique_headers(
    columns: Sequence[str], labels: Mapping[str, str]
) -> list[str]:
    """Return each column's label, or its name if the label is empty or collides with another name or label."""

    def resolve_header(column: str) -> str:
        label = labels.get(column, "")
        other_columns = [other for other in columns if other != column]
        reserved_names = {
            text.lower()
            for other in other_columns
            for text in (other, labels.get(other, ""))
        }
        return label if label and label.lower() not in reserved_names else column

    return [resolve_header(column) for column in columns]


def fetch_header_labels(code_lists: DataFrame) -> dict[str, str]:
    """Collect the mapping of column names to localized headers."""
    rows = fetch_rows(header_definitions(code_lists), "headers")
    return {row["column_name"]: row["local_header"] for row in rows}


def alias_columns(df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Rename columns to their localized headers."""
    return df.toDF(*resolve_unique_headers(df.columns, fetch_header_labels(code_lists)))
