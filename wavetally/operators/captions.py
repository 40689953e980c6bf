"""In-memory lookup of display labels for codes, avoiding a join."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wavetally.functions.sql import is_in, literal
from wavetally.schemas import SURVEY_METADATA_COLUMNS
from wavetally.sources.small import fetch_rows

LABEL_CODE_LISTS = ("survey", "wave", "region", "foundation", "coed")


@dataclass(frozen=True)
class CodeLabels:
    """Code-to-label mappings, keyed by code list name."""

    lists: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def from_code_lists(cls, code_lists: DataFrame) -> CodeLabels:
        labels_by_list: dict[str, dict[str, str]] = {}
        for row in fetch_rows(
            code_lists.where(is_in("list_name", LABEL_CODE_LISTS)), "code lists"
        ):
            labels_by_list.setdefault(row["list_name"], {})[row["code"]] = row["label"]
        return cls(labels_by_list)

    def extended(self, list_name: str, labels: Mapping[str, str]) -> CodeLabels:
        """Return a copy with ``labels`` merged into the given code list."""
        return CodeLabels(
            {**self.lists, list_name: {**self.lists.get(list_name, {}), **labels}}
        )

    def label(self, list_name: str, code_expr: str) -> str:
        """Return a SQL expression that maps ``code_expr`` to its label, or to null if it has none."""
        labels = self.lists.get(list_name)
        if not labels:
            return "string(NULL)"
        entries = ", ".join(
            f"{literal(key)}, {literal(label)}" for key, label in labels.items()
        )
        return f"try_element_at(map({entries}), string({code_expr}))"

    def stamp(self) -> dict[str, str]:
        """Return SQL expressions for the two metadata columns that identify a table's study."""
        return {
            name: self.label("survey", literal(name))
            for name in SURVEY_METADATA_COLUMNS
        }
