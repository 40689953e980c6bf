"""Study configuration: survey waves, respondent types and reserved codes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True, order=True)
class Wave:
    """A data collection period. ``number`` is its 1-based position in the sequence of waves."""

    year: int
    number: int

    @property
    def code(self) -> str:
        return f"W{self.number}"

    @property
    def label(self) -> str:
        return f"Wave {self.number}"

    @property
    def variable_column(self) -> str:
        """The catalog column that holds an indicator's source variable name for this wave."""
        return f"var_w{self.number}"

    @property
    def registry_prefix(self) -> str:
        """The prefix of this wave's columns in the school registry."""
        return f"ym{self.number}_"


def waves_of(years: Iterable[int]) -> tuple[Wave, ...]:
    """Create one wave per distinct year, numbered in ascending order."""
    return tuple(
        Wave(year, number) for number, year in enumerate(sorted(set(years)), 1)
    )


# By default two waves were collected on forms, and a third arrives by upload only.
FORM_WAVES = waves_of([2021, 2025])
UPLOAD_WAVES = waves_of([2021, 2025, 2026])

PEOPLE = ("student", "parent", "teacher")
SCHOOL = "school"
REGISTRY = "registry"
RESPONDENTS = (*PEOPLE, SCHOOL)
RAW_SOURCES = (*RESPONDENTS, REGISTRY)

# Parent forms are keyed by the child's ID. Only school IDs are stable across waves.
ID_COLUMNS = {
    "student": "stuid",
    "parent": "stuid",
    "teacher": "tid",
    SCHOOL: "schid",
    REGISTRY: "schid",
}

# Region codes. Fact tables reserve code 0 for the rollup across all regions.
OVERALL = 0
CITY = 1
RURAL = 2
