"""Evaluate CSS media queries against a fixed desktop browser viewport."""

from __future__ import annotations

import re

VIEWPORT_PIXELS = {"width": 1280, "height": 800}
PIXELS_PER_UNIT = {"": 1, "px": 1, "em": 16, "rem": 16}

_SIZE_CONDITION = re.compile(
    r"\((min|max)-(?:device-)?(width|height):([0-9]{1,9}(?:\.[0-9]{1,9})?)(px|em|rem|)\)"
)
_ALWAYS_TRUE_CONDITIONS = frozenset(("all", "screen", "(orientation:landscape)"))


def matches_screen(queries: str) -> bool:
    """Return whether any query in a comma-separated list matches. An empty list matches; unknown features do not."""
    normalized = " ".join(queries.lower().split())
    return not normalized or any(
        _matches_query(query.strip()) for query in normalized.split(",")
    )


def _matches_query(query: str) -> bool:
    conditions = query.removeprefix("only ").removeprefix("not ").split(" and ")
    return all(
        _matches_condition(condition.replace(" ", "")) for condition in conditions
    ) != query.startswith("not ")


def _matches_condition(condition: str) -> bool:
    if match := _SIZE_CONDITION.fullmatch(condition):
        bound, dimension, value, unit = match.groups()
        pixels = float(value) * PIXELS_PER_UNIT[unit]
        return (
            VIEWPORT_PIXELS[dimension] >= pixels
            if bound == "min"
            else VIEWPORT_PIXELS[dimension] <= pixels
        )
    return condition in _ALWAYS_TRUE_CONDITIONS
