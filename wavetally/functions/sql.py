"""Helpers for safely quoting identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable

Scalar = str | float | int | bool | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Convert a Python scalar to a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs so they cannot trigger Spark's ${...} variable substitution.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({literals}))" if literals else "false"


def bind_x(value: str, body: str) -> str:
    """Bind ``value`` to ``x`` in ``body``, so it is evaluated once regardless of how often it is referenced.

    Spark interprets the body instead of compiling it, so a long body does not bloat generated code.
    """
    return f"transform(array({value}), x -> {body})[0]"


def yes_no(condition: str) -> str:
    """Format a condition as an output flag: ``Y`` if true, otherwise ``N``."""
    return f"if({condition}, 'Y', 'N')"
