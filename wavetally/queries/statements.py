"""Load and compose the DuckDB SQL statements that specify the report results.

Statements read the input tables through views of the same names. A statement may also depend on
others, which it declares in a comment such as ``-- uses: dim_indicator, answers_long``. Shared SQL
fragments are substituted for ``${name}`` placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"-- uses: (.+)")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def load(*folders: Path) -> dict[str, str]:
    """Load all SQL files under the given folders, keyed by file stem."""
    paths = [path for folder in folders for path in sorted(folder.rglob("*.sql"))]
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def compose_statement(name: str, statements: Mapping[str, str]) -> str:
    """Build a standalone statement that includes all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def expand_placeholders(fragment_name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: expand_placeholders(match[1]), statements[fragment_name]
        )

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = expand_placeholders(cte_name)
            for dependencies in _USES_PATTERN.findall(sql):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
