"""SQL statements for the named queries, in the DuckDB dialect.

A statement references input tables by name. It may also reference other statements by name if it
declares them as dependencies in a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` for a query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
