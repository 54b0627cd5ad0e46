"""Reference implementations of the plans in plain DuckDB SQL over a snapshot's tables.

The statements favour clarity over scalability, and the tests compare each plan's output against
them. Shared common table expressions (CTEs) are defined in ``terms``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_CTE_DIR = _SQL_DIR / "terms"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Return a plan's SQL statement with the shared CTEs it depends on prepended."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_ctes(sql: str) -> dict[str, str]:
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if (path := _CTE_DIR / f"{name}.sql").exists():
            definition = path.read_text()
            ctes |= {**_resolve_ctes(definition), name: definition}
    return ctes
