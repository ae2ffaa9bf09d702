"""Load the SQL statements stored alongside the jobs. Each defines one result in the DuckDB dialect.

A statement can declare dependencies on other statements with a ``-- uses: first, second`` directive.
"""

import re
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def build_sql_query(name: str) -> str:
    """Build a single query over the stored tables, with statement ``name`` and its transitive dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8").strip()
    for directive in USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            _collect_dependencies(dependency, statements)
    statements[name] = sql
