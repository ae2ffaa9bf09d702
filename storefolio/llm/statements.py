"""Load the SQL files stored alongside the operators. Each defines one query's expected result in DuckDB SQL."""

from pathlib import Path


def corpus_sql(query_name: str) -> str:
    """Return the SQL statement for the function ``query_name`` in ``queries``."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
