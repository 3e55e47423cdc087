"""DuckDB reference queries that independently verify the Spark results expressible in SQL.

Each query is a .sql file next to the code it verifies and is named after its result. Queries
favour readability over performance. A `$name` placeholder expands to the query of that name as a
subquery. Tables must be registered as views under their own names.
"""

from __future__ import annotations

import functools
from pathlib import Path
from string import Template


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named query exists."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named query and recursively expand its subquery placeholders."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        placeholder: f"(\n{load_sql(placeholder)})"
        for placeholder in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
