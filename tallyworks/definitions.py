"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They favour readability over performance, and
the tests validate the Spark jobs against them. ``{{name}}`` references another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def resolve_definition(name: str) -> str:
    """Return the SQL for ``name`` with referenced definitions recursively inlined as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{resolve_definition(match[1])})", sql
    )
