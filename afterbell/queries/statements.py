"""DuckDB reference SQL that independently defines the expected query results.

Statements read the exported tables through views of the same names. A ``${name}`` placeholder
expands to the statement in ``name.sql``, wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Approximate queries and ML models have none."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement, expanding placeholders recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
