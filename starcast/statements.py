"""Loader for the DuckDB ``.sql`` reference queries stored alongside the jobs to independently verify their results."""

import re
from pathlib import Path

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_statements() -> dict[str, str]:
    """Return SQL statements keyed by file stem, recursively expanding each ``{{other_name}}`` into a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def expand_includes(name: str) -> str:
        return INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
