"""DuckDB reference queries, one file per job, that the tests compare job output against.

The queries favour readability over performance and expect each input table as a view of the same name.
A ``{{name}}`` placeholder expands to the subquery or expression in ``shared/name.sql``.
"""

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement by name and expand its shared fragments."""
    return expand_fragments(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_fragments(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with its shared SQL fragment, wrapped in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: "(\n" + load_statement(f"shared/{match[1]}") + ")",
        sql,
    )
