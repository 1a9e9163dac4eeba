"""Reference DuckDB SQL that computes each query's expected result from views named after the input tables.

A `{{name}}` placeholder in a statement expands to the contents of `parts/name.sql`.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Return the fully expanded SQL for a query."""
    return expand_sql_fragments(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_fragments(template: str) -> str:
    """Recursively replace `{{name}}` placeholders with the corresponding shared SQL fragments."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: build_statement(f"parts/{match[1]}"), template
    )
