"""Reference DuckDB SQL for each query, used to verify the Spark results on small data.

The statements favour clarity over performance. In a file, the placeholder `${name}` expands to the
statement in `name.sql`. The input tables must be registered as views under their own names.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
