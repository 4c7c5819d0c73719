"""Brute-force DuckDB SQL reference queries for validating the Spark results on small datasets.

Input tables must be registered as views under their own names and have unique ids.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the SQL text of the named query."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
