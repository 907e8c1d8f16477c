"""Helpers to write column expressions as Spark SQL text.

A SQL expression string becomes one Column in a single call to the JVM,
where the same expression built from Column operations costs one call per
operation; the hot expressions of this package are therefore written as SQL
text. `col` arguments are column names, quoted here as identifiers.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal (quotes and backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw_text(pattern: str) -> str:
    """A raw string literal for a regular expression (no escape processing)."""
    if "'" in pattern:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + pattern + "'"


def present(col_sql: str) -> str:
    """The value with empty text as null."""
    return f"NULLIF({col_sql}, '')"
