"""Quote and escape caller-supplied identifiers and literals for Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer literal. Braces are escaped because Spark expands ``${...}``."""
    if isinstance(value, int):
        return f"{value:d}L"
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def quoted_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
