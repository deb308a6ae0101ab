"""Quoting and escaping of identifiers and literals in Spark SQL."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as an identifier, allowing for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an `IN` predicate for a string expression. Null input evaluates to null."""
    return f"{expr} IN ({', '.join(map(literal, values))})"
