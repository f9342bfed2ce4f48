"""Helpers for rendering SQL identifiers and literals.

The tables here have well over a hundred columns. A single ``selectExpr`` with SQL strings reaches the
JVM about ten times faster than the same projection built from ``Column`` objects.
"""

import re
from collections.abc import Iterable

_SAFE_LITERAL_PATTERN = re.compile(r"[\w ./,()\[\]#<>:+-]*")
_MAX_CODEGEN_ELEMENTS = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Render a string literal. Unsafe strings are hex-encoded to bypass escaping and variable substitution."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_literals(values: Iterable[str]) -> str:
    """Render comma-separated string literals for an ``IN (...)`` clause."""
    return ", ".join(map(text, values))


def double(value: float | None) -> str:
    """Render a finite or null double literal without loss of precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def constant(value: object, sql_type: str) -> str:
    """Render a scalar literal of the given SQL type."""
    if sql_type == "string":
        return text(value)
    if sql_type == "double":
        return double(value)
    return f"CAST({'NULL' if value is None else text(str(value))} AS {sql_type})"


def array(expressions: Iterable[str], sql_type: str) -> str:
    """Build an array from expressions of ``sql_type``, preserving the element type when empty."""
    elements_sql = ", ".join(expressions)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS ARRAY<{sql_type}>)"
    )


def wide_array(expressions: Iterable[str], sql_type: str) -> str:
    """Build an array expression that stays efficient for any number of columns.

    Whole-stage codegen would put all elements in one method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. Passing one element through a lambda makes
    Spark generate the projection's code separately and split it into small methods.
    """
    elements = list(expressions)
    if len(elements) > _MAX_CODEGEN_ELEMENTS:
        elements[0] = f"transform(array({elements[0]}), same -> same)[0]"
    return array(elements, sql_type)


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(text, values), "string")
