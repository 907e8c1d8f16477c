"""Strict typing of numeric text.

Spark's cast trims white space and a double cast accepts `inf`, `NaN` and a
trailing `d`; log typing is stricter. An integer is an optional sign and ASCII
digits that fit the type; a double adds an optional fraction and exponent,
and must be finite. Anything else becomes null. Both guards are regular
expressions evaluated in the JVM, so typing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seclake.functions.sqltext import ident, raw_text

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def strict_number_sql(x: str, kind: str) -> str:
    """SQL typing text `x` as `int`, `bigint` or `double`; null if not a number."""
    if kind in ("int", "bigint"):
        return f"CASE WHEN {x} RLIKE {raw_text(INTEGER_TEXT)} THEN TRY_CAST({x} AS {kind.upper()}) END"
    if kind == "double":
        # An exponent past the double range overflows to infinity: not a number.
        return (
            f"CASE WHEN {x} RLIKE {raw_text(DOUBLE_TEXT)} AND abs(TRY_CAST({x} AS DOUBLE)) < double('inf') "
            f"THEN TRY_CAST({x} AS DOUBLE) END"
        )
    raise ValueError(f"unknown numeric kind: {kind!r}")


def strict_number(col: str, kind: str) -> Column:
    """Type column `col` as `int`, `bigint` or `double`; null when not a number."""
    return F.expr(strict_number_sql(ident(col), kind))
