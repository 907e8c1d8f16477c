"""Division with a fallback, as dashboard measures use it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column, fallback: float = 0.0) -> Column:
    """numerator / denominator as DOUBLE; `fallback` when the denominator is
    zero or null (plain `/` raises on zero under ANSI mode).
    """
    return F.coalesce(
        F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0))),
        F.lit(float(fallback)),
    )
