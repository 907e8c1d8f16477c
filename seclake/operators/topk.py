"""Ordering helpers: top-k, top-k per group, and null-last sorts.

Ties are broken on the key, ascending, and null keys sort last, so every
top-k is deterministic. A global top-k plans as `TakeOrderedAndProject`:
each task keeps its own k best and one task merges them. Top-k per group is
two-staged so a hot group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, keys: list[str]) -> list[Column]:
    """Metric descending (nulls last), then keys ascending (nulls last)."""
    return [F.desc_nulls_last(metric)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, metric: str, keys: list[str], k: int | None = 10) -> DataFrame:
    """The k rows with the largest `metric`, ties broken by `keys` ascending."""
    ordered = df.orderBy(*ranking_order(metric, keys))
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    metric: str,
    keys: list[str],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rank rows 1..k within each group by `metric`, ties by `keys`.

    Stage one ranks within (group, hash of keys mod `salt_buckets`) and keeps
    the k best of each slice; stage two ranks the surviving k * buckets rows
    of each group. A group with millions of rows is thus spread over many
    tasks, and the second stage sees at most k * buckets rows per group.
    """
    order = ranking_order(metric, keys)
    salt = F.pmod(F.xxhash64(*keys), F.lit(salt_buckets))
    first = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_salt", "_r")
    )
    return (
        first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .where(F.col(rank_col) <= k)
    )


def sort_nulls_last(df: DataFrame, *cols: str) -> DataFrame:
    """Sort ascending on `cols`, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
