"""Running totals within a group in file order, safe for huge groups.

A plain `row_number().over(Window.partitionBy(file).orderBy(line))` sends a
whole file to one task; one file may hold a large share of all rows. Here the
ordering column (unique within a group, such as a line number) is cut into
blocks of `block_size` values, so a (group, block) slice never holds more
than `block_size` rows:

1. per (group, block), the weight totals (a map-side partial aggregate);
2. per group, the exclusive running total over its blocks, a window whose
   partitions hold one row per block (file size / block size rows);
3. per (group, block), the inclusive running total within the block, a
   window over at most `block_size` rows;
4. the two joined on (group, block) and added.

Steps 3 and 4 share the hash partitioning on (group, block), so the large
side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_totals(
    df: DataFrame,
    group: list[str],
    order: str,
    weights: dict[str, Column],
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add, for each name in `weights`, the inclusive running sum of that
    weight within `group`, ordered by `order` (unique within a group).

    A weight of `F.lit(1)` gives the row's 1-based position.
    """
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    for name, w in weights.items():
        d = d.withColumn(f"_w_{name}", w.cast("bigint"))

    block_totals = d.groupBy(*group, blk).agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in weights])
    before = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *group, blk,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in weights],
    )

    within = Window.partitionBy(*group, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.select(*df.columns, blk, *[F.sum(f"_w_{n}").over(within).alias(f"_i_{n}") for n in weights])

    joined = inner.join(offsets, [*group, blk], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{n}") + F.col(f"_i_{n}")).alias(n) for n in weights],
    )
