"""Networks that denied traffic comes from, from single addresses up to /8."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.functions.vocabulary import DENY

#: Four decimal numbers from 0 to 255 without leading zeros.
ADDRESS = r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.(?!\z)|\z)){4}\z"
PREFIXES = (32, 24, 16, 8)
SHARE = Decimal("0.01")


def _network(of: str, prefix: int):
    """The network of that prefix that holds an address or smaller network."""
    parts = prefix // 8
    return F.concat(F.substring_index(of, ".", parts), F.lit(".0" * (4 - parts) + f"/{prefix}"))


def denied_networks(firewall: DataFrame, flow: DataFrame, share: Decimal = SHARE) -> DataFrame:
    """Networks with at least `share` of all denied rows as their own: those in no
    smaller network that is reported already.

    Rows are counted by address first; every wider prefix only adds up the
    counts of the one before, so no network gathers its rows in one place.
    """
    part = lambda df: df.where((F.col("action") == DENY) & F.col("src_ip").rlike(ADDRESS)).select("src_ip")
    counts = part(firewall).unionByName(part(flow)).groupBy("src_ip").agg(F.count(F.lit(1)).alias("denied"))
    least = F.broadcast(counts.agg((F.sum("denied") * F.lit(share)).alias("least")))  # One row.
    level = counts.select(F.concat("src_ip", F.lit("/32")).alias("network"), "denied", F.col("denied").alias("own_denied"))
    reported = []
    for prefix in PREFIXES:
        if prefix < 32:
            level = level.groupBy(_network("network", prefix).alias("network")).agg(F.sum("denied").alias("denied"), F.sum("left").alias("own_denied"))
        level = level.crossJoin(least).withColumn("is_reported", F.col("own_denied") >= F.col("least")).drop("least")
        reported.append(level.where("is_reported").select("network", F.lit(prefix).alias("prefix"), "denied", "own_denied"))
        level = level.select("network", "denied", F.when(F.col("is_reported"), 0).otherwise(F.col("own_denied")).alias("left"))
    return reduce(DataFrame.unionByName, reported)
